"""Summaries and completeness checks for daily rows within bounding boxes and date ranges.

Rather than being processed per location, each box is decomposed into *areas*: small grid squares
whose locations all lie inside the box, plus single locations where its boundary crosses a square.
Rows are pre-aggregated by area before being joined to boxes, so overlapping boxes share that work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from gridclim.frames import broadcast_if_small, repartition_across_cores
from gridclim.functions.day_bits import day_mask, mask_to_day_ranges, day_word_index
from gridclim.operators.range_join import (
    mean_from_totals,
    precompute_totals,
    sum_partial_totals,
    join_spans_to_totals,
)
from gridclim.runtime import checkpoint, checkpoint_with_count
from gridclim.schema import LOCATION_KEY, METRICS

# ``first`` and ``last`` are days since the Unix epoch.
_BOX_AND_RANGE = ["south", "north", "west", "east", "first", "last"]
_AREA_KEY = ["scale", "area_y", "area_x"]

# Grid squares have a side length of 4 ** scale degrees, from 1/256 of a degree to 256 degrees.
_FINEST_SCALE, _COARSEST_SCALE = -4, 4
_AREAS_PER_SIDE = 8
# Sentinel scale for single-location areas, which are keyed by their coordinates.
_SINGLE_LOCATION_SCALE = 99

# Day 0 of the bitmasks is this many days before the Unix epoch, so it precedes any stored date.
_MASK_OFFSET = 1 << 30


@dataclass(frozen=True)
class BoxCover:
    """An exact cover of each box's locations, as box-to-area and area-to-location mappings."""

    pieces: DataFrame
    members: DataFrame
    n_members: int

    @classmethod
    def of(cls, boxes_df: DataFrame, locations_df: DataFrame) -> BoxCover:
        """Build a cover of the boxes, boundaries included, using equi-joins on grid squares.

        Each box uses the scale at which it spans at most 5 by 5 squares, and each location is
        indexed once per scale. A box of any size therefore only joins to areas in or near it.
        """
        scales = sequence(lit(_FINEST_SCALE), lit(_COARSEST_SCALE))
        indexed_df = locations_df.withColumn("scale", explode(scales)).select(
            "*",
            *(
                _grid_square_index(name).alias(axis)
                for name, axis in zip(LOCATION_KEY, "yx")
            ),
            *(
                _grid_square_index(name, _AREAS_PER_SIDE).alias(area_col)
                for name, area_col in zip(LOCATION_KEY, _AREA_KEY[1:])
            ),
        )
        extents_df = indexed_df.groupBy("y", "x", *_AREA_KEY).agg(
            *(F.min(name).alias(f"min_{name}") for name in LOCATION_KEY),
            *(F.max(name).alias(f"max_{name}") for name in LOCATION_KEY),
            count("*").alias("n_members"),
        )
        is_contained = _in_box("min_latitude", "min_longitude") & _in_box(
            "max_latitude", "max_longitude"
        )
        overlaps_df = checkpoint(
            _with_grid_squares(boxes_df)
            .join(extents_df, ["scale", "y", "x"])
            .filter("min_latitude <= north AND max_latitude >= south")
            .filter("min_longitude <= east AND max_longitude >= west")
            .select(
                *boxes_df.columns,
                *_AREA_KEY,
                (is_contained & (col("n_members") > 1)).alias("whole"),
            )
        )
        single_location_key = lit(_SINGLE_LOCATION_SCALE), *LOCATION_KEY
        boundary_df = (
            overlaps_df.filter(~col("whole"))
            .join(indexed_df, _AREA_KEY)
            .filter(_in_box(*LOCATION_KEY))
        )
        box_areas_df = checkpoint(
            overlaps_df.filter("whole")
            .drop("whole")
            .union(boundary_df.select(*boxes_df.columns, *single_location_key))
        )
        areas_df = indexed_df.select(*LOCATION_KEY, *_AREA_KEY).union(
            locations_df.select(*LOCATION_KEY, *single_location_key)
        )
        members_df = areas_df.join(
            box_areas_df.select(*_AREA_KEY).distinct(), _AREA_KEY, "left_semi"
        )
        return cls(box_areas_df, *checkpoint_with_count(members_df))

    def without_costly_squares(self, runs_df: DataFrame) -> BoxCover:
        """Return the cover with squares not worth pre-aggregating split into single locations.

        If every location in a square is already a single-location area, the square's daily totals
        are extra rows that are shuffled twice. In return, the square saves each of its boxes up to
        three probes per additional location. It is kept only if the saving exceeds the cost.
        """
        n_days = F.sum(col("run_end") - col("run_start") + 1).alias("n_days")
        single_location_runs_df = runs_df.join(
            self.members.filter(_is_single_location()), LOCATION_KEY, "left_semi"
        )
        costly_squares_df = (
            self.members.filter(~_is_single_location())
            .join(
                single_location_runs_df.groupBy(*LOCATION_KEY).agg(n_days),
                LOCATION_KEY,
                "left",
            )
            .groupBy(*_AREA_KEY)
            .agg(
                count("*").alias("n_locations"),
                count("n_days").alias("n_singles"),
                F.max("n_days").alias("n_days"),
            )
            .join(
                self.pieces.groupBy(*_AREA_KEY).agg(count("*").alias("n_boxes")),
                _AREA_KEY,
            )
            .filter(
                "n_singles = n_locations AND 3 * n_boxes * (n_locations - 1) <= 2 * n_days"
            )
        )
        split_members_df = checkpoint(
            self.members.join(costly_squares_df, _AREA_KEY, "left_semi")
        )
        key_replacements = {
            name: when(isnotnull("latitude"), value).otherwise(col(name))
            for name, value in zip(
                _AREA_KEY, [lit(_SINGLE_LOCATION_SCALE), *map(col, LOCATION_KEY)]
            )
        }
        box_areas_df = (
            self.pieces.join(split_members_df, _AREA_KEY, "left")
            .withColumns(key_replacements)
            .drop(*LOCATION_KEY)
        )
        members_df = self.members.join(split_members_df, _AREA_KEY, "left_anti")
        return BoxCover(checkpoint(box_areas_df), *checkpoint_with_count(members_df))

    def by_area(self, df: DataFrame) -> DataFrame:
        """Join each row to every area that contains its location."""
        return df.join(broadcast_if_small(self.members, self.n_members), LOCATION_KEY)

    def with_runs(self, runs_df: DataFrame, condition: Column) -> DataFrame:
        """Join each box to the ``_stored_runs`` of its locations, filtered by ``condition``.

        Nearby locations usually have identical runs, so these are grouped per area with a ``count``.
        """
        run_columns = runs_df.drop(*LOCATION_KEY).columns
        run_counts_df = self.by_area(runs_df).groupBy(*_AREA_KEY, *run_columns).count()
        return self.pieces.join(run_counts_df, _AREA_KEY).filter(condition)


def summarise_boxes(configs_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the row count, location count and requested metric means per valid fetch config.

    Results cover the config's box and date range, and are computed once for configs sharing both.
    """
    configs_df, runs_df, cover = _prepare(configs_df, "history", daily_df)
    cover = cover.without_costly_squares(runs_df)
    metrics_df = daily_df.select(
        *LOCATION_KEY, unix_date("date").alias("period"), *METRICS
    )
    area_metrics_df = cover.by_area(metrics_df).drop(*LOCATION_KEY)
    spans_df = cover.pieces.select(
        struct(*_BOX_AND_RANGE).alias("box"), *_AREA_KEY, "first", "last"
    )
    totals_df = (
        join_spans_to_totals(
            spans_df,
            precompute_totals(
                area_metrics_df, _AREA_KEY, repeated_periods=~_is_single_location()
            ),
            _AREA_KEY,
        )
        .groupBy(*(col("box")[name].alias(name) for name in _BOX_AND_RANGE))
        .agg(*sum_partial_totals())
    )
    # Count each location exactly once by keeping only its first run that overlaps the range.
    is_first_overlap = _overlaps_range() & expr(
        "previous_end IS NULL OR previous_end < first"
    )
    first_runs_by_box = cover.with_runs(runs_df, is_first_overlap).groupBy(
        *_BOX_AND_RANGE
    )
    summary_df = totals_df.join(
        first_runs_by_box.agg(F.sum("count").alias("n_locations")), _BOX_AND_RANGE
    )
    means = (
        when(array_contains("metrics", metric), mean_from_totals(metric)).alias(metric)
        for metric in METRICS
    )
    return configs_df.join(summary_df, _BOX_AND_RANGE, "left").select(
        "config_id",
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("n_locations").alias("n_locations"),
        *means,
    )


def check_forecast_windows(configs_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Report missing forecast days within each valid fetch config's box and forecast window.

    A config has ``passed`` if its box contains at least one location and none is missing a day.
    """
    configs_df, runs_df, cover = _prepare(configs_df, "forecast", forecast_df)
    first, last, run_start, run_end = map(
        col, ["first", "last", "run_start", "run_end"]
    )

    def count_locations(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    is_first_run = isnull("previous_end")
    has_first_day = first.between(run_start, run_end)
    n_locations = count_locations(is_first_run)
    n_covered = greatest(least(run_end, last) - greatest(run_start, first) + 1, lit(0))
    n_present = F.sum(n_covered * col("count"))
    first_missing = when(count_locations(has_first_day) < n_locations, first).otherwise(
        F.min(when(has_first_day & (run_end < last), run_end + 1))
    )
    coverage_df = (
        cover.with_runs(runs_df, is_first_run | _overlaps_range())
        .groupBy(*_BOX_AND_RANGE)
        .agg(
            n_locations.alias("n_locations"),
            (n_locations * (last - first + 1) - n_present).alias("n_missing"),
            (n_locations - count_locations(has_first_day & (run_end >= last))).alias(
                "n_incomplete"
            ),
            date_from_unix_date(first_missing).alias("first_missing"),
        )
    )
    return configs_df.join(coverage_df, _BOX_AND_RANGE, "left").select(
        "config_id",
        "forecast_start",
        "forecast_end",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_locations", "n_missing", "n_incomplete")
        ),
        "first_missing",
        col("n_missing").eqNullSafe(0).alias("passed"),
    )


def _prepare(
    configs_df: DataFrame, range_prefix: str, daily_df: DataFrame
) -> tuple[DataFrame, DataFrame, BoxCover]:
    """Return configs with their 'history' or 'forecast' range in epoch days, runs and box cover."""
    range_bounds = {
        "first": unix_date(f"{range_prefix}_start"),
        "last": unix_date(f"{range_prefix}_end"),
    }
    configs_df = configs_df.withColumns(range_bounds)
    runs_df = checkpoint(_stored_runs(daily_df))
    locations_df = runs_df.filter(isnull("previous_end")).select(*LOCATION_KEY)
    return (
        configs_df,
        runs_df,
        BoxCover.of(configs_df.select(*_BOX_AND_RANGE).distinct(), locations_df),
    )


def _stored_runs(daily_df: DataFrame) -> DataFrame:
    """Return maximal runs of consecutive days per location, each with the previous run's end."""
    day_index = unix_date("date") + _MASK_OFFSET
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("run_start")
    run_start = col("run_start")
    previous_end = col("previous_end")
    return (
        daily_df.groupBy(*LOCATION_KEY, day_word_index(day_index).alias("word"))
        .agg(bit_or(day_mask(day_index)).alias("days"))
        .select(*LOCATION_KEY, inline(mask_to_day_ranges(col("days"), col("word"))))
        .withColumn("run_start", col("first_no") - _MASK_OFFSET)
        .withColumn("run_end", col("last_no") - _MASK_OFFSET)
        .withColumn("previous_end", lag("run_end").over(location_window))
        .withColumn(
            "run_no", count_if(previous_end + 1 < run_start).over(location_window)
        )
        .groupBy(*LOCATION_KEY, "run_no")
        .agg(
            F.min(run_start).alias("run_start"),
            F.max("run_end").alias("run_end"),
            min_by(previous_end, run_start).alias("previous_end"),
        )
        .drop("run_no")
    )


def _with_grid_squares(boxes_df: DataFrame) -> DataFrame:
    longest_side = greatest(col("north") - col("south"), col("east") - col("west"))
    scale = greatest(floor(log(4.0, longest_side)).cast("int"), lit(_FINEST_SCALE))

    def explode_grid_indices(min_col: str, max_col: str) -> Column:
        return explode(
            sequence(_grid_square_index(min_col), _grid_square_index(max_col))
        )

    return (
        repartition_across_cores(boxes_df)
        .withColumn("scale", least(scale, lit(_COARSEST_SCALE)))
        .withColumn("y", explode_grid_indices("south", "north"))
        .withColumn("x", explode_grid_indices("west", "east"))
    )


def _grid_square_index(coordinate_col: str, subdivisions: int = 1) -> Column:
    return floor(col(coordinate_col) * subdivisions / F.pow(4.0, "scale"))


def _is_single_location() -> Column:
    return col("scale") == _SINGLE_LOCATION_SCALE


def _in_box(lat_col: str, lon_col: str) -> Column:
    return expr(
        f"{lat_col} BETWEEN south AND north AND {lon_col} BETWEEN west AND east"
    )


def _overlaps_range() -> Column:
    return (col("run_start") <= col("last")) & (col("run_end") >= col("first"))

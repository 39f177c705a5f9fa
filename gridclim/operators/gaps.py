"""Completeness checks: find the days and weeks that are missing from a table.

Gaps are derived from adjacent runs of stored days, so the cost scales with the stored data rather
than the cross product of locations and dates. Dates are aggregated into bitmasks before the
shuffle, and each window partition has at most one row per date, so the date range bounds its size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    make_date,
    sequence,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from gridclim.frames import repartition_across_cores
from gridclim.functions.columns import div
from gridclim.functions.dates import week_start_from_iso_week
from gridclim.functions.day_bits import (
    day_mask,
    day_range_mask,
    mask_to_day_ranges,
    clear_bits,
    day_word_index,
)
from gridclim.runtime import checkpoint
from gridclim.schema import LOCATION_KEY


@dataclass(frozen=True)
class HealthCheckResult:
    """The outcome of the health check for a whole daily table."""

    n_locations: int
    n_missing: int

    @property
    def passed(self) -> bool:
        return self.n_missing == 0

    def __str__(self) -> str:
        outcome = "passed" if self.passed else "failed"
        return (
            f"{outcome}: {self.n_missing} cells missing at {self.n_locations} locations"
        )


def _n_days(start: date, end: date) -> int:
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return (end - start).days + 1


@dataclass(frozen=True)
class StoredDays:
    """A bitmap of the days stored for each location of a daily table, from ``start`` to ``end``.

    Attributes:
        masks: a ``days`` bitmask per location and ``word``, with days indexed from ``start``. Rows
            outside the range get a null word, so a location with only such rows is retained.
    """

    masks: DataFrame
    start: date
    end: date

    @classmethod
    def of(cls, daily: DataFrame, start: date, end: date) -> StoredDays:
        day_offset = datediff("date", lit(start))
        day_offset = when(day_offset.between(0, _n_days(start, end) - 1), day_offset)
        by_word = daily.groupBy(*LOCATION_KEY, day_word_index(day_offset).alias("word"))
        return cls(by_word.agg(bit_or(day_mask(day_offset)).alias("days")), start, end)

    def checkpointed(self) -> StoredDays:
        """Return a checkpointed copy, so that several queries share one scan of the table."""
        return replace(self, masks=checkpoint(self.masks))

    def including(self, df: DataFrame) -> StoredDays:
        """Return a copy that also marks the days in ``df`` as stored."""
        combined = self.masks.unionByName(StoredDays.of(df, self.start, self.end).masks)
        merged = combined.groupBy(*LOCATION_KEY, "word").agg(
            bit_or("days").alias("days")
        )
        return replace(self, masks=merged)

    def health(self) -> HealthCheckResult:
        """Count the missing (location, date) cells without materialising them."""
        n_locations, n_present = self.masks.agg(
            count_distinct(*LOCATION_KEY), zeroifnull(F.sum(bit_count("days")))
        ).first()
        return HealthCheckResult(
            n_locations, n_locations * _n_days(self.start, self.end) - n_present
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose (location, date) is not stored. Dates must be within the range."""
        day_offset = datediff("date", lit(self.start))
        return (
            df.withColumn("word", day_word_index(day_offset))
            .join(self.masks, [*LOCATION_KEY, "word"], "left")
            .filter(zeroifnull("days").bitwiseAND(day_mask(day_offset)) == 0)
            .select(*df.columns)
        )

    def reaching_gaps(self, ranges: DataFrame) -> DataFrame:
        """Return the ``first_date``-``last_date`` ranges that overlap a gap at a stored location.

        A range is returned once for each bitmask word in which it overlaps a gap.
        """
        first_offset = datediff(
            greatest("first_date", lit(self.start)), lit(self.start)
        )
        last_offset = datediff(least("last_date", lit(self.end)), lit(self.start))
        range_mask = day_range_mask(first_offset, last_offset, col("word"))
        return (
            ranges.filter(first_offset <= last_offset)
            .join(
                self.masks.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "left_semi"
            )
            .withColumn(
                "word",
                explode(
                    sequence(day_word_index(first_offset), day_word_index(last_offset))
                ),
            )
            .join(self.masks, [*LOCATION_KEY, "word"], "left")
            .filter(clear_bits(range_mask, zeroifnull("days")) != 0)
            .select(*ranges.columns)
        )

    def missing_runs(self) -> DataFrame:
        """Return the ``start_date`` and ``end_date`` of each run of missing days, per location."""

        def gap_between(prev_offset_col: str, next_offset: Column) -> Column:
            return struct(
                self._date(zeroifnull(col(prev_offset_col) + 1)).alias("start_date"),
                self._date(next_offset - 1).alias("end_date"),
            )

        end_sentinel = when(col("is_last"), _n_days(self.start, self.end))
        gap_before = gap_between("previous_no", col("first_no"))
        gap_after = gap_between("last_no", end_sentinel)
        gaps = self._stored_runs().select(
            *LOCATION_KEY, inline(array(gap_before, gap_after))
        )
        return gaps.filter(col("start_date") <= col("end_date"))

    def health_by_location(self) -> DataFrame:
        """Return present and missing day counts, interior gaps and a pass flag per location."""
        n_present = zeroifnull(F.sum(col("last_no") - col("first_no") + 1)).cast("int")
        n_missing = _n_days(self.start, self.end) - n_present
        inner_gap = zeroifnull(col("first_no") - col("previous_no") - 1)
        by_location = self._stored_runs().groupBy(*LOCATION_KEY)
        return by_location.agg(
            n_present.alias("n_present"),
            self._date(F.min("first_no")).alias("first_date"),
            self._date(F.max("last_no")).alias("last_date"),
            n_missing.alias("n_missing"),
            F.sum(inner_gap).cast("int").alias("n_inner_missing"),
            F.max(inner_gap).alias("longest_inner_gap"),
            (n_missing == 0).alias("passed"),
        )

    def _date(self, day_offset: Column) -> Column:
        return date_add(lit(self.start), day_offset)

    def _stored_runs(self) -> DataFrame:
        """Return runs of stored days, split at word boundaries, with the previous run's end."""
        runs = self.masks.select(
            *LOCATION_KEY, inline_outer(mask_to_day_ranges(col("days"), col("word")))
        )
        location_window = Window.partitionBy(*LOCATION_KEY).orderBy("first_no")
        return runs.withColumns(
            {
                "previous_no": lag("last_no").over(location_window),
                "is_last": lead(lit(False), default=True).over(location_window),
            }
        )


def split_runs_by_year(runs: DataFrame) -> DataFrame:
    """Split ``start_date``-``end_date`` runs by calendar year, adding ``year`` and ``n_days``."""
    years = sequence(year("start_date"), year("end_date"))
    clipped_bounds = {
        "start_date": greatest("start_date", make_date("year", lit(1), lit(1))),
        "end_date": least("end_date", make_date("year", lit(12), lit(31))),
    }
    yearly_runs = runs.withColumn("year", explode(years)).withColumns(clipped_bounds)
    return yearly_runs.withColumn("n_days", datediff("end_date", "start_date") + 1)


def explode_runs_to_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per day."""
    epoch_days = sequence(unix_date("start_date"), unix_date("end_date"))
    days = repartition_across_cores(runs).withColumn("day_no", explode(epoch_days))
    return days.select(date_from_unix_date("day_no").alias("date"), *LOCATION_KEY)


def coverage_by_date(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Count the locations with and without data for each date from ``start`` to ``end``.

    ``range_covered`` is true if every date in the range is stored for at least one location.
    """
    date_spine = daily.sparkSession.range(
        0, _n_days(start, end), numPartitions=1
    ).select(
        date_add(lit(start), col("id").cast("int")).alias("date"), lit(0).alias("n")
    )
    stored = daily.filter(col("date").between(start, end)).select(
        "date", lit(1).alias("n")
    )
    daily_counts = (
        date_spine.unionByName(stored)
        .groupBy("date")
        .agg(F.sum("n").alias("n_locations"))
    )
    n_all_locations = daily.select(*LOCATION_KEY).distinct().agg(count("*")).scalar()
    return daily_counts.withColumns(
        {
            "n_absent": n_all_locations - col("n_locations"),
            "range_covered": daily_counts.agg(F.min("n_locations") > 0).scalar(),
        }
    )


def find_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Return runs of missing weeks (as Mondays) between each location's first and last week."""
    previous_monday = lag("monday").over(
        Window.partitionBy(*LOCATION_KEY).orderBy("monday")
    )
    return (
        weekly.select(*LOCATION_KEY, week_start_from_iso_week().alias("monday"))
        .distinct()
        .withColumn("previous", previous_monday)
        .select(
            *LOCATION_KEY,
            date_add("previous", 7).alias("first_missing"),
            date_sub("monday", 7).alias("last_missing"),
            (div(datediff("monday", "previous"), 7) - 1).cast("int").alias("n_weeks"),
        )
        .filter(col("n_weeks") > 0)
    )

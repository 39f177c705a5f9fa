"""Build per-location time series and training sets from weekly rows.

Each series is ordered by week start (Monday), then by write order. Duplicate weeks are kept, and
gaps are not filled.

Weekly keys are not unique, so series length is unbounded and rows are counted first to detect skew.
A normal-sized series is processed in one partition, and all its windows share a single shuffle.
Oversized series are handled separately: they are numbered with a range sort and split into
overlapping blocks, which bounds the rows per task. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    reverse,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridclim.frames import broadcast_if_small, union_all
from gridclim.functions.columns import div
from gridclim.functions.dates import week_start_from_iso_week
from gridclim.functions.metrics import is_complete, nan_to_null
from gridclim.models import autoregression
from gridclim.operators.ordering import number_rows, split_into_overlapping_blocks
from gridclim.runtime import checkpoint
from gridclim.schema import LOCATION_KEY, METRICS

# Almost 400 years of weekly rows, so only a series with many duplicate weeks is ever split.
BLOCK_ROWS = 20_000

SERIES_ORDER = ["week_start", "idx"]


def max_lag_order_column(n_obs_col: str) -> Column:
    """Return ``autoregression.max_lag_order`` as a column expression."""
    usable_obs = col(n_obs_col) - autoregression.SPARE_OBSERVATIONS
    n_lags = div(usable_obs, autoregression.OBSERVATIONS_PER_LAG)
    return least(greatest(n_lags, lit(1)), lit(autoregression.MAX_LAG)).cast("int")


@dataclass(frozen=True)
class Series:
    """A collection of time series that are either all processed whole or all split into blocks.

    Attributes:
        rows: the keys, ``year``, ``week_start``, ``idx`` and the metrics, with NaN set to null.
        keys: the columns that identify a series. The first is ``site``, a hash of the location,
            because Spark does not preserve partitioning on floating-point keys across operators.
        longest: an upper bound on the number of rows in any series.
    """

    rows: DataFrame
    keys: list[str]
    longest: int

    @property
    def is_split(self) -> bool:
        return self.longest > BLOCK_ROWS

    def hold_out(self, n_rows: int) -> tuple[Series, DataFrame]:
        """Split each series into training rows and a holdout set of its last ``n_rows`` rows."""
        numbered = self._numbered(self._together(), "row_no", "n_rows")
        is_held_out = col("row_no") > col("n_rows") - n_rows
        training_rows = numbered.filter(~is_held_out).drop("row_no", "n_rows")
        return replace(self, rows=training_rows), numbered.filter(is_held_out)

    def differences(self) -> DataFrame:
        """Return the first differences that have no missing metrics.

        ``obs_no`` is the 1-based position among a series' ``n_obs`` differences, and
        ``weeks_apart`` is the number of weeks between the two differenced rows.
        """
        return self._numbered(self._steps.filter(is_complete()), "obs_no", "n_obs")

    def bases(self) -> DataFrame:
        """Return each forecast origin: the last complete row's metrics and week start, or null."""
        origin = struct(
            col("week_start").alias("base_week"), array(*METRICS).alias("base")
        )
        latest = max_by(origin, when(is_complete(), struct(*SERIES_ORDER)))
        return (
            self.rows.groupBy(*self.keys)
            .agg(latest.alias("end"))
            .select(*self.keys, "end.*")
        )

    def readiness(self) -> DataFrame:
        """Return each series' size, maximum lag order, training eligibility and base week."""
        sizes = self._steps.groupBy(*self.keys).agg(
            count("*").alias("n_rows"),
            count_if(is_complete()).alias("n_obs"),
            F.max("complete_week").alias("base_week"),
        )
        return sizes.select(
            *self.keys,
            "n_rows",
            "n_obs",
            max_lag_order_column("n_obs").alias("max_lag"),
            (col("n_obs") >= autoregression.MIN_OBSERVATIONS).alias("long_enough"),
            "base_week",
        )

    def lagged(self, lag_order: int | None = None) -> DataFrame:
        """Return each difference as ``target`` with the previous ``max_lag`` ones in ``lags``.

        Lags are ordered latest first. ``max_lag`` is ``lag_order`` if given, otherwise the maximum
        lag order for the series' length.
        """
        max_lag = lit(lag_order) if lag_order else max_lag_order_column("n_obs")
        vectors = self.differences().select(
            *self.keys,
            "obs_no",
            max_lag.alias("max_lag"),
            array(*METRICS).alias("target"),
        )
        blocks, block_keys = self.in_blocks(vectors, "obs_no", col("max_lag"))
        # The range frame is fixed across series, so scale the sort key to fit max_lag rows in it.
        # Flooring the scale factor admits no extra row, since the width is at least max_lag ** 2.
        width = (lag_order or autoregression.MAX_LAG) ** 2
        sort_key = col("obs_no") * floor(width / col("max_lag"))
        lag_window = (
            Window.partitionBy(*block_keys).orderBy(sort_key).rangeBetween(-width, -1)
        )
        lags = flatten(reverse("earlier"))
        return (
            blocks.withColumn("earlier", collect_list("target").over(lag_window))
            .filter((col("obs_no") > col("max_lag")) & ~col("borrowed"))
            .select(*vectors.columns, lags.alias("lags"))
        )

    def in_blocks(
        self, df: DataFrame, position_col: str, overlap: Column | int
    ) -> tuple[DataFrame, list[str]]:
        """Split numbered rows into blocks if needed, and return them with their partition keys.

        The ``borrowed`` column flags overlap rows copied from an earlier block.
        """
        if self.is_split:
            return split_into_overlapping_blocks(
                df, position_col, BLOCK_ROWS, overlap
            ), [*self.keys, "block"]
        return df.withColumn("borrowed", lit(False)), self.keys

    @cached_property
    def _steps(self) -> DataFrame:
        """The first differences of every row's metrics; null where either value is missing."""
        df = (
            self._numbered(self.rows, "row_no", "n_rows")
            if self.is_split
            else self._together()
        )
        blocks, block_keys = self.in_blocks(df, "row_no", 1)
        window = Window.partitionBy(*block_keys).orderBy(*SERIES_ORDER)
        weeks_apart = div(datediff("week_start", lag("week_start").over(window)), 7)
        diffs = blocks.select(
            *self.keys,
            *SERIES_ORDER,
            "borrowed",
            when(is_complete(), col("week_start")).alias("complete_week"),
            weeks_apart.cast("int").alias("weeks_apart"),
            *((col(name) - lag(name).over(window)).alias(name) for name in METRICS),
        )
        return nan_to_null(diffs.filter(~col("borrowed")).drop("borrowed"))

    def _together(self) -> DataFrame:
        return self.rows if self.is_split else self.rows.repartition("site")

    def _numbered(self, df: DataFrame, position_col: str, count_col: str) -> DataFrame:
        if self.is_split:
            return number_rows(df, self.keys, SERIES_ORDER, position_col, count_col)
        window = Window.partitionBy(*self.keys).orderBy(*SERIES_ORDER)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                position_col: row_number().over(window),
                count_col: count("*").over(full_window),
            }
        )


def apply_to_all_series(
    weekly: DataFrame, operation: Callable[[Series], DataFrame]
) -> DataFrame:
    """Apply ``operation`` separately to normal-sized and oversized series and union the results."""
    df = nan_to_null(weekly).select(
        xxhash64(*LOCATION_KEY).alias("site"),
        *LOCATION_KEY,
        "year",
        week_start_from_iso_week().alias("week_start"),
        "idx",
        *METRICS,
    )
    lengths = weekly.groupBy(*LOCATION_KEY).count()
    length = col("count")
    n_oversized, max_length, max_normal_length = lengths.agg(
        count_if(length > BLOCK_ROWS),
        F.max(length),
        zeroifnull(F.max(when(length <= BLOCK_ROWS, length))),
    ).first()

    keys = ["site", *LOCATION_KEY]
    parts = [Series(df, keys, max_normal_length)]
    if n_oversized:
        oversized_keys = checkpoint(
            lengths.filter(length > BLOCK_ROWS).select(*LOCATION_KEY)
        )
        oversized_keys = broadcast_if_small(oversized_keys, n_oversized)
        parts = [
            Series(
                df.join(oversized_keys, LOCATION_KEY, "left_anti"),
                keys,
                max_normal_length,
            ),
            Series(
                df.join(oversized_keys, LOCATION_KEY, "left_semi"), keys, max_length
            ),
        ]
    return union_all(map(operation, parts)).drop("site")


def training_set(weekly: DataFrame) -> DataFrame:
    """Return each location's complete week-to-week differences; see ``Series.differences``."""
    obs_no = col("obs_no").cast("int")
    differences = apply_to_all_series(weekly, Series.differences)
    return differences.select(
        *LOCATION_KEY, obs_no, "week_start", "weeks_apart", *METRICS
    )


def training_readiness(weekly: DataFrame) -> DataFrame:
    """Report training readiness with one row per location; see ``Series.readiness``."""
    return apply_to_all_series(weekly, Series.readiness)


def lagged_training_set(weekly: DataFrame, lag_order: int | None = None) -> DataFrame:
    """Return the training set with lag features for regression; see ``Series.lagged``."""
    lagged = apply_to_all_series(weekly, lambda series: series.lagged(lag_order))
    return lagged.withColumn("obs_no", col("obs_no").cast("int"))

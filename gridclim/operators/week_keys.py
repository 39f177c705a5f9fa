"""Audit and repair weekly table keys, which are not enforced and may be duplicated or invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, first, forall, when, zip_with

from gridclim.frames import anti_join, last_per_key
from gridclim.functions.dates import has_week_53
from gridclim.functions.metrics import nan_to_null
from gridclim.schema import METRICS, WEEK_COLUMNS, WEEK_KEY


def _is_invalid_week_53() -> Column:
    return (col("week") == 53) & ~has_week_53("year")


def find_new_weeks(incoming: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return the incoming weeks whose key is not in the weekly table.

    Stored keys are deduplicated first, because Spark cannot split a skewed key on the right side
    of an anti join.
    """
    return anti_join(incoming, weekly.select(*WEEK_KEY).distinct(), WEEK_KEY).select(
        *incoming.columns
    )


def find_stale_weeks(
    incoming: DataFrame, weekly: DataFrame, tolerance: float
) -> DataFrame:
    """Return weeks whose stored values differ, counting mismatched rows in ``n_disagreeing``."""

    def is_close(rolled_up: Column, stored: Column) -> Column:
        return rolled_up.eqNullSafe(stored) | (F.abs(rolled_up - stored) <= tolerance)

    stored_rows = nan_to_null(weekly).select(*WEEK_KEY, array(*METRICS).alias("stored"))
    metric_matches = zip_with(array(*METRICS), "stored", is_close)
    return (
        incoming.join(stored_rows, WEEK_KEY)
        .filter(~forall(metric_matches, lambda is_match: is_match.eqNullSafe(True)))
        .groupBy(*WEEK_COLUMNS)
        .agg(count("*").alias("n_disagreeing"), *(first(m).alias(m) for m in METRICS))
    )


def audit_keys(weekly: DataFrame) -> DataFrame:
    """Return keys that are duplicated or refer to week 53 of a 52-week year.

    ``n_versions`` counts the distinct combinations of metric values for each key.
    """
    return (
        nan_to_null(weekly)
        .groupBy(*WEEK_KEY, *METRICS)
        .agg(count("*").alias("n_copies"))
        .groupBy(*WEEK_COLUMNS)
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions"))
        .withColumn("impossible", _is_invalid_week_53())
        .filter((col("n_rows") > 1) | col("impossible"))
    )


def deduplicate_weeks(weekly: DataFrame) -> DataFrame:
    """Keep the last written row per week and location, counting duplicates in ``n_dropped``.

    A week 53 stored under the year in which it ends is first reassigned to its ISO year.
    """
    year = col("year")
    corrected_year = when(
        _is_invalid_week_53() & has_week_53(year - 1), year - 1
    ).otherwise(year)
    n_dropped = (count("*") - 1).alias("n_dropped")
    cleaned = nan_to_null(weekly).withColumn("year", corrected_year)
    return last_per_key(cleaned, WEEK_KEY, ["idx"], n_dropped)

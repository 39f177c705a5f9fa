"""Expressions over all metric columns. Both null and NaN represent missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    avg,
    call_function,
    count,
    inline,
    isnotnull,
    lit,
    nanvl,
    shiftright,
    sqrt,
    zeroifnull,
)

from gridclim.functions.columns import ColumnOrName, all_of
from gridclim.schema import METRICS

# Sets of metrics are shuffled as integer bitmasks, with one bit per metric.
METRIC_BITS = {metric: 1 << position for position, metric in enumerate(METRICS)}
ALL_METRICS_MASK = sum(METRIC_BITS.values())


def nan_to_null(df: DataFrame, columns: Iterable[str] = METRICS) -> DataFrame:
    """Replace NaN with null so it does not propagate through max and mean aggregates."""
    existing_cols, null = set(df.columns), lit(None)
    return df.withColumns(
        {name: nanvl(name, null) for name in columns if name in existing_cols}
    )


def is_complete() -> Column:
    """Check whether every metric in the row is non-null."""
    return all_of(map(isnotnull, METRICS))


def metric_mask(names: ColumnOrName) -> Column:
    """Encode an array of metric names as a bitmask, ignoring unknown names."""

    def set_metric_bit(mask: Column, name: Column) -> Column:
        one_based_position = zeroifnull(array_position(lit(METRICS), name)).cast("int")
        return mask.bitwiseOR(call_function("shiftleft", lit(1), one_based_position))

    # Unknown names map to bit 0, which the final right shift discards.
    return shiftright(aggregate(names, lit(0), set_metric_bit), 1)


def mask_has_metric(mask: Column, metric: str) -> Column:
    return mask.bitwiseAND(METRIC_BITS[metric]) != 0


def explode_metrics(**arrays: Column) -> Column:
    """Return a generator that explodes arrays aligned with ``METRICS`` into one row per metric.

    Each row has the metric's name in ``metric``, plus one column per array.
    """
    aliased_arrays = (values.alias(name) for name, values in arrays.items())
    return inline(arrays_zip(lit(METRICS).alias("metric"), *aliased_arrays))


def error_statistics(error: Column) -> list[Column]:
    """Return the ``n_cases``, ``bias``, ``mae`` and ``rmse`` aggregates over non-null errors."""
    return [
        count(error).alias("n_cases"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]

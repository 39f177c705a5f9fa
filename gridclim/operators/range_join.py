"""Range join between spans of periods and time series rows, at a bounded cost per span.

A period is an integer: a day number or a week label. A span has the keys of a series, such as a
location, and a ``first`` and ``last`` period. Joining on the keys alone would pair every span with
every row of its series. Instead, periods are binned into blocks of 32, and the block is part of the
join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridclim.frames import broadcast_if_small
from gridclim.functions.columns import ColumnOrName, all_of
from gridclim.functions.metrics import mask_has_metric, nan_to_null
from gridclim.schema import LOCATION_KEY, METRICS

_BLOCK_BITS = 5
_BLOCK_SIZE = 1 << _BLOCK_BITS
# Sentinel block index for a location's block totals. No real period maps to it.
_WHOLE_BLOCKS_SENTINEL = -(1 << 30)
# Maximum rows a span may join to in one block before duplicate periods must be pre-aggregated.
_MAX_ROWS_PER_BLOCK = 4 * _BLOCK_SIZE
_SERIES_BUCKETS = 1024

_TOTAL_COLUMNS = [
    "n_rows",
    *(f"{metric}_{part}" for metric in METRICS for part in ("total", "count")),
]


def sum_partial_totals() -> list[Column]:
    """Return aggregate expressions that sum the partial totals, preserving column names."""
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def mask_totals(totals: DataFrame, mask: Column) -> DataFrame:
    """Zero out the metrics that are not in a row's mask, as zeros compress well in a shuffle."""
    return totals.withColumns(
        {
            name: when(mask_has_metric(mask, metric), col(name)).otherwise(0)
            for metric in METRICS
            for name in (f"{metric}_total", f"{metric}_count")
        }
    )


def mean_from_totals(metric: str) -> Column:
    return try_divide(f"{metric}_total", f"{metric}_count")


def clip_spans_to_stored_range(
    spans: DataFrame, rows: DataFrame, n_locations: int
) -> DataFrame:
    """Clip each span to its location's first and last stored period, dropping empty spans.

    Args:
        n_locations: an upper bound on the number of distinct locations in ``rows``.
    """
    period_bounds = rows.groupBy(*LOCATION_KEY).agg(
        F.min("period").alias("earliest"), F.max("period").alias("latest")
    )
    return (
        spans.join(broadcast_if_small(period_bounds, n_locations), LOCATION_KEY)
        .withColumns(
            {"first": greatest("first", "earliest"), "last": least("last", "latest")}
        )
        .filter(col("first") <= col("last"))
        .drop("earliest", "latest")
    )


def join_spans_to_rows(spans: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join each span to the rows with matching keys and a ``period`` within its bounds.

    A span costs one probe per block, so pass long ones to ``clip_spans_to_stored_range`` first.
    """
    probes = spans.withColumn(
        "block", explode(sequence(_block_index("first"), _block_index("last")))
    )
    return _join_probes(
        probes, rows.withColumn("block", _block_index("period")), keys, "inner"
    )


def contains_whole_block() -> Column:
    """Return a predicate for spans that cover a whole block and therefore use block totals."""
    return _start_of_block(col("first") + (_BLOCK_SIZE - 1)) < _start_of_block(
        col("last") + 1
    )


def detect_skewed_series(rows: DataFrame, keys: list[str]) -> Column:
    """Count rows and return a predicate for series whose duplicate periods need pre-aggregation.

    Series are hashed into a fixed number of buckets, which bounds what the driver collects. A
    bucket is skewed if any block exceeds ``_MAX_ROWS_PER_BLOCK`` rows, or if its blocks average
    more than one row per period.
    """
    bucket = pmod(xxhash64(*keys), lit(_SERIES_BUCKETS))
    block_counts = rows.groupBy(*keys, _block_index("period")).count()
    is_skewed = (F.max("count") > _MAX_ROWS_PER_BLOCK) | (avg("count") > _BLOCK_SIZE)
    buckets = block_counts.groupBy(bucket.alias("bucket")).agg(
        is_skewed.alias("is_crowded")
    )
    return bucket.isin([row.bucket for row in buckets.filter("is_crowded").collect()])


def precompute_totals(
    rows: DataFrame,
    keys: list[str],
    *,
    repeated_periods: Column | bool = False,
    for_blocks: DataFrame | None = None,
) -> DataFrame:
    """Compute the per-period and per-block totals used by ``join_spans_to_totals``.

    Args:
        repeated_periods: selects the series that may have many rows per period. These are
            pre-aggregated at the cost of a shuffle, which bounds join fan-out and changes no total.
        for_blocks: the rows of only those series where a span satisfies ``contains_whole_block``.
    """
    period_totals = _as_totals(rows)
    is_repeated = lit(repeated_periods)
    sentinel = lit(_WHOLE_BLOCKS_SENTINEL)
    block = col("block")
    period = col("period")
    if for_blocks is None:
        # Compute both block and period sums in a single pass over the rows.
        block_keys = when(is_repeated, array(sentinel, block)).otherwise(
            array(sentinel)
        )
        agg_input = period_totals.withColumn("block", explode(block_keys))
    else:
        block_rows = _as_totals(for_blocks).withColumn("block", sentinel)
        agg_input = block_rows.unionByName(period_totals.filter(is_repeated))
    start = when(block == sentinel, _start_of_block(period)).otherwise(period)
    aggregated = agg_input.groupBy(*keys, "block", start.alias("start")).agg(
        F.min(period).alias("period"), *sum_partial_totals()
    )
    return period_totals.filter(~is_repeated).unionByName(aggregated.drop("start"))


def join_spans_to_totals(
    spans: DataFrame, totals: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each span to the partial totals from ``precompute_totals`` that exactly cover its rows.

    A span of any length makes at most three probes: one for the rows of the partial block at each
    end, and one for the precomputed totals of the whole blocks between. Totals are never
    subtracted, so a huge value outside a span cannot affect its mean. Each partial total has the
    ``period`` of one of its rows. Unmatched probes are kept, with nulls.
    """
    return _join_probes(_split_into_probes(spans), totals, keys, "left")


def _block_index(period: ColumnOrName) -> Column:
    return shiftright(period, _BLOCK_BITS)


def _start_of_block(period: Column) -> Column:
    return shiftleft(_block_index(period), _BLOCK_BITS)


def _as_totals(rows: DataFrame) -> DataFrame:
    counts = {f"{metric}_count": isnotnull(metric).cast("long") for metric in METRICS}
    return (
        nan_to_null(rows)
        .withColumns(
            {"block": _block_index("period"), "n_rows": lit(1).cast("long"), **counts}
        )
        .withColumnsRenamed({metric: f"{metric}_total" for metric in METRICS})
    )


def _split_into_probes(spans: DataFrame) -> DataFrame:
    def build_probe(block: Column, start: Column, end: Column) -> Column:
        return struct(block.alias("block"), start.alias("first"), end.alias("last"))

    first, last = col("first"), col("last")
    middle_start = _start_of_block(first + (_BLOCK_SIZE - 1))
    tail_start = greatest(_start_of_block(last + 1), middle_start)
    probes = array(
        build_probe(_block_index(first), first, least(last, middle_start - 1)),
        build_probe(lit(_WHOLE_BLOCKS_SENTINEL), middle_start, tail_start - 1),
        build_probe(_block_index(last), tail_start, last),
    )
    passthrough_cols = [name for name in spans.columns if name not in ("first", "last")]
    return spans.select(*passthrough_cols, inline(probes)).filter(first <= last)


def _join_probes(
    probes: DataFrame, stored: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_aliases = {name: f"stored_{name}" for name in [*keys, "block"]}
    keys_match = all_of(col(name) == col(alias) for name, alias in key_aliases.items())
    in_range = col("period").between(col("first"), col("last"))
    joined = probes.join(
        stored.withColumnsRenamed(key_aliases), keys_match & in_range, how
    )
    return joined.drop("first", "last", "block", *key_aliases.values())

"""Resolve batches of lookup requests against the history and forecast tables.

Periods up to the cutoff come from history and later ones from the forecast, each at that table's
nearest location to the requested point. A request is first converted to *spans*: contiguous period
ranges at one stored location that do not cross the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridclim.frames import fits_broadcast, union_all
from gridclim.functions.dates import last_observed_day
from gridclim.functions.metrics import mask_has_metric, nan_to_null
from gridclim.operators.nearest import index_locations, add_nearest_locations
from gridclim.operators.range_join import (
    clip_spans_to_stored_range,
    contains_whole_block,
    detect_skewed_series,
    mean_from_totals,
    mask_totals,
    join_spans_to_rows,
    precompute_totals,
    sum_partial_totals,
    join_spans_to_totals,
)
from gridclim.operators.requests import Endpoint, classify_time_spec, parse_requests
from gridclim.operators.salting import HotKeySalts
from gridclim.runtime import checkpoint_with_aggregates, run_in_parallel
from gridclim.schema import LOCATION_KEY, METRICS

SPANS_PER_SALT = 1_000_000

_SERIES_KEY = [*LOCATION_KEY, "salt"]
# Requested years are clamped to this range, which bounds how many are collected per batch.
_EARLIEST_YEAR, _LATEST_YEAR = 1940, 2060


@dataclass(frozen=True)
class _RequestBatch:
    """Valid requests as ``spans``, invalid ones as ``refused``, and the stored rows required."""

    spans: DataFrame
    refused: DataFrame
    rows: DataFrame
    rows_for_blocks: DataFrame
    salts: HotKeySalts


class Lookups:
    """The history and forecast tables of one endpoint, indexed once and reused across batches.

    If a daily table is partitioned by ``year``, partitions that no request needs are pruned.
    """

    def __init__(
        self, endpoint: Endpoint, history: DataFrame, forecast: DataFrame, as_of: date
    ):
        self.endpoint = endpoint
        self.cutoff = endpoint.period_of(last_observed_day(as_of))
        is_past = endpoint.is_up_to(last_observed_day(as_of))
        self._tiers = history.filter(is_past), forecast.filter(~is_past)
        history_index, forecast_index = run_in_parallel(
            history.sparkSession,
            lambda: index_locations(history),
            lambda: index_locations(forecast),
        )
        self._indexes = {"past": history_index, "future": forecast_index}
        self._n_locations = history_index.size + forecast_index.size

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one result per request: the matching row, or the means if several rows match.

        ``status`` is 'row', 'means', 'none', 'bad_request' (invalid coordinates or time spec), or
        'ambiguous' (a single period was requested, but it has duplicate rows).
        """
        batch = self._prepare(requests)
        partial_totals = join_spans_to_totals(
            batch.salts.scatter(batch.spans), self._totals(batch), _SERIES_KEY
        )
        n_rows = col("n_rows")
        matched_key_aggs = (
            F.max(when(n_rows > 0, col(name))).alias(name)
            for name in ["period", *LOCATION_KEY]
        )
        totals = (
            mask_totals(partial_totals, col("asked"))
            .groupBy("request_id", "asked", "is_single")
            .agg(*sum_partial_totals(), *matched_key_aggs)
        )

        is_ambiguous = col("is_single") & (n_rows > 1)
        status = (
            when(n_rows.isNull(), "none")
            .when(n_rows == 1, "row")
            .when(is_ambiguous, "ambiguous")
            .otherwise("means")
        )
        row_key = self.endpoint.labels(col("period")) | {
            name: col(name) for name in LOCATION_KEY
        }
        results = totals.select(
            "request_id",
            status.alias("status"),
            zeroifnull(n_rows).alias("n_rows"),
            *(when(n_rows == 1, value).alias(name) for name, value in row_key.items()),
            *_requested_metric_columns(
                when(~is_ambiguous, col("asked")), mean_from_totals
            ),
        )
        rejected = batch.refused.select("request_id").withColumns(
            {"status": lit("bad_request"), "n_rows": lit(0)}
        )
        return union_all([results, rejected])

    def rows_behind(self, requests: DataFrame) -> DataFrame:
        """Return the unaggregated stored rows that each list or range request covers."""
        batch = self._prepare(requests.filter(classify_time_spec() != "single"))
        spans = batch.salts.scatter(
            clip_spans_to_stored_range(batch.spans, batch.rows, self._n_locations)
        )
        return join_spans_to_rows(
            spans, batch.salts.repeat(batch.rows), _SERIES_KEY
        ).select(
            "request_id",
            *self._labels(),
            self._tier(),
            *LOCATION_KEY,
            *_requested_metric_columns(col("asked")),
        )

    def single_answers(self, requests: DataFrame) -> DataFrame:
        """Return each single-period request with its tier, location, metrics and ``found`` flag."""
        batch = self._prepare(requests.filter(classify_time_spec() == "single"))
        requested = batch.salts.scatter(batch.spans).withColumnRenamed(
            "first", "period"
        )
        stored = batch.salts.repeat(batch.rows).withColumn("found", lit(True))
        return requested.join(stored, [*_SERIES_KEY, "period"], "left").select(
            "request_id",
            self._tier(),
            *self._labels(),
            *LOCATION_KEY,
            isnotnull("found").alias("found"),
            *_requested_metric_columns(col("asked")),
        )

    def _labels(self) -> list[Column]:
        return [
            value.alias(name)
            for name, value in self.endpoint.labels(col("period")).items()
        ]

    def _tier(self) -> Column:
        return (
            when(col("period") <= self.cutoff, "history")
            .otherwise("forecast")
            .alias("tier")
        )

    def _totals(self, batch: _RequestBatch) -> DataFrame:
        """Compute totals before salting, so a heavily duplicated week is replicated as one row.

        Locations with few duplicates skip per-period aggregation, so their rows are shuffled once.
        """
        is_skewed = self.endpoint.repeated_periods and detect_skewed_series(
            batch.rows, LOCATION_KEY
        )
        totals = precompute_totals(
            batch.rows,
            LOCATION_KEY,
            repeated_periods=is_skewed,
            for_blocks=batch.rows_for_blocks,
        )
        return batch.salts.repeat(totals)

    def _prepare(self, requests: DataFrame) -> _RequestBatch:
        """Parse and match the requests once, and filter the stored rows to those they may need.

        The requested years and period bounds are pushed down to the scans. If the spans are small
        enough to broadcast, the rows of other locations are also filtered out before any shuffle.
        """
        first, last = col("first"), col("last")
        year_bounds = array(
            *(_clamp_year(self.endpoint.year_of(bound)) for bound in (first, last))
        )
        parsed, stats = checkpoint_with_aggregates(
            self._spans(requests),
            n_spans=count(first),
            n_runs=count_if(first < last),
            n_long=count_if(contains_whole_block()),
            first=zeroifnull(F.min(first)),
            last=zeroifnull(F.max(last)),
            years=collect_set(when(first.isNotNull(), year_bounds)),
        )
        spans = parsed.filter(first.isNotNull())
        requested_years = {
            year for low, high in stats["years"] for year in range(low, high + 1)
        }
        rows = self._stored_rows(sorted(requested_years), stats["first"], stats["last"])

        def filter_to_span_locations(span_subset: DataFrame, n_spans: int) -> DataFrame:
            if not n_spans:
                return rows.limit(0)
            if n_spans >= self._n_locations or not fits_broadcast(n_spans):
                return rows
            return rows.join(
                broadcast(span_subset.select(*LOCATION_KEY)), LOCATION_KEY, "left_semi"
            )

        if not stats["n_runs"] and fits_broadcast(stats["n_spans"]):
            lookup_keys = spans.select(*LOCATION_KEY, first.alias("period"))
            candidate_rows = rows.join(
                broadcast(lookup_keys), lookup_keys.columns, "left_semi"
            )
        else:
            candidate_rows = filter_to_span_locations(spans, stats["n_spans"])
        salts = HotKeySalts(LOCATION_KEY)
        if stats["n_spans"] > SPANS_PER_SALT:
            salts = HotKeySalts.for_counts(
                spans.groupBy(*LOCATION_KEY).count(), LOCATION_KEY, SPANS_PER_SALT
            )
        rows_for_blocks = filter_to_span_locations(
            spans.filter(contains_whole_block()), stats["n_long"]
        )
        return _RequestBatch(
            spans, parsed.filter(first.isNull()), candidate_rows, rows_for_blocks, salts
        )

    def _stored_rows(self, years: list[int], first: int, last: int) -> DataFrame:
        period = self.endpoint.stored_period()

        def filter_tier(tier: DataFrame) -> DataFrame:
            year = (
                col("year") if "year" in tier.columns else self.endpoint.year_of(period)
            )
            predicate = _clamp_year(year).isin(years) & self.endpoint.is_between(
                first, last
            )
            return tier.filter(predicate).select(
                *LOCATION_KEY, period.alias("period"), *METRICS
            )

        return nan_to_null(union_all(map(filter_tier, self._tiers)))

    def _spans(self, requests: DataFrame) -> DataFrame:
        """Return the spans of valid requests, and one row with null bounds per invalid request."""

        def build_span(location_col: str, first: Column, last: Column) -> Column:
            coordinates = (col(location_col)[name].alias(name) for name in LOCATION_KEY)
            return struct(*coordinates, first.alias("first"), last.alias("last"))

        matched = add_nearest_locations(
            parse_requests(requests, self.endpoint), self._indexes, requests
        )
        # A range is one run from periods[0] to periods[1]; any other period is a run of length 1.
        is_range = col("form") == "range"
        starts = when(is_range, F.slice("periods", 1, 1)).otherwise(col("periods"))
        runs = matched.withColumn(
            "range_end", when(is_range, get("periods", 1))
        ).withColumn("start", explode_outer(starts))
        start = col("start")
        end = coalesce("range_end", "start")
        tier_spans = array(
            build_span("past", start, least(end, lit(self.cutoff))),
            build_span("future", greatest(start, lit(self.cutoff + 1)), end),
        )
        tier_spans = when(start.isNotNull(), tier_spans)
        is_single = (col("form") == "single").alias("is_single")
        spans = runs.select("request_id", is_single, "asked", inline_outer(tier_spans))
        return spans.filter(isnull("first") | (col("first") <= col("last")))


def _clamp_year(year: Column) -> Column:
    return least(greatest(year, lit(_EARLIEST_YEAR)), lit(_LATEST_YEAR))


def _requested_metric_columns(
    mask: Column, value_fn: Callable[[str], Column] = col
) -> list[Column]:
    """Return all metric columns, with nulls for the metrics that are not set in the mask."""
    return [
        when(mask_has_metric(mask, metric), value_fn(metric)).alias(metric)
        for metric in METRICS
    ]

"""Tests for lookups, using tables small enough to verify the results by hand."""

import json
import math
import random
from datetime import timedelta

import pytest

from gridclim.operators.lookups import Lookups
from gridclim.operators.range_join import (
    join_spans_to_rows,
    precompute_totals,
    sum_partial_totals,
    join_spans_to_totals,
)
from gridclim.operators.requests import DAILY, WEEKLY
from gridclim.operators.responses import build_responses
from gridclim.queries.serving import lookup_responses
from gridclim.queries.sql import statements
from gridclim.schema import DAILY_HISTORY, LOCATION_KEY, LOOKUP_REQUESTS, METRICS
from tests.building import (
    HERE,
    THERE,
    make_location_fields,
    make_daily_row,
    day,
    days,
    create_df,
    metrics,
    make_lookup_request,
    collect_sorted,
    make_weekly_row,
)
from tests.comparing import run_sql

METRIC = METRICS[0]
AS_OF = day("2024-03-10")


def run_lookups(spark, endpoint, history_rows, forecast_rows, *request_args):
    tables = create_df(spark, endpoint.history, history_rows), create_df(
        spark, endpoint.forecast, forecast_rows
    )
    requests = [
        make_lookup_request(i, endpoint.name, *args)
        for i, args in enumerate(request_args)
    ]
    return Lookups(endpoint, *tables, AS_OF).answers(
        create_df(spark, LOOKUP_REQUESTS, requests)
    )


def test_history_and_forecast_resolve_nearest_location_independently(spark):
    march_dates = days("2024-03-01", "2024-03-31")
    observed = {HERE: 1.0, THERE: 50.0, (80.0, 5.0): 50.0}
    predicted = {HERE: 70.0, (48.2, 5.0): 3.0}
    history_rows = [
        make_daily_row(dt, *item) for dt in march_dates for item in observed.items()
    ]
    forecast_rows = [
        make_daily_row(dt, *item) for dt in march_dates for item in predicted.items()
    ]
    results_df = run_lookups(
        spark,
        DAILY,
        history_rows,
        forecast_rows,
        ("2024-03-12:2024-03-05", (47.9, 5.0)),
    )
    assert collect_sorted(results_df, "status", "n_rows", METRIC) == [("means", 8, 2.0)]


def test_deduplicates_only_equivalent_requests_and_handles_null_fields(spark):
    history_df = create_df(
        spark, DAILY.history, [make_daily_row("2024-03-01", value=3.0)]
    )
    other_metric = METRICS[1]
    metric_specs = [METRIC, None, "", "snowfall"]
    requests = [
        make_lookup_request(i, "daily", "2024-03-01", asked=spec)
        for i, spec in enumerate(metric_specs)
    ]
    requests += [
        make_lookup_request(4, "daily", None),
        make_lookup_request(5, "daily", "2024-03-01", (None, 5.0)),
        make_lookup_request(6, "daily", "2024-03-02", asked=METRIC),
        make_lookup_request(
            7, "daily", "2024-03-01:2024-03-02", asked=f"{METRIC},{other_metric}"
        ),
        make_lookup_request(
            7, "daily", "2024-03-01:2024-03-02", asked=f"{other_metric},{METRIC}"
        ),
        make_lookup_request(None, "daily", "2024-03-01", asked=other_metric),
    ]
    lookups = Lookups(DAILY, history_df, create_df(spark, DAILY.forecast, []), AS_OF)
    results_df = lookups.answers(create_df(spark, LOOKUP_REQUESTS, requests * 3))
    assert collect_sorted(
        results_df, "request_id", "status", "n_rows", METRIC, other_metric
    ) == [
        (None, "row", 1, None, 3.0),
        (0, "row", 1, 3.0, None),
        *((i, "row", 1, None, None) for i in (1, 2, 3)),
        *((i, "bad_request", 0, None, None) for i in (4, 5)),
        (6, "none", 0, None, None),
        (7, "means", 2, 3.0, 3.0),
    ]


def test_weeks_compare_by_year_first(spark):
    week_keys = [(2023, 50), (2024, 10), (2024, 11), (2025, 1)]
    history_rows = [make_weekly_row(*key, value=1.0) for key in week_keys]
    forecast_rows = [make_weekly_row(*key, value=2.0) for key in week_keys]
    request_args = [(f"{year}-{week:02d}",) for year, week in week_keys]
    results_df = run_lookups(spark, WEEKLY, history_rows, forecast_rows, *request_args)
    assert collect_sorted(results_df, "request_id", METRIC) == [
        (0, 1.0),
        (1, 1.0),
        (2, 2.0),
        (3, 2.0),
    ]


@pytest.mark.parametrize("n_copies", [1, 2, 500])
def test_weekly_lookup_counts_all_duplicate_rows(spark, n_copies):
    duplicates = [
        make_weekly_row(2024, 2, value=value) for value in (4.0, None, math.nan)
    ] * n_copies
    history_rows = [
        make_weekly_row(2024, 1),
        make_weekly_row(2024, None),
        make_weekly_row(2024, 2, THERE, 7.0),
        *duplicates,
    ]
    request_args = [
        ("2024-01",),
        ("2024-02",),
        ("2024-02,2024-03",),
        ("2024-02", THERE),
        (None,),
    ]
    results_df = run_lookups(spark, WEEKLY, history_rows, [], *request_args)
    assert collect_sorted(results_df, "request_id", "status", "n_rows", METRIC) == [
        (0, "row", 1, 1.0),
        (1, "ambiguous", 3 * n_copies, None),
        (2, "means", 3 * n_copies, 4.0),
        (3, "row", 1, 7.0),
        (4, "bad_request", 0, None),
    ]


def test_results_are_serialized_as_json_responses(spark):
    history_rows = [
        make_weekly_row(2024, 1),
        make_weekly_row(2024, 2, value=2.0),
        make_weekly_row(2024, 2, value=6.0),
    ]
    history_rows = [row | {"cloud_cover_min": None} for row in history_rows]
    time_specs = ["2024-01", "2024-01:2024-05", "2024-02", "2024-03", "2024-1"]
    request_args = [
        (spec, HERE, f"{METRIC},cloud_cover_min,snowfall") for spec in time_specs
    ]
    responses_df = build_responses(
        run_lookups(spark, WEEKLY, history_rows, [], *request_args)
    )
    actual = collect_sorted(responses_df, "request_id", "status_code", "body")
    assert [code for _, code, _ in actual] == [200, 200, 500, 500, 400]
    row, means, *errors = (json.loads(body) for _, _, body in actual)
    assert row == {
        "year": 2024,
        "week": 1,
        **make_location_fields(HERE),
        **metrics(None),
        METRIC: 1.0,
    }
    assert means == {"means": {METRIC: 3.0}}
    assert [list(error) for error in errors] == [["detail"]] * 3


def test_every_request_gets_response_matching_reference_sql(spark, odd_data):
    request_rows = run_sql(
        odd_data, "SELECT DISTINCT request_id FROM lookup_requests"
    ).to_pylist()
    expected_by_id = {row["request_id"]: {"status": "lost"} for row in request_rows}
    for name in ("serve_daily_requests", "serve_weekly_requests"):
        expected_by_id |= {
            row["request_id"]: row
            for row in run_sql(odd_data, statements()[name]).to_pylist()
        }
    http_codes = dict(
        row=200, means=200, bad_request=400, lost=404, none=500, ambiguous=500
    )
    responses = lookup_responses(spark, odd_data).collect()
    assert sorted(response.request_id for response in responses) == sorted(
        expected_by_id
    )
    for request_id, status_code, shape, body in responses:
        expected, parsed_body = expected_by_id[request_id], json.loads(body)
        status = expected["status"]
        assert (status_code, shape) == (
            http_codes[status],
            status if status_code == 200 else "error",
        )
        values = {
            name: expected[name] for name in METRICS if expected.get(name) is not None
        }
        values = {name: value for name, value in values.items() if math.isfinite(value)}
        if shape == "means":
            assert parsed_body == {"means": pytest.approx(values)}
        elif shape == "row":
            key_fields = {
                name: expected[name]
                for name in ["year", "week", *LOCATION_KEY]
                if name in expected
            }
            key_fields |= {"date": str(expected["date"])} if "date" in expected else {}
            assert parsed_body == pytest.approx(key_fields | metrics(None) | values)
        else:
            assert ("did not produce any results" in parsed_body.pop("detail")) == (
                status == "none"
            )
            assert not parsed_body


@pytest.mark.parametrize("repeated_periods", [False, True])
def test_range_join_is_exact_across_block_boundaries(spark, repeated_periods):
    rng = random.Random(2)
    periods = (rng.choices if repeated_periods else rng.sample)(range(-100, 100), k=150)
    stored = [
        make_daily_row(day("1970-01-01") + timedelta(p), value=p * p) for p in periods
    ]
    history_df = create_df(spark, DAILY_HISTORY, stored).selectExpr(
        "*", "unix_date(date) AS period"
    )
    boundaries = [-200, -65, -64, -33, -32, -1, 0, 1, 30, 31, 32, 63, 64, 99, 500]
    ranges = [
        (first, last) for first in boundaries for last in boundaries if first <= last
    ]
    spans_df = spark.createDataFrame(
        [(i, *HERE, *bounds) for i, bounds in enumerate(ranges)],
        "span int, latitude double, longitude double, first int, last int",
    )
    span_matches = [
        (i, [p for p in periods if first <= p <= last])
        for i, (first, last) in enumerate(ranges)
    ]

    stored = precompute_totals(
        history_df.drop("date"), LOCATION_KEY, repeated_periods=repeated_periods
    )
    partial_totals_df = join_spans_to_totals(spans_df, stored, LOCATION_KEY)
    totals_df = partial_totals_df.groupBy("span").agg(*sum_partial_totals()).fillna(0)
    expected_totals = [
        (i, len(matches), sum(p * p for p in matches)) for i, matches in span_matches
    ]
    assert (
        collect_sorted(totals_df, "span", "n_rows", f"{METRIC}_total")
        == expected_totals
    )
    expected_pairs = sorted((i, p) for i, matches in span_matches for p in matches)
    assert (
        collect_sorted(
            join_spans_to_rows(spans_df, history_df, LOCATION_KEY), "span", "period"
        )
        == expected_pairs
    )

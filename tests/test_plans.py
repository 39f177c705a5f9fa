"""Test query plans for predicate pushdown, broadcast joins and skew handling."""

import re

import pytest
from pyspark.sql.functions import date_add, lit, rand, spark_partition_id, sqrt

from gridclim import frames
from gridclim.jobs.serving import serve
from gridclim.operators import lookups
from gridclim.operators.changes import find_key_violations
from gridclim.operators.lookups import Lookups
from gridclim.operators.requests import DAILY, WEEKLY, parse_requests
from gridclim.operators.skill import skill_by_source
from gridclim.queries import by_name
from gridclim.queries.data_folder import load
from gridclim.queries.sql import statements
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FEED,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    LOCATION_KEY,
    LOOKUP_REQUESTS,
    METRICS,
    WEEKLY_FORECAST,
)
from gridclim.sources.archive import decode_archives_between
from gridclim.sources.forecasts import filter_by_fetch_date, decode_forecasts
from tests.building import (
    make_daily_row,
    day,
    create_populated_store,
    create_df,
    make_reading,
    make_lookup_request,
    collect_sorted,
    make_weekly_row,
)
from tests.comparing import assert_same_rows, run_sql
from tests.shuffles import sum_shuffle_metric

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so a few kilobytes on one key simulate gigabytes of skew on a cluster.
TINY_PARTITIONS = NO_AUTOMATIC_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: .*", plan))


def with_hot_key(spark, data_dir, table, row, id_col):
    """Load the table and add skew by appending many copies of `row` with distinct IDs."""
    ids_df = spark.range(10**6, 10**6 + 20_000, numPartitions=8).toDF(id_col)
    values = create_df(spark, table, [row]).drop(id_col).first().asDict()
    hot_key_df = ids_df.withColumns(
        {name: lit(value) for name, value in values.items()}
    )
    return load(spark, data_dir, table).union(table.conform(hot_key_df)).checkpoint()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("weekly_rollup", "GreaterThanOrEqual(date,"),
        ("weekly_partial_days", "Or(LessThan(date,"),
        ("weekly_timeline", "LessThan(year,2020)"),
        ("serve_daily_requests", "LessThanOrEqual(date,2021-01-03)"),
        ("date_range_extract", "LessThanOrEqual(date,2020-02-29)"),
    ],
)
def test_filters_are_pushed_down(spark, odd_data, plan_of, name, pushed):
    assert pushed in extract_pushed_filters(plan_of(by_name()[name](spark, odd_data)))


def test_lookups_push_down_endpoint_filter_and_parse_requests_once(
    spark, odd_data, plan_of
):
    tiers = (load(spark, odd_data, table) for table in (DAILY.history, DAILY.forecast))
    daily_lookups = Lookups(DAILY, *tiers, day("2021-01-05"))
    requests_df = load(spark, odd_data, LOOKUP_REQUESTS)
    assert (
        extract_pushed_filters(plan_of(daily_lookups._spans(requests_df))).count(
            "EqualTo(endpoint,daily)"
        )
        == 1
    )
    assert LOOKUP_REQUESTS.name not in plan_of(daily_lookups.answers(requests_df))


def test_metric_name_lists_are_not_shuffled(spark, odd_data, plan_of):
    parsed_df = parse_requests(load(spark, odd_data, LOOKUP_REQUESTS), DAILY)
    [columns] = re.findall(r"\) Exchange\nInput (.*)", plan_of(parsed_df))
    assert "request_id" in columns and "metrics" not in columns


def test_requesting_fewer_metrics_reduces_shuffle_size(spark):
    random_metrics = {metric: rand(seed) for seed, metric in enumerate(METRICS)}
    cells_df = spark.range(50_000, numPartitions=4).selectExpr(
        "double(id DIV 100) AS latitude", "5D AS longitude", "int(id % 100) AS no", "id"
    )
    cells_df = cells_df.withColumn("date", date_add(lit(day("2020-01-01")), "no"))
    history_df = DAILY.history.conform(
        cells_df.drop("id", "no").withColumns(random_metrics)
    ).checkpoint()
    daily_lookups = Lookups(
        DAILY, history_df, create_df(spark, DAILY.forecast, []), day("2021-01-05")
    )
    requests_df = cells_df.selectExpr(
        "id AS request_id",
        "'daily' AS endpoint",
        "string(date) AS time_spec",
        *LOCATION_KEY,
    )
    one_metric_bytes, all_metrics_bytes = (
        sum_shuffle_metric(
            daily_lookups.answers(requests_df.withColumn("metrics", lit(requested))),
            "shuffleBytesWritten",
        )
        for requested in (METRICS[0], "all")
    )
    assert one_metric_bytes < 0.8 * all_metrics_bytes


def test_daily_run_pushes_down_payload_date_filters(spark, odd_data, plan_of):
    today = day("2021-01-06")
    archives_df = decode_archives_between(
        load(spark, odd_data, ARCHIVE_PAYLOADS), today, today
    )
    assert "LessThan(daily.time_start," in extract_pushed_filters(plan_of(archives_df))
    forecasts_df = filter_by_fetch_date(
        load(spark, odd_data, FORECAST_PAYLOADS), today, today
    )
    assert "LessThan(fetched_at," in extract_pushed_filters(
        plan_of(decode_forecasts(forecasts_df))
    )


@pytest.mark.parametrize(
    "name", ["missing_cells", "date_coverage", "weekly_gaps", "table_freshness"]
)
def test_health_checks_prune_metric_columns(spark, odd_data, plan_of, name):
    assert "temperature" not in plan_of(by_name()[name](spark, odd_data))


def test_expensive_expressions_are_evaluated_once(spark, odd_data, plan_of):
    assert (
        plan_of(by_name()["nearest_location"](spark, odd_data)).count(
            ") ArrowEvalPython"
        )
        == 1
    )
    assert (
        plan_of(by_name()["forecast_decode"](spark, odd_data)).count("from_json(") == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "history_append_new",
        "history_upsert",
        "weekly_refresh_revised",
        "stream_daily_lookups",
        "stream_history_ingest",
    ],
)
def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, odd_data, configure, monkeypatch, name
):
    configure(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    assert_same_rows(
        by_name()[name](spark, odd_data), run_sql(odd_data, statements()[name])
    )


def test_key_validation_distributes_hot_key_across_partitions(
    spark, odd_data, configure
):
    configure(NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    duplicate_reading = make_reading(0, "2021-01-07T00:00", "2021-01-05")
    feed_df = with_hot_key(spark, odd_data, DAILY_FEED, duplicate_reading, "reading_id")
    violations_df = find_key_violations(feed_df, load(spark, odd_data, DAILY_HISTORY))
    partition_sizes = collect_sorted(
        violations_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_lookups_distribute_hot_key_across_partitions(
    spark, odd_data, configure, monkeypatch
):
    configure(NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(lookups, "SPANS_PER_SALT", 100)
    hot_request = make_lookup_request(0, "daily", "2020-12-30")
    requests_df = with_hot_key(
        spark, odd_data, LOOKUP_REQUESTS, hot_request, "request_id"
    )
    tiers = (load(spark, odd_data, table) for table in (DAILY.history, DAILY.forecast))
    responses_df = Lookups(DAILY, *tiers, day("2021-01-05")).single_answers(requests_df)
    partition_sizes = collect_sorted(
        responses_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize(
    "name",
    [
        "serve_daily_requests",
        "serve_weekly_requests",
        "daily_request_rows",
        "stream_daily_lookups",
    ],
)
def test_salting_preserves_results(spark, odd_data, monkeypatch, name):
    monkeypatch.setattr(lookups, "SPANS_PER_SALT", 10)
    assert_same_rows(
        by_name()[name](spark, odd_data), run_sql(odd_data, statements()[name])
    )


def test_serving_prunes_partitions_to_requested_years(spark, tmp_path, plan_of):
    history = [
        make_daily_row(f"{year}-03-01", value=year) for year in range(2016, 2021)
    ]
    store = create_populated_store(
        spark, tmp_path, (DAILY.history, history), (DAILY.forecast, [])
    )
    requests = [
        make_lookup_request(1, "daily", "2017-03-01"),
        make_lookup_request(2, "daily", "2019-03-01"),
    ]
    responses_df = serve(
        create_df(spark, LOOKUP_REQUESTS, requests),
        DAILY,
        store.root,
        day("2021-01-05"),
    )
    # Corrupt the other years' files so the test fails if any of them is read.
    for year in (2016, 2018, 2020):
        next(tmp_path.rglob(f"year={year}/*/*.parquet")).write_bytes(b"damaged")
    assert collect_sorted(responses_df, "precipitation_sum") == [2017, 2019]
    assert "GreaterThanOrEqual(date,2017-03-01)" in extract_pushed_filters(
        plan_of(responses_df)
    )


def test_duplicate_weeks_for_hot_key_aggregate_to_one_row_per_salt(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SPANS_PER_SALT", 10)
    history_df = create_df(spark, WEEKLY.history, [make_weekly_row(2020, 10)] * 500)
    weekly_lookups = Lookups(
        WEEKLY, history_df, create_df(spark, WEEKLY.forecast, []), day("2021-01-05")
    )
    requests_df = create_df(
        spark,
        LOOKUP_REQUESTS,
        [make_lookup_request(i, "weekly", "2020-10") for i in range(70)],
    )
    totals_df = weekly_lookups._totals(weekly_lookups._prepare(requests_df))
    assert collect_sorted(totals_df, "salt", "n_rows") == [
        (salt, 500) for salt in range(7)
    ]


@pytest.mark.parametrize(("n_imports", "most_shuffles"), [(1, 1.5), (3, 2.5)])
def test_weeks_are_preaggregated_only_when_heavily_duplicated(
    spark, configure, n_imports, most_shuffles
):
    configure(NO_AUTOMATIC_BROADCAST)
    locations = [(float(i), 5.0) for i in range(40)]
    unique_rows = [
        make_weekly_row(2020, week, location)
        for location in locations
        for week in range(1, 53)
    ]
    duplicate_rows = [make_weekly_row(2020, 1, location) for location in locations] + [
        make_weekly_row(2020, 9, locations[0])
    ] * 2000
    imported_rows = [row for row in unique_rows for _ in range(n_imports)]
    history_df = create_df(spark, WEEKLY.history, imported_rows + duplicate_rows)
    weekly_lookups = Lookups(
        WEEKLY,
        history_df,
        create_df(spark, WEEKLY.forecast, unique_rows),
        day("2021-01-05"),
    )
    requests = [
        make_lookup_request(i, "weekly", "2020-01:2020-09", location)
        for i, location in enumerate(locations)
    ]
    responses_df = weekly_lookups.answers(create_df(spark, LOOKUP_REQUESTS, requests))
    assert (
        len(unique_rows)
        < sum_shuffle_metric(responses_df)
        < most_shuffles * len(unique_rows)
    )


class TestHotKeysAreSplit:
    """AQE splits a skewed join only if both sides read directly from a shuffle."""

    @pytest.fixture
    def assert_split(self, configure, monkeypatch, plan_of):
        configure(TINY_PARTITIONS)
        monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)

        def assert_skew_join(df):
            df.toArrow()
            assert "skew=true" in plan_of(df)

        return assert_skew_join

    @pytest.mark.parametrize(
        ("endpoint", "time_spec", "answer"),
        [
            (DAILY, "2020-12-30:2020-12-31", Lookups.answers),
            (DAILY, "2020-12-30:2020-12-31", Lookups.rows_behind),
            (DAILY, "2020-12-30", Lookups.single_answers),
            (WEEKLY, "2020-10", Lookups.answers),
        ],
    )
    def test_in_lookups(
        self, spark, odd_data, assert_split, endpoint, time_spec, answer
    ):
        hot_request = make_lookup_request(0, endpoint.name, time_spec)
        requests_df = with_hot_key(
            spark, odd_data, LOOKUP_REQUESTS, hot_request, "request_id"
        )
        tiers = (
            load(spark, odd_data, table)
            for table in (endpoint.history, endpoint.forecast)
        )
        assert_split(answer(Lookups(endpoint, *tiers, day("2021-01-05")), requests_df))

    def test_in_forecast_skill(self, spark, odd_data, assert_split):
        forecast_df = with_hot_key(
            spark, odd_data, WEEKLY_FORECAST, make_weekly_row(2020, 53), "idx"
        )
        varied_df = forecast_df.withColumn("temperature_2m_mean", sqrt("idx"))
        assert_split(skill_by_source(varied_df, load(spark, odd_data, DAILY_HISTORY)))

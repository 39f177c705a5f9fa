"""Offline tests for fetching. All provider URLs and responses are synthetic."""

import io
import json
from collections import Counter
from datetime import date, timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from gridclim.jobs.fetching import (
    UNSENT_REQUESTS,
    WASTED_UNITS,
    Fetcher,
    QuotaExceededError,
)
from gridclim.jobs.planning import plan_repairs
from gridclim.jobs.repair import repair_gaps
from gridclim.plans.configs import expand_grids, read_configs, resolve_usable_configs
from gridclim.plans.quota import QuotaBudget, assign_minutes
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_HISTORY,
    FETCH_CONFIGS,
    FORECAST_PAYLOADS,
)
from gridclim.sources import provider as provider_module
from gridclim.sources.archive import decode_archives, unsound_archives
from gridclim.sources.forecasts import decode_forecasts
from gridclim.sources.landing import read_landed
from gridclim.sources.provider import (
    ARCHIVE_COST,
    FREE_QUOTA,
    QUOTA_WAITS,
    Provider,
    Quota,
    http_get,
)
from tests.building import (
    config,
    make_daily_row,
    day,
    days,
    create_populated_store,
    create_df,
    collect_sorted,
)

SINGLE_POINT_BOUNDS = (47.0, 47.0, 5.0, 5.0)
RATE_LIMIT_RESPONSE = '{"error": true, "reason": "Hourly request limit exceeded"}'


def make_fake_provider(override=lambda params: None):
    """Build a fake HTTP GET function that returns 1.5 for every requested metric and day.

    If ``override`` returns a body for the query parameters, that body is used instead.
    """

    def get(url):
        params = dict(parse_qsl(urlsplit(url).query))
        start, end = (
            date.fromisoformat(params[key]) for key in ("start_date", "end_date")
        )
        dates = [
            str(start + timedelta(offset)) for offset in range((end - start).days + 1)
        ]
        series = {"time": dates} | {
            name: [1.5] * len(dates) for name in params["daily"].split(",")
        }
        location = {name: float(params[name]) for name in ("latitude", "longitude")}
        return override(params) or json.dumps(location | {"daily": series})

    return get


def make_fetcher(tmp_path, get, quota=FREE_QUOTA, **options):
    urls = "https://weather.invalid/past", "https://weather.invalid/ahead?model=best"
    provider = Provider(*urls, quota, connections=2, retry_waits=(0, 0), get=get)
    return Fetcher(
        provider, str(tmp_path / "archives"), str(tmp_path / "forecasts"), **options
    )


def create_configs_df(spark, *configs):
    return create_df(spark, FETCH_CONFIGS, list(configs))


def test_payloads_decode_to_requested_days_and_are_not_refetched(spark, tmp_path):
    configs_df = create_configs_df(
        spark,
        config(1, SINGLE_POINT_BOUNDS, metrics=["precipitation_sum", "snowfall"]),
        config(2, SINGLE_POINT_BOUNDS, metrics=["cloud_cover_min"]),
        config(3, metrics=["snowfall"]),
    )
    fetcher = make_fetcher(tmp_path, make_fake_provider())
    assert fetcher.fetch_configs(configs_df) == {"archive": 2, "forecast": 1}
    assert fetcher.fetch_configs(configs_df) == {"archive": 0, "forecast": 0}
    unsent = collect_sorted(
        fetcher.ledger(spark).read(UNSENT_REQUESTS), "kind", "reason"
    )
    assert (
        unsent
        == [("archive", "no_known_metric")] * 58
        + [("forecast", "no_known_metric")] * 29
    )

    columns = "date", "precipitation_sum", "cloud_cover_min", "cloud_cover_max"
    history_df = decode_archives(
        read_landed(spark, ARCHIVE_PAYLOADS, fetcher.archive_folder)
    )
    forecast_df = decode_forecasts(
        read_landed(spark, FORECAST_PAYLOADS, fetcher.forecast_folder)
    )
    for df, date_range in [
        (history_df, ("2020-12-20", "2021-01-04")),
        (forecast_df, ("2021-01-05", "2021-01-21")),
    ]:
        assert collect_sorted(df, *columns) == [
            (dt, 1.5, 1.5, None) for dt in days(*date_range)
        ]


def test_incremental_fetch_requests_only_new_day_and_forecast(spark, tmp_path):
    fetcher = make_fetcher(tmp_path, make_fake_provider())
    for as_of in days("2021-01-06", "2021-01-07"):
        payload_counts = fetcher.fetch_configs(
            create_configs_df(spark, config(1, SINGLE_POINT_BOUNDS, as_of=as_of))
        )
    assert payload_counts == {"archive": 1, "forecast": 1}
    history_df = decode_archives(
        read_landed(spark, ARCHIVE_PAYLOADS, fetcher.archive_folder)
    )
    assert collect_sorted(history_df, "date") == days("2020-12-20", "2021-01-05")


def test_history_before_since_date_is_not_requested(spark, tmp_path):
    ended_config = config(2, (49.0, 49.0, 5.0, 5.0), history_end_date="2021-01-02")
    fetcher = make_fetcher(tmp_path, make_fake_provider())
    configs_df = create_configs_df(spark, config(1, SINGLE_POINT_BOUNDS), ended_config)
    assert fetcher.fetch_configs(configs_df, since=day("2021-01-04")) == {
        "archive": 1,
        "forecast": 2,
    }
    history_df = decode_archives(
        read_landed(spark, ARCHIVE_PAYLOADS, fetcher.archive_folder)
    )
    assert collect_sorted(history_df, "date") == [day("2021-01-04")]


def test_bursts_are_throttled_and_same_day_runs_share_quota(spark, tmp_path):
    configs_df = create_configs_df(
        spark, config(1, SINGLE_POINT_BOUNDS, history_start_date="2015-06-01")
    )
    waits = []
    quota = Quota(
        minute=3.5 * ARCHIVE_COST, hour=4.5 * ARCHIVE_COST, day=5.5 * ARCHIVE_COST
    )
    fetcher = make_fetcher(
        tmp_path, make_fake_provider(), quota, one_day=True, sleep=waits.append
    )
    assert fetcher.fetch_configs(configs_df) == {"archive": 4, "forecast": 1}
    assert waits == [61, 3601]
    assert [fetcher.fetch_configs(configs_df)["archive"] for _ in range(2)] == [1, 0]


def test_rate_limited_request_is_retried_after_reported_quota_resets(spark, tmp_path):
    wait_marker = tmp_path / "waited"
    get = make_fake_provider(
        lambda params: None if wait_marker.exists() else RATE_LIMIT_RESPONSE
    )
    fetcher = make_fetcher(
        tmp_path, get, sleep=lambda seconds: wait_marker.write_text(str(seconds))
    )
    payload_counts = fetcher.fetch_configs(
        create_configs_df(spark, config(1, SINGLE_POINT_BOUNDS))
    )
    assert (payload_counts, wait_marker.read_text()) == (
        {"archive": 2, "forecast": 1},
        "3601",
    )


@pytest.mark.parametrize(
    ("reason", "expected"), [("Some limit", [300, 300]), ("Daily limit", [])]
)
def test_persistent_rate_limiting_raises_quota_exceeded(
    spark, tmp_path, reason, expected
):
    waits = []
    get = make_fake_provider(lambda params: json.dumps({"reason": reason}))
    fetcher = make_fetcher(tmp_path, get, one_day=True, sleep=waits.append)
    with pytest.raises(QuotaExceededError):
        fetcher.fetch_configs(create_configs_df(spark, config(1)))
    assert waits == expected


def test_failed_requests_land_as_invalid_payloads_and_only_those_are_refetched(
    spark, tmp_path
):
    def fail_for_2020(params):
        if params["start_date"] < "2021":
            raise ConnectionError

    configs_df = create_configs_df(spark, config(1, SINGLE_POINT_BOUNDS))
    fetcher = make_fetcher(tmp_path, make_fake_provider(fail_for_2020))
    fetcher.fetch_configs(configs_df)
    invalid_df = unsound_archives(
        read_landed(spark, ARCHIVE_PAYLOADS, fetcher.archive_folder)
    )
    assert collect_sorted(invalid_df, "failed_check") == ["data"]
    assert collect_sorted(fetcher.ledger(spark).read(WASTED_UNITS), "units") == [
        2 * ARCHIVE_COST
    ]
    payload_counts = make_fetcher(tmp_path, make_fake_provider()).fetch_configs(
        configs_df
    )
    assert payload_counts == {"archive": 1, "forecast": 0}


@pytest.mark.parametrize(("turns_a_day", "tries_each"), [(4.5, 1), (7.5, 2)])
def test_retries_stay_within_daily_quota(spark, tmp_path, turns_a_day, tries_each):
    attempt_log = tmp_path / "tries"

    def failing_get(url):
        with attempt_log.open("a") as log:
            log.write(f"{url}\n")
        raise ConnectionError

    quota = Quota(day=turns_a_day * ARCHIVE_COST)
    fetcher = make_fetcher(tmp_path, failing_get, quota, one_day=True)
    fetcher.fetch_configs(create_configs_df(spark, config(1, SINGLE_POINT_BOUNDS)))
    assert (
        list(Counter(attempt_log.read_text().splitlines()).values()) == [tries_each] * 3
    )


def test_fetching_repair_plan_fills_all_gaps(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2020-12-30")])
    )
    date_range = day("2020-12-01"), day("2021-01-04")
    assert plan_repairs(spark, store.root, *date_range) == 3
    fetcher = make_fetcher(tmp_path, make_fake_provider())
    assert fetcher.fetch_repairs(spark, store.root) == {"archive": 3, "forecast": 0}
    assert repair_gaps(
        spark, fetcher.archive_folder, store.root, *date_range
    ).after.passed


def test_server_errors_are_retried_and_rate_limit_responses_are_returned(monkeypatch):
    status_codes = iter([503, 500, 429])

    def fake_urlopen(url, timeout):
        raise HTTPError(
            url, next(status_codes), "", {}, io.BytesIO(RATE_LIMIT_RESPONSE.encode())
        )

    monkeypatch.setattr(provider_module, "urlopen", fake_urlopen)
    assert Provider("", "", retry_waits=(0, 0), get=http_get).ask("address") == (
        RATE_LIMIT_RESPONSE,
        3,
    )


@pytest.mark.parametrize(
    "quota", [FREE_QUOTA, Quota(40, 1e6, 2000), Quota(1e6, 100, 1e9)]
)
def test_requests_are_scheduled_in_earliest_minute_with_capacity(spark, quota):
    expected_minutes, now = [], 0
    quota_windows = [(1, quota.minute), (60, quota.hour), (1440, quota.day)]

    def has_capacity(window_size, limit):
        n_sent = sum(
            minute // window_size == now // window_size for minute in expected_minutes
        )
        return (n_sent + 1) * ARCHIVE_COST <= limit

    while len(expected_minutes) < 700:
        if all(has_capacity(*window) for window in quota_windows):
            expected_minutes.append(now)
        else:
            now += 1

    requests_df = spark.range(700).selectExpr(
        "double(id) AS latitude", "0D AS longitude", "1 AS start_date", "1 AS end_date"
    )
    scheduled_df = assign_minutes(requests_df, quota)
    assert (
        collect_sorted(scheduled_df, "(day_no * 24 + hour_no) * 60 + minute_no")
        == expected_minutes
    )
    expected_sizes = [
        expected_minutes.count(minute) for minute in sorted(set(expected_minutes))
    ]
    budget = QuotaBudget(quota)
    elapsed_seconds = 0
    burst_sizes = []
    while sum(burst_sizes) < 700:
        capacity, limiting_window = budget.room(elapsed_seconds)
        burst_sizes.append(min(capacity, 700 - sum(burst_sizes)))
        budget.spend(elapsed_seconds, capacity * ARCHIVE_COST)
        elapsed_seconds += 0 if capacity else QUOTA_WAITS[limiting_window]
    assert list(filter(None, burst_sizes)) == expected_sizes


def test_config_file_can_omit_id_run_date_and_grid_step(spark, tmp_path):
    settings = {
        name: value for name, value in config(0).items() if value and name != "as_of"
    }
    (tmp_path / "config.json").write_text(json.dumps(settings, indent=4))
    configs_df = resolve_usable_configs(
        read_configs(spark, str(tmp_path / "config.json"), day("2021-03-03"))
    )
    assert collect_sorted(configs_df, "history_end", "config_id IS NULL") == [
        (day("2021-03-01"), False)
    ]
    points = collect_sorted(expand_grids(configs_df), "latitude", "longitude")
    assert points == [(lat, lon) for lat in range(47, 56, 2) for lon in range(5, 16, 2)]

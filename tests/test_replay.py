"""Test fetch replay and quota usage aggregation. All provider responses are synthetic."""

from gridclim.jobs.replay import FETCH_OUTCOMES, replay_fetch
from gridclim.plans.quota import summarise_quota_usage
from gridclim.queries.fetching import provider_fetch
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    FETCH_CONFIGS,
    FORECAST_PAYLOADS,
    PROVIDER_ANSWERS,
)
from gridclim.sources.provider import ARCHIVE_COST, Quota
from gridclim.sources.store import Store
from tests.brute_force import read_rows
from tests.building import (
    make_archive_payload,
    config,
    day,
    forecast,
    create_df,
    parse_utc_timestamp,
    collect_sorted,
)
from tests.comparing import run_sql

PLANNED_SQL = """
    SELECT 'archive' AS kind, latitude, longitude, start_date, end_date FROM ${archive_requests}
    UNION
    SELECT 'forecast', latitude, longitude,
        min(as_of - forecast_past_days), max(as_of + forecast_days - 1)
    FROM ${config_points}
    GROUP BY as_of, latitude, longitude
"""


def test_batched_attempts_respect_rate_limit_and_backoff(spark, tmp_path):
    responses_by_lat = {
        40: [(200, "limit"), (200, None)],
        42: [(503, "Daily limit"), (None, None), (200, None)],
        44: [(429, "HOURLY Limit exceeded"), (400, None), (200, None)],
        46: [(500, None)] * 4,
        48: [(500, None)],
    }
    dates = {"start_date": day("2021-01-01"), "end_date": day("2021-01-04")}
    request_fields = {"kind": "archive", "asked_longitude": 5.0, **dates}
    recording = [
        request_fields
        | {
            "answer_id": 10 * lat + i,
            "asked_latitude": lat,
            "status": status,
            "reason": reason,
        }
        for lat, responses in responses_by_lat.items()
        for i, (status, reason) in enumerate(responses)
    ]
    fetch_config = config(1, (40.0, 49.0, 5.0, 5.0), history_start_date="2021-01-01")
    inputs = create_df(spark, FETCH_CONFIGS, [fetch_config]), create_df(
        spark, PROVIDER_ANSWERS, recording * 2
    )
    store = Store(spark, str(tmp_path))
    quota = Quota(minute=2.5 * ARCHIVE_COST)
    report = replay_fetch(
        *inputs, store.root, day("1970-01-01"), quota, retry_waits=(2, 90)
    )

    assert report == {"archive": 2, "forecast": 0, "requests": 10}
    minute_expr = "unix_seconds(last_tried_at) DIV 60"
    columns = "kind", "latitude", "outcome", "n_tries", minute_expr
    outcomes = collect_sorted(store.read(FETCH_OUTCOMES), *columns)
    assert outcomes == [
        ("archive", 40, "delivered", 1, 0),
        ("archive", 42, "delivered", 3, 66),
        ("archive", 44, "rejected", 2, 63),
        ("archive", 46, "failed", 3, 66),
        ("archive", 48, "unanswered", 2, 64),
        *(("forecast", lat, "unanswered", 1, 0) for lat in responses_by_lat),
    ]
    stored_payloads = collect_sorted(
        store.read(ARCHIVE_PAYLOADS), "payload_id", "unix_seconds(fetched_at)"
    )
    assert stored_payloads == [(400, 0), (422, 66 * 60)]


def test_planned_request_outcomes_match_recorded_responses(spark, small_data):
    responses_by_request = {}
    for row in read_rows(small_data, "provider_answers"):
        key = tuple(row[name] for name in list(PROVIDER_ANSWERS.columns)[1:6])
        responses_by_request.setdefault(key, {})[row["answer_id"]] = (
            row["status"],
            row["reason"] or "",
        )

    def get_expected_outcome(responses):
        for n_tries, (response_id, (status, reason)) in enumerate(
            sorted(responses.items())[:6], 1
        ):
            if status == 200:
                return "delivered", n_tries, response_id
            if (
                status is not None
                and status // 100 != 5
                and "limit" not in reason.lower()
            ):
                return "rejected", n_tries, None
        return (
            ("failed", 6, None)
            if len(responses) >= 6
            else ("unanswered", len(responses) + 1, None)
        )

    planned_requests = sorted(
        tuple(row.values()) for row in run_sql(small_data, PLANNED_SQL).to_pylist()
    )
    outcomes_df = provider_fetch(spark, small_data).drop("last_tried_at")
    expected = [
        (*key, *get_expected_outcome(responses_by_request.get(key, {})))
        for key in planned_requests
    ]
    assert collect_sorted(outcomes_df, *outcomes_df.columns) == expected


def test_quota_is_not_exceeded_when_usage_equals_limit(spark):
    forecasts = [forecast(i, "2021-01-06T23:59:59", None) for i in range(500)] * 2
    archives = [
        make_archive_payload(i, "2021-01-06T23:58:00", "2021-01-01", [])
        for i in range(20)
    ]
    payload_dfs = create_df(spark, ARCHIVE_PAYLOADS, archives), create_df(
        spark, FORECAST_PAYLOADS, forecasts
    )
    usage_df = summarise_quota_usage(*payload_dfs)
    seconds_to_midnight = f"{parse_utc_timestamp('2021-01-07').timestamp():.0f} - unix_seconds(period_start)"
    assert collect_sorted(
        usage_df, seconds_to_midnight, "units_spent", "units_left", "exceeded"
    ) == [
        (60, 600.0, 0.0, False),
        (120, 626.0, 0.0, True),
        (3600, 1226.0, 3774.0, False),
        (86400, 1226.0, 8774.0, False),
    ]

"""Tests that maintenance jobs recover from interruption and are idempotent."""

import pytest

from gridclim.jobs import history, maintenance, weeks
from gridclim.jobs.bootstrap import bootstrap
from gridclim.jobs.repair import payloads_for_gaps, repair_gaps
from gridclim.operators.gaps import HealthCheckResult, StoredDays
from gridclim.plans.requests import REPAIR_PLAN
from gridclim.queries.data_folder import get_table_path, copy_to_scratch_store
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    METRICS,
    MODEL_SOURCE,
    WEATHER_TABLES,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
)
from gridclim.sources.quarantine import (
    UNKEYED_READINGS,
    INVALID_ARCHIVES,
    INVALID_FORECASTS,
    Quarantine,
)
from tests.building import (
    HERE,
    THERE,
    make_archive_payload,
    make_daily_row,
    day,
    days,
    create_populated_store,
    forecast,
    make_forecast_body,
    create_df,
    add_row_index,
    write_landing_file,
    make_reading,
    collect_sorted,
    make_weekly_row,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopped_after_writing

METRIC = METRICS[0]
WEDNESDAY = day("2021-01-06")


def test_daily_run_writes_both_tables_atomically(spark, tmp_path):
    store = create_populated_store(
        spark,
        tmp_path,
        (DAILY_HISTORY, [make_daily_row("2021-01-04", HERE)]),
        (DAILY_FORECAST, [make_daily_row("2021-01-05", THERE)]),
    )
    fetched_at = "2021-01-06T04:00"
    archive_payloads = [
        make_archive_payload(1, fetched_at, "2021-01-03", [2.0, 2.0], HERE),
        make_archive_payload(2, fetched_at, "2021-01-04", [3.0], THERE),
        make_archive_payload(3, fetched_at, "2021-01-04", [4.0], names=["snowfall"]),
    ]
    forecast_payloads = [
        forecast(1, fetched_at, make_forecast_body(["2021-01-07"], [9.0])),
        forecast(2, fetched_at, ""),
    ]
    landing_folders = write_landing_file(
        tmp_path, ARCHIVE_PAYLOADS, archive_payloads
    ), write_landing_file(tmp_path, FORECAST_PAYLOADS, forecast_payloads)

    def read_stored_values():
        return [
            collect_sorted(store.read(table), METRIC)
            for table in (DAILY_HISTORY, DAILY_FORECAST)
        ]

    with stopped_after_writing(DAILY_FORECAST):
        maintenance.run_daily(spark, *landing_folders, store.root, WEDNESDAY)
    assert read_stored_values() == [[1.0], [1.0]]

    for n_added, n_skipped in [(1, 1), (0, 2)]:
        report = maintenance.run_daily(spark, *landing_folders, store.root, WEDNESDAY)
        assert (report["history_added"], report["history_skipped"]) == (
            n_added,
            n_skipped,
        )
        assert read_stored_values() == [[1.0, 3.0], [9.0]]

    no_data_report = maintenance.run_daily(
        spark, *landing_folders, store.root, day("2021-01-07")
    )
    assert set(no_data_report.values()) == {0}
    assert read_stored_values() == [[1.0, 3.0], [9.0]]


def test_forecast_date_range_is_configurable(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, (DAILY_HISTORY, []))
    january_body = make_forecast_body(days("2021-01-01", "2021-01-31"), [1.0] * 31)
    forecast_folder = write_landing_file(
        tmp_path, FORECAST_PAYLOADS, [forecast(1, "2021-01-06T04:00", january_body)]
    )
    archive_folder = write_landing_file(tmp_path, ARCHIVE_PAYLOADS, [])
    maintenance.run_daily(
        spark, archive_folder, forecast_folder, store.root, WEDNESDAY, past_days=3
    )
    assert collect_sorted(store.read(DAILY_FORECAST), "date") == days(
        "2021-01-03", "2021-01-21"
    )
    maintenance.run_daily(
        spark, archive_folder, forecast_folder, store.root, WEDNESDAY, forecast_days=7
    )
    assert collect_sorted(store.read(DAILY_FORECAST), "date") == days(
        "2021-01-05", "2021-01-12"
    )
    with pytest.raises(ValueError, match="1 to 16"):
        maintenance.run_daily(
            spark,
            archive_folder,
            forecast_folder,
            store.root,
            WEDNESDAY,
            forecast_days=17,
        )


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, *folders: bootstrap(spark, "archive", *folders, WEDNESDAY),
        lambda spark, *folders: maintenance.run_daily(spark, *folders, WEDNESDAY),
        lambda spark, *folders: maintenance.catch_up(
            spark, *folders, WEDNESDAY, WEDNESDAY
        ),
    ],
    ids=["bootstrap", "daily", "catch_up"],
)
def test_invalid_payloads_are_quarantined_regardless_of_date(spark, tmp_path, job):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, []), (WEEKLY_HISTORY, [])
    )
    current_ts = "2021-01-06T04:00"
    stale_ts = "1999-01-01T00:00"
    landing_root = tmp_path / "just landed"
    archive_payloads = [
        make_archive_payload(1, current_ts, "2021-01-04", [1.0]),
        make_archive_payload(2, current_ts, "2021-01-04", []),
        make_archive_payload(3, stale_ts, "1990-01-01", [1.0], names=["snowfall"]),
    ]
    forecast_payloads = [
        forecast(1, current_ts, make_forecast_body(["2021-01-07"], [9.0])),
        forecast(2, stale_ts, ""),
    ]
    landing_folders = write_landing_file(
        landing_root, ARCHIVE_PAYLOADS, archive_payloads
    ), write_landing_file(landing_root, FORECAST_PAYLOADS, forecast_payloads)
    job(spark, *landing_folders, store.root)
    write_landing_file(
        landing_root,
        ARCHIVE_PAYLOADS,
        [make_archive_payload(4, stale_ts, "2030-01-01", [])],
    )
    job(spark, *landing_folders, store.root)
    assert collect_sorted(Quarantine(store).read(INVALID_ARCHIVES), "payload_id") == [
        2,
        3,
        4,
    ]
    assert collect_sorted(Quarantine(store).read(INVALID_FORECASTS), "payload_id") == [
        2
    ]


def test_landing_file_is_validated_only_once(spark, tmp_path):
    quarantine = Quarantine(create_populated_store(spark, tmp_path))
    folder = write_landing_file(
        tmp_path, FORECAST_PAYLOADS, [forecast(1, "2021-01-06T04:00", "")]
    )
    assert quarantine.add_landed(forecast=folder) == {"forecast": 1}
    # Corrupt the processed file so that reading it again would fail.
    next(tmp_path.glob("forecast_payloads.parquet/*")).write_bytes(b"damaged")
    write_landing_file(
        tmp_path, FORECAST_PAYLOADS, [forecast(2, "2021-01-06T04:00", "")]
    )
    assert quarantine.add_landed(forecast=folder) == {"forecast": 1}


def test_weekly_run_prunes_other_month_partitions(spark, tmp_path):
    daily_rows = [make_daily_row(dt) for dt in days("2020-03-01", "2020-05-31")]
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, daily_rows), (WEEKLY_HISTORY, [])
    )
    # Corrupt the other month partitions so that scanning either would fail.
    for file in tmp_path.rglob("month_band=20200[35]*/*.parquet"):
        file.write_bytes(b"damaged")
    assert maintenance.run_weekly(spark, store.root, day("2020-04-15")) == 1


def test_repair_decodes_only_payloads_overlapping_gaps(spark):
    dates = days("2021-01-01", "2021-01-09")
    fetched_at = "2021-01-12T04:00"
    payloads = [
        make_archive_payload(i, fetched_at, f"2021-01-0{i}", [1.0, 1.0])
        for i in range(1, 9)
    ]
    archives_df = create_df(spark, ARCHIVE_PAYLOADS, payloads)
    for missing_date, expected_ids in [(None, []), (day("2021-01-05"), [4, 5])]:
        history_df = create_df(
            spark,
            DAILY_HISTORY,
            [make_daily_row(dt) for dt in dates if dt != missing_date],
        )
        stored_days = StoredDays.of(history_df, dates[0], dates[-1])
        assert (
            collect_sorted(payloads_for_gaps(archives_df, stored_days), "payload_id")
            == expected_ids
        )


def test_weekly_run_appends_previous_week_once_and_only_on_wednesday(spark, tmp_path):
    daily_rows = [make_daily_row(dt) for dt in days("2020-12-21", "2021-01-04")]
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, daily_rows), (WEEKLY_HISTORY, [])
    )
    run_dates = [*days("2021-01-04", "2021-01-10"), WEDNESDAY, day("2021-01-27")]
    added_counts = [
        maintenance.run_weekly(spark, store.root, as_of) for as_of in run_dates
    ]
    assert added_counts == [0, 0, 1, 0, 0, 0, 0, 0, 0]
    weekly_rows = collect_sorted(
        store.read(WEEKLY_HISTORY), "year", "week", "precipitation_sum"
    )
    assert weekly_rows == [(2020, 53, 7.0)]


def test_catch_up_ending_on_tuesday_defers_latest_weekly_rollup(spark, tmp_path):
    daily_rows = [make_daily_row(dt) for dt in days("2020-12-28", "2021-01-10")]
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, daily_rows), (WEEKLY_HISTORY, [])
    )
    landing_folders = write_landing_file(
        tmp_path, ARCHIVE_PAYLOADS, []
    ), write_landing_file(tmp_path, FORECAST_PAYLOADS, [])
    maintenance.catch_up(
        spark, *landing_folders, store.root, WEDNESDAY, day("2021-01-12")
    )
    assert collect_sorted(store.read(WEEKLY_HISTORY), "week") == [53]


def test_catch_up_matches_incremental_runs(spark, odd_data):
    landing_folders = get_table_path(odd_data, ARCHIVE_PAYLOADS), get_table_path(
        odd_data, FORECAST_PAYLOADS
    )
    catch_up_store, incremental_store = (
        copy_to_scratch_store(spark, odd_data, *WEATHER_TABLES) for _ in range(2)
    )
    run_dates = days("2021-01-05", "2021-01-07")
    maintenance.catch_up(
        spark, *landing_folders, catch_up_store.root, run_dates[0], run_dates[-1]
    )
    for as_of in run_dates:
        maintenance.run_daily(spark, *landing_folders, incremental_store.root, as_of)
        maintenance.run_weekly(spark, incremental_store.root, as_of)
    for table in WEATHER_TABLES:
        assert_same_rows(
            catch_up_store.read(table).drop("idx"),
            incremental_store.read(table).drop("idx"),
        )


def test_repair_backfills_from_landed_payloads_and_plans_remaining_gaps(
    spark, tmp_path
):
    daily_rows = [
        make_daily_row("2020-12-28"),
        make_daily_row("2021-01-03", value=None),
    ]
    store = create_populated_store(spark, tmp_path, (DAILY_HISTORY, daily_rows))
    payloads = [
        make_archive_payload(1, "2021-01-06T04:00", "2021-01-02", [2.0, 2.0], HERE),
        make_archive_payload(2, "2021-01-06T04:00", "2021-01-01", [2.0], THERE),
    ]
    archive_folder = write_landing_file(tmp_path, ARCHIVE_PAYLOADS, payloads)
    for n_missing, filled_dates in [(5, [day("2021-01-02")]), (4, [])]:
        result = repair_gaps(
            spark, archive_folder, store.root, day("2020-12-28"), day("2021-01-03")
        )
        assert (result.before, result.after) == (
            HealthCheckResult(1, n_missing),
            HealthCheckResult(1, 4),
        )
        assert collect_sorted(result.cells, "date") == filled_dates
        assert collect_sorted(store.read(DAILY_HISTORY), METRIC) == [None, 1.0, 2.0]
        plan = collect_sorted(store.read(REPAIR_PLAN), "start_date", "n_days")
        assert plan == [(day("2020-12-29"), 3), (day("2021-01-01"), 1)]


@pytest.fixture
def feed(tmp_path):
    readings = [
        make_reading(1, "2021-01-05T01:00", "2021-01-02", HERE, 2.0),
        make_reading(2, "2021-01-05T01:00", "2021-01-03", HERE, 3.0),
        make_reading(3, "2021-01-05T02:00", "2021-01-03", HERE, 4.0),
        make_reading(4, "2021-01-05T02:00", None),
    ]
    return write_landing_file(tmp_path, DAILY_FEED, readings)


def test_append_readings_skips_existing_keys(spark, tmp_path, feed):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2021-01-02")])
    )
    reports = [history.append_readings(spark, feed, store.root) for _ in range(2)]
    assert reports == [
        {"added": 1, "skipped": 2, "quarantined": 1},
        {"added": 0, "skipped": 3, "quarantined": 0},
    ]
    assert collect_sorted(store.read(DAILY_HISTORY), METRIC) == [1.0, 3.0]


def test_merge_readings_upserts_latest_reading(spark, tmp_path, feed):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2021-01-02")])
    )
    for expected_actions in (["inserted", "updated"], []):
        assert (
            collect_sorted(history.merge_readings(spark, feed, store.root), "action")
            == expected_actions
        )
        assert collect_sorted(store.read(DAILY_HISTORY), METRIC) == [2.0, 4.0]
    assert collect_sorted(Quarantine(store).read(UNKEYED_READINGS), "reading_id") == [4]


def test_refresh_revised_updates_daily_and_weekly_history_atomically(
    spark, tmp_path, feed
):
    weekly_rows = add_row_index(
        [
            make_weekly_row(2020, 52),
            make_weekly_row(2020, 53),
            make_weekly_row(2020, 53),
        ]
    )
    daily_rows = [make_daily_row("2020-12-28", value=9.0), make_daily_row("2021-01-02")]
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, daily_rows), (WEEKLY_HISTORY, weekly_rows)
    )
    with stopped_after_writing(WEEKLY_HISTORY):
        weeks.refresh_revised(spark, feed, store.root, WEDNESDAY)
    for expected_counts in ([(2, 3, 2)], []):
        refreshed_df = weeks.refresh_revised(spark, feed, store.root, WEDNESDAY)
        assert (
            collect_sorted(refreshed_df, "n_changed", "n_days", "n_replaced")
            == expected_counts
        )
        assert collect_sorted(store.read(DAILY_HISTORY), METRIC) == [2.0, 4.0, 9.0]
        assert collect_sorted(store.read(WEEKLY_HISTORY), "week", METRIC) == [
            (52, 1.0),
            (53, 5.0),
        ]


def test_roll_over_moves_rows_exactly_once_and_preserves_write_order(spark, tmp_path):
    outlook_rows = [
        make_weekly_row(2020, 53, value=value, source=MODEL_SOURCE)
        for value in (3.0, 2.0)
    ]
    outlook_rows = add_row_index(
        [*outlook_rows, make_weekly_row(2020, 52, source=MODEL_SOURCE)]
    )
    history_rows = [make_weekly_row(2020, 53, idx=500)]
    store = create_populated_store(
        spark,
        tmp_path,
        (WEEKLY_HISTORY, history_rows),
        (WEEKLY_FORECAST, outlook_rows[::-1]),
    )
    with stopped_after_writing(WEEKLY_FORECAST):
        weeks.roll_over(spark, store.root, 2020, 53)
    assert [weeks.roll_over(spark, store.root, 2020, 53) for _ in range(2)] == [2, 0]
    actual = collect_sorted(store.read(WEEKLY_HISTORY), "idx", METRIC)
    assert actual == [(500, 1.0), (501, 3.0), (502, 2.0)]
    assert collect_sorted(store.read(WEEKLY_FORECAST), "week") == [52]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (weeks.backfill, WEEKLY_HISTORY),
        (weeks.reconcile, WEEKLY_HISTORY),
        (weeks.compact_history, WEEKLY_HISTORY),
        (weeks.merge_outlook, WEEKLY_FORECAST),
    ],
    ids=["backfill", "reconcile", "compact_history", "merge_outlook"],
)
def test_weekly_job_writes_returned_rows_and_is_idempotent(spark, odd_data, job, table):
    store = copy_to_scratch_store(spark, odd_data, *WEATHER_TABLES)
    returned_df = job(spark, store.root)
    first_run_df = store.read(table).drop("idx")
    assert not returned_df.isEmpty()
    assert returned_df.select(*first_run_df.columns).exceptAll(first_run_df).isEmpty()
    job(spark, store.root)
    assert_same_rows(store.read(table).drop("idx"), first_run_df)

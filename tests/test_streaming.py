"""Streaming results are independent of row order, micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from gridclim.queries.data_folder import get_table_path
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FEED,
    DAILY_FORECAST,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    LOOKUP_REQUESTS,
    METRICS,
    Table,
)
from gridclim.sources.quarantine import UNKEYED_READINGS, Quarantine
from gridclim.sources.store import Store
from gridclim.streaming import errors, gap_watch, ingest, lookups, rollup
from gridclim.streaming.runner import TriggerConfig, await_streams
from tests.building import (
    HERE,
    THERE,
    make_archive_payload,
    day,
    forecast,
    make_forecast_body,
    write_landing_file,
    make_reading,
    collect_sorted,
)
from tests.stopping import SimulatedCrashError

METRIC = METRICS[0]


class CrashAfterWrite(TriggerConfig):
    """Crashes after writing a batch but before checkpointing it, so a restart replays the batch."""

    def start(self, name, stream, store_folder, write):
        def write_then_crash(batch_df, store):
            write(batch_df, store)
            raise SimulatedCrashError(name)

        return super().start(name, stream, store_folder, write_then_crash)


@dataclass
class StreamCase:
    inputs: list[Table]
    start: Callable
    result: Table | Callable
    stored: tuple[Table, ...] = ()


def start_gap_watch(spark, feed, store, pace):
    return gap_watch.start_gap_watch(spark, feed, store, day("2020-11-18"), pace)


def start_lookups(spark, requests, store, pace):
    return lookups.start_daily_lookups(
        spark, requests, store, store, day("2021-01-05"), pace
    )


STREAMS = {
    "stream_history_ingest": StreamCase(
        [ARCHIVE_PAYLOADS],
        ingest.start_history_ingest,
        ingest.streamed_cells,
        (DAILY_HISTORY,),
    ),
    "stream_forecast_refresh": StreamCase(
        [FORECAST_PAYLOADS], ingest.start_forecast_refresh, ingest.streamed_forecast
    ),
    "stream_feed_dedupe": StreamCase(
        [DAILY_FEED], ingest.start_feed_dedupe, ingest.DISTINCT_READINGS
    ),
    "stream_weekly_rollup": StreamCase(
        [DAILY_FEED], rollup.start_weekly_rollup, rollup.FEED_WEEKS
    ),
    "stream_gap_watch": StreamCase(
        [DAILY_FEED], start_gap_watch, gap_watch.feed_status
    ),
    "stream_daily_lookups": StreamCase(
        [LOOKUP_REQUESTS],
        start_lookups,
        lookups.ANSWERS,
        (DAILY_HISTORY, DAILY_FORECAST),
    ),
    "stream_forecast_errors": StreamCase(
        [FORECAST_PAYLOADS, DAILY_FEED],
        errors.start_forecast_errors,
        errors.FORECAST_ERRORS,
    ),
}


def get_last_written_partitions(store, table):
    """Return the table's partitions written by the latest commit."""
    snapshot = store.snapshot()
    split_paths = (folder.split("/") for folder in snapshot.tables[table.name].folders)
    return [
        parts[-1] for parts in split_paths if parts[0] == f"version={snapshot.version}"
    ]


def split_rows_in_half(data_dir, table):
    rows = pq.read_table(get_table_path(data_dir, table))
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    return rows.take(shuffled_indices[::2]), rows.take(shuffled_indices[1::2])


def test_history_ingest_keeps_earliest_fetch_when_it_arrives_late(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for payload_id, hour in [(1, "05"), (2, "04"), (3, "06")]:
        payload = make_archive_payload(
            payload_id, f"2021-01-06T{hour}:00", "2021-01-04", [float(hour)]
        )
        landing_dir = write_landing_file(tmp_path, ARCHIVE_PAYLOADS, [payload])
        await_streams(ingest.start_history_ingest(spark, landing_dir, store.root))
    assert collect_sorted(
        ingest.streamed_cells(store.snapshot()), "payload_id", METRIC
    ) == [(2, 4.0)]


def test_forecast_refresh_overwrites_location_only_for_newer_runs(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for payload_id, hour in [(1, "04"), (2, "06"), (3, "05")]:
        body = make_forecast_body([f"2021-01-{hour}"], [1.0])
        payload = forecast(payload_id, f"2021-01-04T{hour}:00", body)
        landing_dir = write_landing_file(tmp_path, FORECAST_PAYLOADS, [payload])
        await_streams(ingest.start_forecast_refresh(spark, landing_dir, store.root))
    assert collect_sorted(store.read(DAILY_FORECAST), "day(date)") == [6]


def test_rollup_rewrites_only_affected_weeks_and_quarantines_late_readings(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    batches = [
        [
            make_reading(1, "2020-12-30T06:00", "2020-12-28", HERE, 9.0),
            make_reading(3, "2021-01-06T06:00", "2021-01-06"),
            make_reading(4, "2021-01-06T06:00", None),
            make_reading(7, "2021-02-03T06:00", "2021-02-01"),
        ],
        [
            make_reading(2, "2020-12-30T05:00", "2020-12-28", HERE, 1.0),
            make_reading(5, "2021-01-05T23:00", "2021-01-03", HERE, 2.0),
            make_reading(6, "2021-01-06T00:00", "2021-01-02"),
        ],
    ]
    for readings in batches:
        query = rollup.start_weekly_rollup(
            spark, write_landing_file(tmp_path, DAILY_FEED, readings), store.root
        )
        await_streams(query)

    weeks = collect_sorted(store.read(rollup.FEED_WEEKS), "week", "n_days", METRIC)
    assert weeks == [(1, 1, 1.0), (5, 1, 1.0), (53, 2, 1.5)]
    assert not query.lastProgress.stateOperators
    assert get_last_written_partitions(store, rollup.FIRST_READINGS) == [
        "week_band=20205309"
    ]
    late_df = Store(spark, rollup.get_late_readings_folder(store.root)).read(
        rollup.LATE_READINGS
    )
    assert collect_sorted(late_df, "reading_id") == [6]
    assert collect_sorted(Quarantine(store).read(UNKEYED_READINGS), "reading_id") == [4]


def test_gap_watch_reports_lag_for_idle_location_without_rewriting_it(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    arrived_at = "2021-01-01T00:00"
    first_batch = [
        make_reading(1, arrived_at, "2020-11-18", HERE),
        make_reading(2, arrived_at, "2020-11-18", THERE),
    ]
    for readings in (first_batch, [make_reading(3, arrived_at, "2020-11-21", THERE)]):
        query = start_gap_watch(
            spark,
            write_landing_file(tmp_path, DAILY_FEED, readings),
            store.root,
            TriggerConfig(),
        )
        await_streams(query)
    status_df = gap_watch.feed_status(store.snapshot())
    assert collect_sorted(status_df, "latitude", "n_missing", "days_behind") == [
        (47, 0, 3),
        (49, 2, 0),
    ]
    assert get_last_written_partitions(store, gap_watch.FEED_STATUS) == [
        "latitude_band=49"
    ]
    assert not query.lastProgress.stateOperators

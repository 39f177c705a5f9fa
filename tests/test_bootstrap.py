"""Tests for the initial load and the end-to-end deployment flow."""

import numpy as np
import pytest

from gridclim.jobs.bootstrap import bootstrap
from gridclim.jobs.deployment import deploy
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_HISTORY,
    FORECAST_PAYLOADS,
    MODEL_SOURCE,
    WEATHER_TABLES,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
)
from gridclim.sources.history_files import HEADER
from gridclim.sources.landing import EmptySourceError
from gridclim.sources.quarantine import (
    BAD_LINES,
    INVALID_ARCHIVES,
    INVALID_FORECASTS,
    Quarantine,
)
from gridclim.sources.store import Store
from tests.building import (
    make_archive_payload,
    csv_line,
    make_daily_row,
    day,
    days,
    create_populated_store,
    forecast,
    make_forecast_body,
    create_df,
    write_landing_file,
    collect_sorted,
    make_weekly_row,
)
from tests.stopping import stopped_after_writing

AS_OF = day("2021-01-06")


def write_csv_folder(tmp_path, lines):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "history.csv").write_text("\n".join([",".join(HEADER), *lines]))
    return str(tmp_path / "csv")


@pytest.fixture
def forecasts(tmp_path):
    body = make_forecast_body(days("2021-01-04", "2021-01-22"), [1.0] * 19)
    payloads = [
        forecast(1, "2021-01-06T05:00", body),
        forecast(2, "2021-01-06T05:00", body[:-1]),
    ]
    return write_landing_file(tmp_path, FORECAST_PAYLOADS, payloads)


def test_bootstrap_is_atomic_idempotent_and_skipped_once_deployed(
    spark, tmp_path, forecasts
):
    lines = [*map(csv_line, days("2020-12-26", "2021-01-04")), "not a row"]
    csv_folder = write_csv_folder(tmp_path, lines)
    store = Store(spark, str(tmp_path / "store"))

    def run_bootstrap():
        return bootstrap(spark, "csv", csv_folder, forecasts, store.root, AS_OF)

    with stopped_after_writing(WEEKLY_HISTORY):
        run_bootstrap()
    assert not store.snapshot().tables

    for _ in range(2):
        assert run_bootstrap() == {
            "daily_history": 10,
            "daily_forecast": 17,
            "weekly_history": 1,
        }
        assert [store.read(table).count() for table in WEATHER_TABLES] == [10, 17, 1, 0]
    assert collect_sorted(Quarantine(store).read(BAD_LINES), "line_text") == [
        "not a row"
    ]
    assert collect_sorted(
        Quarantine(store).read(INVALID_FORECASTS), "failed_check"
    ) == ["json"]

    with store.transaction() as txn:
        outlook_df = create_df(
            spark, WEEKLY_FORECAST, [make_weekly_row(2021, 1, source=MODEL_SOURCE)]
        )
        txn.append(WEEKLY_FORECAST, outlook_df)
    assert run_bootstrap() == {}
    assert store.snapshot().version == txn.version


def test_bootstrap_without_valid_rows_fails_but_quarantines_payloads(
    spark, tmp_path, forecasts
):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2020-01-01")])
    )
    invalid_payload = make_archive_payload(
        1, "2021-01-06T04:00", "2021-01-04", [1.0], step_seconds=3600
    )
    archive_folder = write_landing_file(tmp_path, ARCHIVE_PAYLOADS, [invalid_payload])
    with pytest.raises(EmptySourceError, match="daily_history"):
        bootstrap(spark, "archive", archive_folder, forecasts, store.root, AS_OF)
    assert store.read(DAILY_HISTORY).count() == 1
    assert collect_sorted(Quarantine(store).read(INVALID_ARCHIVES), "failed_check") == [
        "axis"
    ]


def test_bootstrap_rejects_unknown_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="mode"):
        bootstrap(spark, "xml", "history", "forecasts", str(tmp_path), AS_OF)

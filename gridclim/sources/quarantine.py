"""Quarantine invalid input records so that nothing is silently dropped."""

from __future__ import annotations

import re
import threading
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from gridclim.runtime import run_in_parallel
from gridclim.schema import (
    ARCHIVE_PAYLOADS,
    DAILY_FEED,
    FORECAST_PAYLOADS,
    HISTORY_LINES,
    Table,
)
from gridclim.sources.archive import unsound_archives
from gridclim.sources.feed import get_unkeyed_readings
from gridclim.sources.forecasts import unsound_forecasts
from gridclim.sources.history_files import get_bad_lines
from gridclim.sources.landing import read_landed
from gridclim.sources.store import Store, Transaction

INVALID_ARCHIVES = Table(
    "archive_payloads", {**ARCHIVE_PAYLOADS.columns, "failed_check": "string"}
)
INVALID_FORECASTS = Table(
    "forecast_payloads", {**FORECAST_PAYLOADS.columns, "failed_check": "string"}
)
UNKEYED_READINGS = Table("readings", DAILY_FEED.columns)
BAD_LINES = Table("lines", {**HISTORY_LINES.columns, "status": "string"})

_PAYLOAD_KINDS = {
    "archive": (ARCHIVE_PAYLOADS, unsound_archives, INVALID_ARCHIVES),
    "forecast": (FORECAST_PAYLOADS, unsound_forecasts, INVALID_FORECASTS),
}


class Quarantine(Store):
    """A separate store for invalid records, in the parent store's ``quarantine`` folder.

    It commits independently, so records persist even if the job fails for lack of valid rows.
    Each method takes the full input, appends invalid rows that are not already quarantined,
    and returns the number of rows added. The methods are thread-safe.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark, f"{store.root}/quarantine")
        self._one_writer = threading.Lock()

    def add_landed(self, **folders: str) -> dict[str, int]:
        """Validate every payload in the given ``archive`` and ``forecast`` landing folders.

        Landed files are immutable, so each is validated once and its name is committed with the
        results. Payload contents never determine whether a payload is validated.
        """
        with self._one_writer, self.transaction() as change:
            checks = (
                partial(_check_new_files, change, *kind_and_folder)
                for kind_and_folder in folders.items()
            )
            return dict(zip(folders, run_in_parallel(self.spark, *checks)))

    def add_archives(self, payloads: DataFrame) -> int:
        return self._add(INVALID_ARCHIVES, unsound_archives(payloads), ["payload_id"])

    def add_forecasts(self, payloads: DataFrame) -> int:
        return self._add(INVALID_FORECASTS, unsound_forecasts(payloads), ["payload_id"])

    def add_readings(self, feed: DataFrame) -> int:
        return self._add(UNKEYED_READINGS, get_unkeyed_readings(feed), ["reading_id"])

    def add_lines(self, parsed_lines: DataFrame) -> int:
        return self._add(
            BAD_LINES, get_bad_lines(parsed_lines), list(BAD_LINES.columns)
        )

    def _add(self, table: Table, invalid_df: DataFrame, keys: list[str]) -> int:
        with self._one_writer, self.transaction() as change:
            return change.append_new(table, invalid_df, keys)


def _check_new_files(change: Transaction, kind: str, folder: str) -> int:
    spark, (landing_table, find_invalid, quarantine_table) = (
        change.spark,
        _PAYLOAD_KINDS[kind],
    )
    tracking_table = Table(f"checked_{kind}_files", {"file": "string"})
    checked_files = (
        change.read(tracking_table).toArrow()["file"].to_pylist()
        if change.exists(tracking_table)
        else []
    )
    files = read_landed(spark, landing_table, folder).inputFiles()
    change.create(quarantine_table)
    if not (new_files := sorted(set(files).difference(checked_files))):
        return 0
    escaped_paths = (
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in new_files
    )
    payloads = spark.read.schema(landing_table.ddl).parquet(*escaped_paths)
    files_df = spark.createDataFrame(pa.table({"file": files}))
    n_added, _ = run_in_parallel(
        spark,
        lambda: change.append_new(
            quarantine_table, find_invalid(payloads), ["payload_id"]
        ),
        lambda: change.replace(tracking_table, files_df.coalesce(1)),
    )
    return n_added

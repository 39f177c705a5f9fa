"""Test that table updates are atomic and never modify or delete existing files."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from gridclim import frames
from gridclim.schema import (
    CELL_KEY,
    DAILY_FORECAST,
    DAILY_HISTORY,
    METRICS,
    WEEK_KEY,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
    Partitioning,
    partitions_for_periods,
)
from gridclim.sources.store import (
    ConcurrentWriteError,
    ConstraintError,
    LayoutError,
    MissingTableError,
    Store,
)
from tests.building import (
    HERE,
    NAN,
    THERE,
    make_daily_row,
    day,
    days,
    create_populated_store,
    create_df,
    write_landing_file,
    collect_sorted,
    make_weekly_row,
)

METRIC = METRICS[0]
TWO_YEARS = [
    make_daily_row("2019-12-31"),
    make_daily_row("2020-01-01"),
    make_daily_row("2020-01-02"),
]


@pytest.fixture(params=["written", "attached"])
def store(spark, tmp_path, request):
    if request.param == "written":
        return create_populated_store(spark, tmp_path, (DAILY_HISTORY, TWO_YEARS))
    store = Store(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        txn.attach(
            DAILY_HISTORY, write_landing_file(tmp_path, DAILY_HISTORY, TWO_YEARS)
        )
    return store


def read_files_recursively(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_new_store_is_empty_and_reads_create_no_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    assert not store.snapshot().has_rows(DAILY_HISTORY)
    with pytest.raises(MissingTableError):
        store.read(DAILY_HISTORY)
    assert not list(tmp_path.iterdir())


def test_transactions_provide_snapshot_isolation(spark, store):
    snapshot_df = store.read(DAILY_HISTORY)
    with store.transaction() as txn:
        txn.replace(
            DAILY_HISTORY,
            create_df(spark, DAILY_HISTORY, [make_daily_row("2021-01-01")]),
        )
        assert txn.read(DAILY_HISTORY).count() == 1
        assert store.read(DAILY_HISTORY).count() == 3
    assert (snapshot_df.count(), store.read(DAILY_HISTORY).count()) == (3, 1)


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.clear(DAILY_HISTORY)
        txn.append(DAILY_FORECAST, create_df(spark, DAILY_FORECAST, TWO_YEARS))
        raise ZeroDivisionError
    assert store.read(DAILY_HISTORY).count() == 3
    assert not store.snapshot().exists(DAILY_FORECAST)
    assert [folder.split("/")[-3] for folder in store.unused_folders()] == [
        "daily_forecast"
    ]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_txn:
        outer_txn.clear(DAILY_HISTORY)
        with store.transaction() as inner_txn:
            inner_txn.create(DAILY_FORECAST)
    assert store.snapshot().has_rows(DAILY_HISTORY)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, store):
    def list_december_files():
        return (
            store.snapshot()
            .read(DAILY_HISTORY, partitions_for_periods(201912, 201912))
            .inputFiles()
        )

    files_before = read_files_recursively(tmp_path)
    december_files = list_december_files()
    updates = [
        make_daily_row("2020-01-02", value=5.0),
        make_daily_row("2021-01-03", value=NAN),
    ]
    with store.transaction() as txn:
        txn.upsert(DAILY_HISTORY, create_df(spark, DAILY_HISTORY, updates), CELL_KEY)
    stored_rows = collect_sorted(store.read(DAILY_HISTORY), "day(date)", METRIC)
    assert stored_rows == [(1, 1.0), (2, 5.0), (3, None), (31, 1.0)]
    assert list_december_files() == december_files != []
    assert read_files_recursively(tmp_path).items() >= files_before.items()


def test_single_row_upsert_rewrites_one_month_band_partition(spark, tmp_path):
    locations = HERE, (-33.0, 5.0)
    rows = [
        make_daily_row(date, location)
        for date in days("2020-01-01", "2020-12-31")
        for location in locations
    ]
    store = create_populated_store(spark, tmp_path, (DAILY_HISTORY, rows))
    files_before = set(store.read(DAILY_HISTORY).inputFiles())
    with store.transaction() as txn:
        txn.upsert(
            DAILY_HISTORY,
            create_df(spark, DAILY_HISTORY, [make_daily_row("2020-02-10")]),
            CELL_KEY,
        )
    (new_file,) = set(store.read(DAILY_HISTORY).inputFiles()) - files_before
    assert "/year=2020/month_band=20200209/" in new_file
    assert (
        spark.read.parquet(new_file).count(),
        store.read(DAILY_HISTORY).count(),
    ) == (29, 732)


def test_compaction_migrates_legacy_partition_layout(spark, tmp_path):
    legacy_table = replace(
        DAILY_HISTORY, partitioning=Partitioning("year", "year(date)")
    )
    store = create_populated_store(spark, tmp_path)
    with store.transaction() as txn:
        txn.attach(legacy_table, write_landing_file(tmp_path, legacy_table, TWO_YEARS))
        txn.upsert(
            legacy_table, create_df(spark, legacy_table, TWO_YEARS[-1:]), CELL_KEY
        )
    january = day("2020-01-01"), day("2020-01-31")
    with pytest.raises(LayoutError):
        store.snapshot().read_days(DAILY_HISTORY, *january)
    with store.transaction() as txn:
        txn.repack(DAILY_HISTORY)
    assert store.snapshot().read_days(DAILY_HISTORY, *january).count() == 2


@pytest.mark.parametrize(("limit", "expected"), [(100, [1]), (0, [1, 2])])
def test_read_around_filters_by_key_only_within_broadcast_limit(
    spark, store, monkeypatch, limit, expected
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", limit)
    cells = [
        make_daily_row("2020-01-01"),
        make_daily_row("2020-06-01", THERE),
        make_daily_row(None),
    ]
    result_df = store.snapshot().read_around(
        DAILY_HISTORY, create_df(spark, DAILY_HISTORY, cells)
    )
    assert collect_sorted(result_df, "day(date)") == expected


def test_read_days_prunes_partitions_by_month(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, (DAILY_HISTORY, TWO_YEARS))
    df = store.snapshot().read_days(DAILY_HISTORY, day("2020-01-02"), day("2020-03-01"))
    assert collect_sorted(df, "date") == [day("2020-01-02")]
    assert {path.split("/")[-2] for path in df.inputFiles()} == {"month_band=20200109"}


@pytest.mark.parametrize(
    ("table", "row"),
    [
        (DAILY_HISTORY, make_daily_row(None)),
        (DAILY_FORECAST, make_daily_row("2021-01-01", (None, 5.0))),
        (WEEKLY_HISTORY, make_weekly_row(2020, None)),
        (WEEKLY_FORECAST, make_weekly_row(2020, 1, source="almanac")),
        (WEEKLY_FORECAST, make_weekly_row(2020, 1, source=None)),
    ],
)
def test_constraint_violations_are_rejected(spark, tmp_path, table, row):
    with pytest.raises(ConstraintError):
        create_populated_store(spark, tmp_path, (table, [row]))
    assert not Store(spark, str(tmp_path / "store")).snapshot().exists(table)


def test_conform_fills_missing_columns_with_null_and_rejects_unknown_columns(spark):
    df = spark.sql("SELECT 5 AS longitude, 47 AS latitude, DATE '2021-01-01' AS date")
    assert DAILY_HISTORY.conform(df).first().asDict() == make_daily_row(
        "2021-01-01", HERE, None
    )
    with pytest.raises(ValueError, match="snowfall"):
        DAILY_HISTORY.conform(df.withColumn("snowfall", lit(1.0)))


def test_idx_increases_with_each_write_and_is_preserved_by_compaction(spark, tmp_path):
    def create_week_df(week, value):
        return create_df(
            spark, WEEKLY_HISTORY, [make_weekly_row(2020, week, value=value)]
        )

    store = Store(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        txn.attach(
            WEEKLY_HISTORY,
            write_landing_file(
                tmp_path, WEEKLY_HISTORY, [make_weekly_row(2020, 9, idx=70)]
            ),
        )
        txn.upsert(WEEKLY_HISTORY, create_week_df(8, 2.0), WEEK_KEY)
        txn.append(WEEKLY_HISTORY, create_week_df(7, 3.0))
    rows_before = collect_sorted(store.read(WEEKLY_HISTORY), "idx", METRIC)
    assert [value for _, value in rows_before] == [1.0, 2.0, 3.0]
    assert len({idx for idx, _ in rows_before}) == 3

    with store.transaction() as txn:
        txn.repack(WEEKLY_HISTORY)
    assert collect_sorted(store.read(WEEKLY_HISTORY), "idx", METRIC) == rows_before
    assert (
        sum("/store/" in path for path in store.read(WEEKLY_HISTORY).inputFiles()) == 1
    )
    assert len(store.unused_folders()) == 2


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this failure is made up for the test")

    df = create_df(spark, DAILY_FORECAST, TWO_YEARS)
    store = Store(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        assert (
            txn.append(DAILY_FORECAST, df.mapInArrow(fail_first_attempt, df.schema))
            == 3
        )
    assert store.read(DAILY_FORECAST).count() == 3

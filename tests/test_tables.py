"""Tests for table state reporting and CSV import and export."""

import pytest

from gridclim.functions.metrics import nan_to_null
from gridclim.jobs import tables
from gridclim.queries.data_folder import copy_to_scratch_store
from gridclim.schema import (
    DAILY_FORECAST,
    DAILY_HISTORY,
    MODEL_SOURCE,
    PROVIDER_SOURCE,
    WEATHER_TABLES,
    WEEKLY_FORECAST,
    WEEKLY_HISTORY,
)
from gridclim.sources.store import ConstraintError, Store
from tests.building import HERE, make_daily_row, create_populated_store, collect_sorted
from tests.comparing import assert_same_rows


def import_and_read_table(spark, tmp_path, table, csv_text):
    (tmp_path / "dump.csv").write_text(csv_text)
    store = Store(spark, str(tmp_path / "store"))
    tables.import_table(spark, store.root, table, str(tmp_path / "dump.csv"))
    return store.read(table)


def test_table_states_reports_filled_empty_unreadable_and_missing(spark, tmp_path):
    contents = (DAILY_HISTORY, [make_daily_row("2021-01-01")]), (DAILY_FORECAST, [])
    store = create_populated_store(spark, tmp_path, *contents)
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged.parquet").write_text("PAR1")
    tables.attach_table(
        spark, store.root, WEEKLY_HISTORY, str(tmp_path / "damaged.parquet")
    )
    assert [tuple(row) for row in tables.table_states(spark, store.root).collect()] == [
        ("daily_history", "filled", 1, True),
        ("daily_forecast", "empty", 0, True),
        ("weekly_history", "unreadable", None, True),
        ("weekly_forecast", "missing", None, True),
    ]


def test_create_tables_preserves_existing_tables(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2021-01-01")])
    )
    tables.create_tables(spark, store.root)
    assert [store.read(table).count() for table in WEATHER_TABLES] == [1, 0, 0, 0]
    assert store.read(WEEKLY_FORECAST).schema == WEEKLY_FORECAST.schema


@pytest.mark.parametrize("table", WEATHER_TABLES, ids=lambda table: table.name)
def test_csv_round_trip_is_lossless(spark, tmp_path, odd_data, table):
    source = copy_to_scratch_store(spark, odd_data, table)
    target = Store(spark, str(tmp_path / "store"))
    tables.export_table(spark, source.root, table, str(tmp_path / "csv"))
    tables.import_table(spark, target.root, table, str(tmp_path / "csv"))
    assert_same_rows(target.read(table), nan_to_null(source.read(table)), tolerance=0)


def test_import_accepts_reordered_and_missing_columns(spark, tmp_path):
    csv_text = "idx,longitude,latitude,precipitation_sum,date\n7,5,47,1.5,2021-01-01"
    expected = [make_daily_row("2021-01-01", HERE, None, precipitation_sum=1.5)]
    assert_same_rows(
        import_and_read_table(spark, tmp_path, DAILY_HISTORY, csv_text), expected
    )


def test_import_normalizes_non_model_sources_to_provider(spark, tmp_path):
    csv_text = f"year,week,latitude,longitude,source\n2021,1,47,5,Vendor\n2021,2,47,5,{MODEL_SOURCE}"
    sources = collect_sorted(
        import_and_read_table(spark, tmp_path, WEEKLY_FORECAST, csv_text),
        "week",
        "source",
    )
    assert sources == [(1, PROVIDER_SOURCE), (2, MODEL_SOURCE)]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("date,latitude,longitude,snowfall\n2021-01-01,47,5,1", ValueError),
        ("date,latitude\n2021-01-01,47", ConstraintError),
        (
            "date,latitude,longitude\n2021-01-01,47,5\n2021-01-01,47.0,5.0",
            ConstraintError,
        ),
    ],
    ids=["unknown_column", "no_key", "repeated_cell"],
)
def test_import_rejects_invalid_csv_without_committing(spark, tmp_path, text, error):
    with pytest.raises(error):
        import_and_read_table(spark, tmp_path, DAILY_HISTORY, text)
    assert not Store(spark, str(tmp_path / "store")).snapshot().tables

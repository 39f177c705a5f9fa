"""Tests for CSV ingestion during the initial load. The malformed lines are synthetic."""

from gridclim.jobs.history import reload_from_csv_lines
from gridclim.queries.data_folder import load
from gridclim.schema import DAILY_HISTORY, HISTORY_LINES, METRICS
from gridclim.sources.history_files import (
    assign_line_status,
    deduplicate_valid_lines,
    parse_lines,
    read_lines,
)
from gridclim.sources.quarantine import BAD_LINES, Quarantine
from gridclim.sources.table_files import read_csv, write_csv
from tests.building import (
    HERE,
    csv_line,
    make_daily_row,
    create_populated_store,
    create_df,
    make_line_rows,
    collect_sorted,
)
from tests.comparing import assert_same_rows


def test_line_ids_preserve_file_and_line_order_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"a b.csv": 3, "b.csv": 900, "c.csv": 40}
    files = {
        name: [f"{name[0]}{i}" * (i % 4) for i in range(n)]
        for name, n in line_counts.items()
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    actual = collect_sorted(read_lines(spark, str(tmp_path)), "line_id", "line_text")
    assert [text for _, text in actual] == [
        line for lines in files.values() for line in lines
    ]
    assert len({line_id for line_id, _ in actual}) == len(actual)


def test_csv_export_is_valid_input_for_initial_load(spark, tmp_path, small_data):
    folder = str(tmp_path / "csv")
    write_csv(load(spark, small_data, DAILY_HISTORY), folder)
    validated_df = DAILY_HISTORY.conform(
        deduplicate_valid_lines(parse_lines(read_lines(spark, folder)))
    )
    assert_same_rows(validated_df, read_csv(spark, DAILY_HISTORY, folder), tolerance=0)


def test_parser_handles_quoted_commas_and_long_lines(spark):
    def make_line_with_first_metric(text, dt="2020-12-01"):
        return csv_line(dt, HERE, [text] + ["1"] * 11)

    cases = [
        (make_line_with_first_metric('"1,5"'), "bad_value"),
        (make_line_with_first_metric('"a""b,c"'), "bad_value"),
        (make_line_with_first_metric('"1,5'), "bad_shape"),
        (make_line_with_first_metric("warm", dt="2020-02-30"), "bad_key"),
        (csv_line("2020-12-01", ('"47,5"', 5)), "bad_key"),
        (make_line_with_first_metric("9" * 400), "bad_value"),
        (make_line_with_first_metric(f'"{"," * 100_000}"'), "bad_value"),
        ("," * 100_000, "bad_shape"),
        (make_line_with_first_metric("0." + "3" * 100_000), "loaded"),
    ]
    lines_df = create_df(
        spark, HISTORY_LINES, make_line_rows(text for text, _ in cases)
    )
    statuses = collect_sorted(
        assign_line_status(parse_lines(lines_df)), "line_id", "status"
    )
    assert statuses == list(enumerate(status for _, status in cases))


def test_reload_overwrites_history_only_if_valid_lines_exist(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2020-01-01")])
    )
    same_key_lines = [csv_line("2021-01-01", HERE, value) for value in (2.0, 3.0)]
    for lines, expected in [(["junk"], [1.0]), (["junk", *same_key_lines], [2.0])]:
        reload_from_csv_lines(
            create_df(spark, HISTORY_LINES, make_line_rows(lines)), store.root
        )
        assert collect_sorted(store.read(DAILY_HISTORY), METRICS[0]) == expected
    quarantined = collect_sorted(
        Quarantine(store).read(BAD_LINES), "file_name", "line_text", "status"
    )
    assert quarantined == [("a.csv", "junk", "bad_shape")]

"""Tests that the CLI dispatches to each job with the correct arguments."""

import inspect
import json

import pytest

from gridclim.cli import COMMANDS, main
from gridclim.schema import WEATHER_TABLES


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        return main(command_line.split(), spark), capsys.readouterr().out

    return run_command


@pytest.fixture
def store(run, tmp_path, odd_data):
    store_option = f"--store-folder {tmp_path}/store"
    for table in WEATHER_TABLES:
        run(
            f"attach {store_option} --table {table.name} --path {odd_data}/{table.name}.parquet"
        )
    return store_option


@pytest.mark.parametrize("name", COMMANDS)
def test_command_has_help_and_options_match_signature(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert f"gridclim {name}" in capsys.readouterr().out

    options = set(COMMANDS[name].options.split()) - {"output"}
    if "interval" in options:
        options = options - {"interval", "files_per_batch"} | {"pace"}
    inspect.signature(COMMANDS[name].run).bind("session", **dict.fromkeys(options))


def test_unknown_table_error_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main("describe --store-folder store --table hourly --aspect metrics".split())
    assert "daily_history, daily_forecast" in capsys.readouterr().err


def test_job_prints_report_as_json(run, store, odd_data):
    _, stdout = run(
        f"append-readings {store} --feed-folder {odd_data}/daily_feed.parquet"
    )
    assert json.loads(stdout)["quarantined"] == 4


def test_health_check_sets_exit_code(run, store):
    exit_code, stdout = run(f"health {store} --start 2021-01-01 --end 2021-01-01")
    assert (exit_code, stdout) == (1, "failed: 2 cells missing at 4 locations\n")


def test_single_lookup_prints_response_body(run, store):
    lookup_args = "--endpoint daily --as-of 2021-01-05 --latitude 49.3 --longitude 5"
    metric_args = "--metrics cloud_cover_min"
    exit_code, stdout = run(
        f"lookup {store} {lookup_args} {metric_args} --time-spec 2021-01-01:2021-01-02"
    )
    assert (exit_code, json.loads(stdout)) == (0, {"means": {"cloud_cover_min": 1.5}})
    assert run(f"lookup {store} {lookup_args} --time-spec 1999-01-01")[0] == 1


def test_rows_are_printed_or_written_to_parquet(spark, run, store, tmp_path):
    assert (
        "1969-12-31"
        in run(f"describe {store} --table daily_history --aspect timespan")[1]
    )
    location_args = "--latitude -33.5 --longitude -70.25"
    run(f"rows {store} --table daily_history {location_args} --output {tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 3


def test_stream_processes_available_files_and_terminates(
    run, store, tmp_path, odd_data
):
    feed_args = f"--feed-folder {odd_data}/daily_feed.parquet --files-per-batch 1"
    assert run(f"stream-gaps {store} {feed_args} --first-day 2021-01-01") == (0, "")
    assert (tmp_path / "store" / "feed_status").exists()

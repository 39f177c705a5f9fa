"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http import HTTPStatus
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from gridclim import queries
from gridclim.functions.dates import (
    FORECAST_DAYS,
    FORECAST_PAST_DAYS,
    HISTORY_START,
    last_observed_day,
)
from gridclim.jobs import (
    bootstrap,
    deployment,
    history,
    maintenance,
    modelling,
    planning,
    repair,
    serving,
    tables,
    weeks,
)
from gridclim.jobs.fetching import Fetcher
from gridclim.operators import catalog
from gridclim.operators.gaps import HealthCheckResult, StoredDays
from gridclim.operators.requests import ENDPOINTS, Endpoint
from gridclim.operators.responses import build_responses
from gridclim.plans.configs import read_configs
from gridclim.runtime import session_builder
from gridclim.schema import DAILY_HISTORY, LOOKUP_REQUESTS, WEATHER_TABLES, Table
from gridclim.sources.landing import read_landed
from gridclim.sources.provider import FREE_QUOTA, Provider, Quota
from gridclim.sources.store import Store
from gridclim.streaming import errors, gap_watch, ingest, lookups, rollup
from gridclim.streaming.runner import TriggerConfig, await_streams

_ASPECTS = {
    "locations": catalog.locations,
    "periods": catalog.periods,
    "timespan": catalog.timespan,
    "metrics": catalog.metric_inventory,
}


def _path(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _date_option(help_text: str, default: date | None = None) -> dict:
    settings = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "help": help_text}
    return settings | {"default": default, "required": default is None}


def _choice_option(choices: Mapping[str, Any]) -> dict:
    def parse_choice(name: str) -> Any:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    return {"type": parse_choice, "required": True, "help": ", ".join(choices)}


def _parse_quota(units: str) -> Quota:
    per_minute, per_hour, per_day = map(float, units.split(","))
    return Quota(per_minute, per_hour, per_day)


def _build_option_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each option, keyed by parameter name."""
    today = datetime.now(UTC).date()
    return {
        "store_folder": _path("the store with the four weather tables"),
        "model_folder": _path("the store with the trained models"),
        "archive_folder": _path("where archive payloads land"),
        "forecast_folder": _path("where forecast payloads land"),
        "feed_folder": _path("where readings land"),
        "request_folder": _path("where lookup requests land"),
        "answer_folder": _path("the store that receives the answers"),
        "history_folder": _path("the history to load"),
        "configs": _path("fetch configs: a Parquet table, or files named *.json"),
        "path": _path("the files to read, or the new folder to write"),
        "data_dir": _path("a folder that holds each input as <table>.parquet"),
        "output": {
            "metavar": "PATH",
            "help": "write all result rows to this new Parquet folder",
        },
        "as_of": _date_option("the run day (default: today in UTC)", today),
        "first_day": _date_option("the first day"),
        "last_day": _date_option("the last day"),
        "history_start": _date_option(
            "the first day of history (default: %(default)s)", HISTORY_START
        ),
        "start": _date_option(
            "the first day to check (default: %(default)s)", HISTORY_START
        ),
        "end": _date_option(
            "the last day to check (default: %(default)s)", last_observed_day(today)
        ),
        "past_days": {
            "type": int,
            "default": FORECAST_PAST_DAYS,
            "help": "kept in the forecast",
        },
        "forecast_days": {
            "type": int,
            "default": FORECAST_DAYS,
            "help": "from the run day on",
        },
        "locations": {
            "metavar": "PATH",
            "help": "Parquet; default: where the forecast has holes",
        },
        "mode": {
            "choices": bootstrap.MODES,
            "default": "csv",
            "help": "the form of the history",
        },
        "table": _choice_option({table.name: table for table in WEATHER_TABLES}),
        "aspect": _choice_option(_ASPECTS),
        "endpoint": _choice_option(ENDPOINTS),
        "report": _choice_option(queries.by_name()),
        "year": {"type": int, "required": True},
        "week": {"type": int, "required": True},
        "last_year": {"type": int, "help": "train on the years up to this one only"},
        "min_new_weeks": {"type": int, "default": modelling.MIN_NEW_WEEKS},
        "horizon": {
            "type": int,
            "default": modelling.HORIZON_WEEKS,
            "help": "weeks to forecast",
        },
        "time_spec": {
            "required": True,
            "help": "a date or week, a list a,b,c or a range a:b",
        },
        "latitude": {"type": float, "required": True},
        "longitude": {"type": float, "required": True},
        "metrics": {
            "default": "all",
            "help": "names separated by commas (default: all)",
        },
        "as_json": {
            "action": "store_true",
            "help": "give status codes and JSON bodies",
        },
        "archive_url": {
            "required": True,
            "help": "the provider's address for past days",
        },
        "forecast_url": {
            "required": True,
            "help": "the provider's address for forecasts",
        },
        "quota": {
            "type": _parse_quota,
            "default": FREE_QUOTA,
            "metavar": "MINUTE,HOUR,DAY",
        },
        "newest_only": {
            "action": "store_true",
            "help": "of history, fetch only the newest day",
        },
        "one_day": {
            "action": "store_true",
            "help": "stop when the day's quota is used up",
        },
        "interval": {
            "help": "keep running, and look for new files this often: '5 minutes'"
        },
        "files_per_batch": {
            "type": int,
            "help": "the most files to take into one batch",
        },
    }


def _plan_requests(
    spark: SparkSession, configs: str, store_folder: str, as_of: date
) -> dict[str, int]:
    """Plan archive and forecast requests from the fetch configs and write them as tables."""
    configs_df = read_configs(spark, configs, as_of)
    return {
        "archive": planning.plan_archives(configs_df, store_folder),
        "forecast": planning.plan_forecasts(configs_df, store_folder),
    }


def _build_fetcher(
    archive_url: str, forecast_url: str, quota: Quota, **kwargs: Any
) -> Fetcher:
    return Fetcher(Provider(archive_url, forecast_url, quota), **kwargs)


def _fetch(
    spark: SparkSession, configs: str, as_of: date, newest_only: bool, **settings: Any
) -> dict[str, int]:
    """Fetch the configured data into the landing folders, within the provider's quotas."""
    since = last_observed_day(as_of) if newest_only else None
    return _build_fetcher(**settings).fetch_configs(
        read_configs(spark, configs, as_of), since
    )


def _fetch_repairs(
    spark: SparkSession, store_folder: str, **settings: Any
) -> dict[str, int]:
    """Fetch and land the days in the store's repair plan for the next repair run to backfill."""
    return _build_fetcher(**settings).fetch_repairs(spark, store_folder)


def _describe_table(
    spark: SparkSession, store_folder: str, table: Table, aspect: Callable
) -> DataFrame:
    """List a table's locations, periods, time span or metrics."""
    return aspect(Store(spark, store_folder).read(table))


def _get_location_rows(
    spark: SparkSession,
    store_folder: str,
    table: Table,
    latitude: float,
    longitude: float,
) -> DataFrame:
    """List a table's rows that exactly match the given coordinates."""
    return catalog.filter_by_location(
        Store(spark, store_folder).read(table), latitude, longitude
    )


def _check_health(
    spark: SparkSession, store_folder: str, start: date, end: date
) -> HealthCheckResult:
    """Count missing cells in daily history; the exit code is 1 if there are any."""
    return StoredDays.of(
        Store(spark, store_folder).read(DAILY_HISTORY), start, end
    ).health()


def _serve(
    spark: SparkSession,
    endpoint: Endpoint,
    request_folder: str,
    store_folder: str,
    as_of: date,
    as_json: bool,
) -> DataFrame:
    """Serve lookup requests from a Parquet table."""
    requests = read_landed(spark, LOOKUP_REQUESTS, request_folder)
    results = serving.serve(requests, endpoint, store_folder, as_of)
    return build_responses(results) if as_json else results


def _respond(
    spark: SparkSession, request_folder: str, store_folder: str, as_of: date
) -> DataFrame:
    """Return a status code and JSON body for each request in a Parquet table."""
    return serving.respond(
        read_landed(spark, LOOKUP_REQUESTS, request_folder), store_folder, as_of
    )


def _forecast_locations(
    spark: SparkSession,
    store_folder: str,
    model_folder: str,
    locations: str | None,
    horizon: int,
) -> dict[str, int]:
    """Refresh the weekly forecast for selected locations using their saved models."""
    if locations:
        locations_df = spark.read.parquet(locations)
    else:
        locations_df = modelling.badly_forecast_locations(
            Store(spark, store_folder).snapshot()
        )
    return modelling.forecast_locations(
        locations_df, store_folder, model_folder, horizon
    )


def _run_report(spark: SparkSession, report: Callable, data_dir: str) -> DataFrame:
    """Run one of the reports on a folder of Parquet tables."""
    return report(spark, data_dir)


@dataclass(frozen=True)
class Command:
    """A subcommand: ``run`` takes a session and the options named in ``options`` (space-separated)."""

    run: Callable
    options: str


_LANDING_OPTIONS = "archive_folder forecast_folder"
_PROVIDER_OPTIONS = f"archive_url forecast_url quota one_day {_LANDING_OPTIONS}"
_WINDOW_OPTIONS = "past_days forecast_days"
_TRIGGER_OPTIONS = "interval files_per_batch"

COMMANDS = {
    "plan": Command(_plan_requests, "configs store_folder as_of"),
    "fetch": Command(_fetch, f"configs as_of newest_only {_PROVIDER_OPTIONS}"),
    "fetch-repairs": Command(_fetch_repairs, f"store_folder {_PROVIDER_OPTIONS}"),
    "bootstrap": Command(
        bootstrap.bootstrap,
        f"mode history_folder forecast_folder store_folder as_of history_start {_WINDOW_OPTIONS}",
    ),
    "deploy": Command(
        deployment.deploy, "mode history_folder store_folder model_folder horizon"
    ),
    "daily": Command(
        maintenance.run_daily,
        f"{_LANDING_OPTIONS} store_folder as_of {_WINDOW_OPTIONS}",
    ),
    "weekly": Command(maintenance.run_weekly, "store_folder as_of"),
    "catch-up": Command(
        maintenance.catch_up,
        f"{_LANDING_OPTIONS} store_folder first_day last_day {_WINDOW_OPTIONS}",
    ),
    "repair": Command(repair.repair_gaps, "archive_folder store_folder start end"),
    "append-readings": Command(history.append_readings, "feed_folder store_folder"),
    "append-batches": Command(
        history.append_batches, "feed_folder store_folder output"
    ),
    "merge-readings": Command(
        history.merge_readings, "feed_folder store_folder output"
    ),
    "backfill-weeks": Command(weeks.backfill, "store_folder output"),
    "reconcile-weeks": Command(weeks.reconcile, "store_folder output"),
    "refresh-weeks": Command(
        weeks.refresh_revised, "feed_folder store_folder as_of output"
    ),
    "compact-weeks": Command(weeks.compact_history, "store_folder output"),
    "merge-outlook": Command(weeks.merge_outlook, "store_folder output"),
    "roll-over": Command(weeks.roll_over, "store_folder year week"),
    "train": Command(modelling.train, "store_folder model_folder last_year"),
    "retrain": Command(
        modelling.retrain, "store_folder model_folder min_new_weeks output"
    ),
    "forecast": Command(
        modelling.publish_forecast, "store_folder model_folder horizon"
    ),
    "forecast-locations": Command(
        _forecast_locations, "store_folder model_folder locations horizon"
    ),
    "respond": Command(_respond, "request_folder store_folder as_of output"),
    "serve": Command(
        _serve, "endpoint request_folder store_folder as_of as_json output"
    ),
    "lookup": Command(
        serving.look_up,
        "endpoint store_folder as_of time_spec latitude longitude metrics",
    ),
    "status": Command(tables.table_states, "store_folder"),
    "freshness": Command(tables.check_freshness, "store_folder as_of forecast_days"),
    "health": Command(_check_health, "store_folder start end"),
    "describe": Command(_describe_table, "store_folder table aspect output"),
    "rows": Command(_get_location_rows, "store_folder table latitude longitude output"),
    "create": Command(tables.create_tables, "store_folder"),
    "attach": Command(tables.attach_table, "store_folder table path"),
    "import": Command(tables.import_table, "store_folder table path"),
    "export": Command(tables.export_table, "store_folder table path"),
    "repack": Command(tables.repack_tables, "store_folder"),
    "quarantine": Command(
        tables.quarantine_payloads, f"{_LANDING_OPTIONS} store_folder"
    ),
    "query": Command(_run_report, "report data_dir output"),
    "stream-history": Command(
        ingest.start_history_ingest, f"archive_folder store_folder {_TRIGGER_OPTIONS}"
    ),
    "stream-forecast": Command(
        ingest.start_forecast_refresh,
        f"forecast_folder store_folder {_TRIGGER_OPTIONS}",
    ),
    "stream-dedupe": Command(
        ingest.start_feed_dedupe, f"feed_folder store_folder {_TRIGGER_OPTIONS}"
    ),
    "stream-weeks": Command(
        rollup.start_weekly_rollup, f"feed_folder store_folder {_TRIGGER_OPTIONS}"
    ),
    "stream-gaps": Command(
        gap_watch.start_gap_watch,
        f"feed_folder store_folder first_day {_TRIGGER_OPTIONS}",
    ),
    "stream-lookups": Command(
        lookups.start_daily_lookups,
        f"request_folder store_folder answer_folder as_of {_TRIGGER_OPTIONS}",
    ),
    "stream-errors": Command(
        errors.start_forecast_errors,
        f"forecast_folder feed_folder store_folder {_TRIGGER_OPTIONS}",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridclim", description="Gridded weather data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    option_specs = _build_option_specs()
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command.run).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in command.options.split():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **option_specs[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or session_builder().getOrCreate()

    if "interval" in options:
        trigger = TriggerConfig(options.pop("interval"), options.pop("files_per_batch"))
        await_streams(command.run(spark, **options, pace=trigger))
        return 0
    return _output_result(command.run(spark, **options), output)


def _output_result(result: Any, output: str | None) -> int:
    """Print or write a command's result and return the exit code."""
    match result:
        case DataFrame() if output:
            result.write.parquet(output)
        case DataFrame():
            result.show(truncate=False)
        case Row():
            print(result.body)
            return int(result.status_code != HTTPStatus.OK)
        case HealthCheckResult():
            print(result)
            return int(not result.passed)
        case None:
            pass
        case _:
            print(json.dumps(result, default=str))
    return 0

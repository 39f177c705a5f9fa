"""Build an edge-case test dataset. All rows, including malformed text, are synthetic."""

from __future__ import annotations

from itertools import product
from pathlib import Path

from gridclim.schema import METRICS, MODEL_SOURCE, PROVIDER_SOURCE
from gridclim.sources.history_files import HEADER
from tests.building import (
    HERE,
    INF,
    NAN,
    THERE,
    make_archive_payload,
    config,
    csv_line,
    make_daily_row,
    days,
    forecast,
    make_forecast_body,
    make_line_rows,
    generate_random_walk,
    make_reading,
    make_lookup_request,
    make_weekly_row,
    write_data_folder,
)

ORIGIN = (0.0, 0.0)
SOUTH = (-33.5, -70.25)
NEW = (51.0, 7.0)


def daily_history() -> list[dict]:
    dates_with_gaps = [
        d for d in days("2020-09-02", "2021-01-04") if d.toordinal() % 23
    ]
    return [
        *(make_daily_row(d, HERE, d.toordinal() % 17 - 4.5) for d in dates_with_gaps),
        *(
            make_daily_row(d, THERE, [None, NAN][d.day % 2])
            for d in days("2020-12-21", "2020-12-27")
        ),
        *(
            make_daily_row(d, THERE, d.day, precipitation_sum=NAN)
            for d in days("2020-12-28", "2021-01-03")
        ),
        *(make_daily_row(d, ORIGIN, -0.0) for d in days("2019-11-29", "2020-01-14")),
        make_daily_row("2020-08-01", HERE, 1e300),
        make_daily_row("2020-08-20", HERE, INF),
        make_daily_row("2005-01-01", ORIGIN),
        make_daily_row("2004-12-31", SOUTH),
        make_daily_row("1969-12-31", SOUTH),
        make_daily_row("2021-01-05", SOUTH),
    ]


def daily_forecast() -> list[dict]:
    return [
        *(
            make_daily_row(d, (47.25, 5.0), d.day + 100)
            for d in days("2021-01-02", "2021-01-18")
        ),
        *(make_daily_row(d, THERE, NAN) for d in days("2021-01-06", "2021-01-08")),
        make_daily_row("2020-12-01", ORIGIN),
    ]


def weekly_history() -> list[dict]:
    long_series = generate_random_walk(HERE, 830, seed=1, pull=(-0.9, -0.6))
    long_series[400]["cloud_cover_max"] = NAN
    long_series[-2]["sunshine_duration"] = None
    del long_series[500:503]
    short_series = generate_random_walk(THERE, 90, seed=2, start="2015-03-02")
    short_series[-1]["precipitation_sum"] = NAN
    return [
        *reversed(long_series),
        *short_series,
        *generate_random_walk(ORIGIN, 26, seed=3),
        *(
            {**row, "cloud_cover_min": 0.1}
            for row in generate_random_walk(SOUTH, 60, seed=4)
        ),
        {**long_series[600], "temperature_2m_mean": 3.0},
        {**long_series[620], "year": 2016, "week": 53},
        {**long_series[720], "year": 2018, "week": 53},
        make_weekly_row(2020, 53, THERE, None),
        make_weekly_row(2020, 53, THERE, NAN),
        make_weekly_row(2019, 1, (1.0, 1.0), None),
    ]


def weekly_forecast() -> list[dict]:
    year_weeks = [
        (2020, 51),
        (2020, 52),
        (2020, 53),
        (2021, 1),
        (2021, 2),
        (2021, 53),
        (2022, 1),
    ]
    return [
        *(
            make_weekly_row(*year_week, HERE, i, source=MODEL_SOURCE)
            for i, year_week in enumerate(year_weeks)
        ),
        make_weekly_row(2020, 53, HERE, NAN, source=PROVIDER_SOURCE),
        make_weekly_row(2020, 53, THERE, 2.0, source=PROVIDER_SOURCE),
        make_weekly_row(2021, 1, THERE, 3.0, source=PROVIDER_SOURCE),
        make_weekly_row(2021, 1, THERE, 4.0, source=MODEL_SOURCE),
    ]


def daily_feed() -> list[dict]:
    consecutive_readings = [
        make_reading(100 + i, f"{d}T23:00", d, ORIGIN, i, batch_id=100 + i // 4)
        for i, d in enumerate(days("2020-11-17", "2021-01-17"))
    ]
    rows = [
        make_reading(
            1, "2021-01-05T23:59:59.999999", "2021-01-03", HERE, 7.0, batch_id=1
        ),
        make_reading(2, "2021-01-06T00:00", "2021-01-02", HERE, 8.0, batch_id=1),
        make_reading(3, "2021-01-07T06:00", "2021-01-05", HERE, None, batch_id=2),
        make_reading(4, "2021-01-07T06:00", "2021-01-05", HERE, NAN, batch_id=2),
        make_reading(5, "2021-01-07T05:00", "2021-01-06", HERE, 1.0, batch_id=3),
        make_reading(6, "2021-01-07T05:00", "2021-01-06", HERE, 2.0, batch_id=3),
        make_reading(7, "2021-02-05T01:00", "2021-01-07", HERE, 3.0, batch_id=4),
        make_reading(
            8, "2021-02-05T01:00:00.000001", "2021-01-07", HERE, 4.0, batch_id=5
        ),
        make_reading(9, "2020-12-24T00:00", "2020-12-22", THERE, NAN, batch_id=6),
        make_reading(10, "2021-01-07T00:00", None, HERE, batch_id=7),
        make_reading(11, "2021-01-07T00:00", "2021-01-05", (NAN, 5.0), batch_id=7),
        make_reading(12, "2021-01-07T00:00", "2021-01-05", (None, 5.0), batch_id=7),
        make_reading(13, "2021-01-07T00:00", "2021-01-05", (47.0, -INF), batch_id=8),
        make_reading(
            14, "2021-01-07T00:00", "2019-12-30", (-0.0, 0.0), 0.0, batch_id=9
        ),
        make_reading(
            15, "2021-01-07T00:00", "2019-12-31", (-0.0, -0.0), 5.0, batch_id=9
        ),
        make_reading(16, "2021-04-02T00:00", "2021-04-01", ORIGIN, batch_id=10),
        make_reading(17, "2021-03-02T00:00", "2021-03-01", NEW, batch_id=11),
    ]
    return [*rows, *consecutive_readings, rows[0], rows[4], rows[9]]


def archive_payloads() -> list[dict]:
    fetched_at = "2021-01-06T04:00"
    rows = [
        make_archive_payload(1, fetched_at, "2020-12-25", [1.0, None, NAN, *range(16)]),
        make_archive_payload(
            2, "2021-01-05T04:00", "2021-01-04T23:00", [2.0, 3.0], THERE, METRICS[::-3]
        ),
        make_archive_payload(3, "2021-01-05T04:00", "2021-01-04", [4.0], THERE),
        make_archive_payload(
            4, fetched_at, "2021-01-04", [5.0], NEW, time_end=1609718401
        ),
        make_archive_payload(5, fetched_at, "1969-12-30T12:00", [6.0, 7.0, 8.0], SOUTH),
        make_archive_payload(6, fetched_at, "2004-12-30", [6.0, 7.0, 8.0, 9.0], SOUTH),
        make_archive_payload(
            7, fetched_at, "2020-01-01", [float(n) for n in range(366)], ORIGIN
        ),
        make_archive_payload(10, fetched_at, "2021-01-04", [1.0]) | {"daily": None},
        make_archive_payload(
            11, fetched_at, "2021-01-04", [1.0], (NAN, 5.0), step_seconds=1
        ),
        make_archive_payload(12, fetched_at, "2021-01-04", [1.0], (47.0, None)),
        make_archive_payload(13, fetched_at, "2021-01-04", [1.0], step_seconds=3600),
        make_archive_payload(14, fetched_at, "2021-01-04", [1.0], step_seconds=0),
        make_archive_payload(15, fetched_at, "2021-01-04", [1.0], time_end=None),
        make_archive_payload(16, fetched_at, "2021-01-04", []),
        make_archive_payload(17, fetched_at, "2021-01-04", [1.0], names=None),
        make_archive_payload(18, fetched_at, "2021-01-04", [1.0], names=[]),
        make_archive_payload(
            19, fetched_at, "2021-01-04", [1.0], names=[METRICS[0], METRICS[0]]
        ),
        make_archive_payload(
            20, fetched_at, "2021-01-04", [1.0], names=[METRICS[0], None]
        ),
        make_archive_payload(21, fetched_at, "2021-01-04", [1.0], names=["snowfall"]),
        make_archive_payload(22, fetched_at, "2021-01-04", [1.0], variables=None),
        make_archive_payload(
            23,
            fetched_at,
            "2021-01-04",
            [1.0],
            names=METRICS[:2],
            variables=[[1.0], None],
        ),
        make_archive_payload(
            24,
            fetched_at,
            "2021-01-04",
            [1.0],
            names=METRICS[:2],
            variables=[[1.0], []],
        ),
        make_archive_payload(25, fetched_at, "2021-01-04", [1.0], variables=[[1.0]]),
        make_archive_payload(26, fetched_at, "2021-01-04", [1.0], time_end=2**62),
    ]
    return [*rows, rows[0], rows[8]]


def forecast_payloads() -> list[dict]:
    fetched_at = "2021-01-06T01:00"
    forecast_dates = days("2021-01-03", "2021-01-23")
    valid_body = make_forecast_body(["2021-01-07"], [1.5])
    year_end_body = make_forecast_body(
        days("2020-12-27", "2020-12-31"), [3, 1, 4, 1, 5]
    )
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body} trailing",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
        valid_body.replace('"', "'"),
        "<html>down</html>",
        "{}",
        '{"error": true, "reason": "limit"}',
        '{"latitude": 47, "longitude": 5, "daily": []}',
        '{"latitude": 47, "longitude": 5, "daily": {}}',
        make_forecast_body(["2021-01-07"], [1], ("47.0", 5.0)),
        make_forecast_body(["2021-01-07"], [1], (47.0, None)),
        make_forecast_body(["2021-01-07"], [1], (True, 5.0)),
        make_forecast_body([], []),
        make_forecast_body(["2021-01-07", None], [1, 2]),
        make_forecast_body(["2021-01-07", "2021-1-7"], [1, 2]),
        make_forecast_body(["2021-02-30"], [1]),
        make_forecast_body(["2021-01-07\n"], [1]),
        make_forecast_body(["2021-01-07T00:00"], [1]),
        make_forecast_body([], [1], time="2021-01-07"),
        make_forecast_body([], [1], time=[20210107]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=[1, 2]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=[]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=["1"]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=["NaN"]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=[True]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=[[1]]),
        make_forecast_body(["2021-01-07"], [1], cloud_cover_max=1),
        '{"daily": {"cloud_cover_max": {"a": [1]}, "time": ["2021-01-07"]},'
        ' "latitude": 47, "longitude": 5}',
    ]
    rows = [
        forecast(
            1,
            fetched_at,
            make_forecast_body(forecast_dates, list(range(len(forecast_dates)))),
        ),
        forecast(
            2,
            fetched_at,
            make_forecast_body(["2021-1-7", "2021-01-05"], [None, 2e1], snow=["x"]),
        ),
        forecast(
            3,
            "2021-01-05T23:59",
            make_forecast_body(forecast_dates[:3], [1, 2, 3], THERE),
        ),
        forecast(4, "2020-12-28T05:00", year_end_body),
        forecast(
            5,
            "2021-01-09T05:00",
            make_forecast_body(forecast_dates[7:8], [1], NEW, cloud_cover_max=None),
        ),
        forecast(
            6, "2021-01-13T05:00", make_forecast_body(forecast_dates[:1], [1], NEW)
        ),
        forecast(
            7,
            fetched_at,
            '\n {"daily" : {"time": ["2021-01-06"]}, "longitude": 0, "latitude": -0.0, "seal": [1],'
            ' "_mistyped": "x"} ',
        ),
        *(forecast(100 + i, fetched_at, body) for i, body in enumerate(invalid_bodies)),
    ]
    return [*rows, rows[0], rows[3], rows[7]]


def history_lines() -> list[dict]:
    valid_line = csv_line("2020-12-01")
    edge_case_values = [
        "",
        "NaN",
        "+1.",
        "-.5",
        "1E3",
        "1e-400",
        '""',
        '"2"',
        "0",
        "-0",
        "007",
        "1.25",
    ]
    return make_line_rows(
        [
            ",".join(HEADER),
            ",".join(f'"{name}"' for name in HEADER),
            ",".join(HEADER).upper(),
            None,
            "",
            " ",
            valid_line + ",",
            valid_line[:-4],
            valid_line * 40,
            *(
                csv_line(text)
                for text in ["", "2020-02-30", "0000-01-01", " 2020-12-01", "2020"]
            ),
            *(
                csv_line("2020-12-01", (text, 5))
                for text in ["", "NaN", "1e999", "47 "]
            ),
            *(
                csv_line("2020-12-01", HERE, [text] * 12)
                for text in ["nan", "Infinity", "1e999"]
            ),
            *(
                csv_line("2020-12-01", HERE, [text] * 12)
                for text in ["1d", "0x1p3", ".", "１"]
            ),
            valid_line + "\n",
            valid_line + '"',
            csv_line("2020-12-1", ("4.7e1", '"5"'), edge_case_values),
            *(csv_line(d, HERE, d.day) for d in days("2020-11-25", "2020-12-22")),
            csv_line("2020-12-09", ("-0", "0"), 1),
            csv_line("2020-12-09", ("0.0", "-0.0"), 2),
        ]
    )


def lookup_requests() -> list[dict]:
    period_specs = [
        *(
            None,
            "",
            ":",
            ",",
            "2020",
            "2020-02-30",
            "0000-01-01",
            "２０２１-01-02",
            "2021-01-03T00:00",
        ),
        *(
            "2021-01-03",
            "2021-1-4",
            "\x0b2020-12-22\t\n",
            "\xa02020-12-22",
            "1969-12-31",
        ),
        *("2021-01-03,2021-1-3", "2021-01-04 , 2020-12-01,2021-01-03", "2020-12-01,"),
        *("2021-01-03:2021-01-04", "2021-02-01 : 2020-09-01", "2020-12-30:2020-12-30"),
        *("1900-01-01:2060-01-01", "2020-10-05:2020-11-05", "2020-12-01:2020-12-32"),
        *("2020-12-01:2020-12-02:2020-12-03", "2020-12-01,2020-12-02:2020-12-03"),
        ",".join(map(str, days("2015-01-01", "2020-01-01") * 2)),
        *(
            "2020-53",
            "2021-01",
            "2021-53",
            "2016-53",
            "2020-54",
            "2020-00",
            "1899-01",
            "2020-1",
        ),
        *(" 2020-10", "2020-10\n", "2020-10 ,2020-11"),
        *("2020-10,\t 2020-11,2020-10", "2020-53,2020-53"),
        *(
            "2021-02\x0c:\r2019-50",
            "1900-01:2099-53",
            "2020-53:2020-53",
            "2020-01:2020-02,2020-03",
        ),
    ]
    points = [
        HERE,
        (48.0, 5.0),
        (48.1, 5.0),
        (-0.0, 0.0),
        (-40.0, -400.0),
        (1e200, 1e18),
    ]
    points += [(1e18, 1e18), (NAN, 5.0), (47.0, None), (INF, 5.0), (49.0, 5.0)]
    unnormalised_metrics = "precipitation_sum ,x,\tcloud_cover_min,precipitation_sum"
    metric_specs = ["all", None, "all", "", " all", unnormalised_metrics, "all"]
    cases = product(["daily", "weekly"], period_specs, points)
    rows = [
        make_lookup_request(i, *case, metric_specs[i % len(metric_specs)])
        for i, case in enumerate(cases)
    ]
    rows += [
        make_lookup_request(-1, "Daily", "2021-01-03"),
        make_lookup_request(-2, None, "2021-01-03"),
    ]
    return rows + rows[::5]


def fetch_configs() -> list[dict]:
    config_overrides = [
        {},
        {"box": (47.0, 47.0, 5.0, 5.0), "history_start_date": "2019-6-5"},
        {
            "box": (47.0, 49.0, 5.0, 5.0),
            "history_end_date": "2020-12-26",
            "metrics": ["x", None],
        },
        {"box": (0.0, 0.3, -0.3, 0.0), "step": 0.1, "history_start_date": "2019-12-31"},
        {"box": (0.1, 0.4, 1.0, 1.3), "step": 0.1},
        {
            "box": (-90.0, 90.0, -180.0, 180.0),
            "step": 90.0,
            "history_start_date": "2020-09-01",
        },
        {
            "box": (-34.0, -33.5, -70.25, -70.0),
            "step": 1e300,
            "history_start_date": "1969-01-01",
        },
        {"box": (47.0, 47.0, 5.0, 5.0), "history_end_date": "2021-03-01"},
        {},
        *(
            {"history_end_date": text}
            for text in ["Latest", None, "2020-12-19", "2020-12-32"]
        ),
        *(
            {"history_start_date": text}
            for text in ["latest", None, "2021-01-05", " 2020-01-01"]
        ),
        *({"forecast_days": n} for n in [None, 0, 17, -(2**31)]),
        *({"forecast_past_days": n} for n in [None, 0, 6]),
        *({"box": box} for box in [None, (2.0, 1.0, 0.0, 0.0), (0.0, NAN, 0.0, 0.0)]),
        *({"box": box} for box in [(0.0, 1.0, None, 0.0), (0.0, 1.0, 0.0, 180.5)]),
        *({"step": step} for step in [0.0, -1.0, NAN, INF]),
        *({"metrics": names} for names in [None, []]),
    ]
    return [
        config(config_id, **overrides)
        for config_id, overrides in enumerate(config_overrides)
    ]


EDGE_CASE_ROWS = {
    "daily_history": daily_history,
    "daily_forecast": daily_forecast,
    "weekly_history": weekly_history,
    "weekly_forecast": weekly_forecast,
    "daily_feed": daily_feed,
    "archive_payloads": archive_payloads,
    "forecast_payloads": forecast_payloads,
    "history_csv": history_lines,
    "lookup_requests": lookup_requests,
    "fetch_configs": fetch_configs,
}


def write_edge_case_folder(output_dir: Path) -> str:
    return write_data_folder(output_dir, lambda table: EDGE_CASE_ROWS[table.name]())

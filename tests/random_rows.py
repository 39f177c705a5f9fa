"""Build a random test dataset with low-cardinality values, so ties and duplicates are common.

All rows, including malformed text, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from gridclim.schema import METRICS, MODEL_SOURCE, PROVIDER_SOURCE
from tests import building
from tests.building import INF, NAN, day, days

# This location has complete weeks and a long series, giving enough data for comparisons and model fitting.
STEADY_LOCATION = (9.0, 9.0)
INVALID_POINTS = [(NAN, 0.0), (None, 0.0), (0.0, INF)]


class RandomRowGenerator(random.Random):
    """Random test data generator. Each method named after a table returns rows for that table."""

    def location(self) -> tuple:
        return self.choice([-1.5, 0.0, 0.25, 1e3]), self.choice([-0.25, 0.0])

    def any_point(self) -> tuple:
        edge_case_point = self.choice(
            [*INVALID_POINTS, (-0.0, -0.0), (3.0, 3.0), STEADY_LOCATION]
        )
        return edge_case_point if self.random() < 0.2 else self.location()

    def number(self) -> float:
        return self.randint(-8, 80) / 8

    def value(self) -> float | None:
        return self.choice([None, NAN, 0.0, 1.0, self.number()])

    def values(self) -> list | float | None:
        return self.choice([1.0, None, NAN, [self.value() for _ in METRICS]])

    def some_day(self) -> date:
        base_date = self.choice(
            ["2021-01-04"] * 6 + ["2020-11-18", "2020-01-01", "2005-01-01"]
        )
        return day(base_date) + timedelta(self.randint(-9, 9))

    def some_week(self) -> tuple[int, int]:
        return self.choice([2015, 2016, 2020, 2020, 2021]), self.choice(
            [1, 2, 52, 53, 53]
        )

    def some_time(self) -> str:
        offset_days = self.choice(
            [0, 0, 0.5, self.randint(-9, 9), self.randint(-40, 40)]
        )
        return str(
            datetime(2021, 1, 6)
            + timedelta(offset_days, microseconds=self.randint(-1, 1))
        )

    def mangled(self, text: str, characters: str) -> str:
        """Insert or replace one character with 25% probability; otherwise return the text unchanged."""
        if self.random() > 0.25:
            return text
        position = self.randrange(len(text))
        return (
            text[:position]
            + self.choice(characters)
            + text[position + self.randint(0, 1) :]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def daily_forecast(self) -> list[dict]:
        keys = sorted({(self.some_day(), self.location()) for _ in range(200)})
        return [building.make_daily_row(*key, self.values()) for key in keys]

    def daily_history(self) -> list[dict]:
        full_week_dates = days("2020-12-14", "2021-01-03")
        return self.daily_forecast() + [
            building.make_daily_row(d, STEADY_LOCATION, self.number())
            for d in full_week_dates
        ]

    def weekly_forecast(self) -> list[dict]:
        locations = [self.choice([self.location(), STEADY_LOCATION]) for _ in range(40)]
        rows = [
            building.make_weekly_row(*self.some_week(), location, self.values())
            for location in locations
        ]
        return [
            row | {"source": self.choice([MODEL_SOURCE, PROVIDER_SOURCE])}
            for row in rows
        ]

    def weekly_history(self) -> list[dict]:
        series = building.generate_random_walk(
            STEADY_LOCATION, 700, self.randrange(1000), pull=(-0.9, -0.6)
        )
        for row in self.sample(series, 8):
            row[self.choice(METRICS)] = self.choice([None, NAN])
        duplicates = [
            row | {"week": self.choice([row["week"], 53])}
            for row in self.sample(series, 8)
        ]
        return self.sample(series, 690) + duplicates + self.weekly_forecast()

    def daily_feed(self) -> list[dict]:
        def generate_reading(reading_id: int) -> dict:
            fields = (
                self.some_day() if reading_id % 20 else None,
                self.any_point(),
                self.values(),
            )
            batch_id = self.randrange(200)
            return building.make_reading(
                reading_id, self.some_time(), *fields, batch_id=batch_id
            )

        return self.with_copies(
            [generate_reading(reading_id) for reading_id in range(-50, 350)]
        )

    def archive_payloads(self) -> list[dict]:
        def generate_payload(payload_id: int) -> dict:
            start = f"{self.some_day()}T{self.choice(['00:00', '00:00', '23:00'])}"
            values = [self.value() for _ in range(self.choice([1, 1, 3, 9, 400]))]
            response_fields = self.any_point(), self.sample(
                METRICS, self.randint(1, 12)
            )
            request_fields = dict(
                zip(["asked_latitude", "asked_longitude"], self.location())
            )
            return (
                building.make_archive_payload(
                    payload_id, self.some_time(), start, values, *response_fields
                )
                | request_fields
            )

        return self.with_copies(
            [generate_payload(payload_id) for payload_id in range(80)]
        )

    def forecast_payloads(self) -> list[dict]:
        def generate_payload(payload_id: int) -> dict:
            dates = sorted(
                {self.some_day() + timedelta(self.choice([0, 14])) for _ in range(9)}
            )
            values = [self.choice([None, self.number(), self.number()]) for _ in dates]
            body = building.make_forecast_body(dates, values, self.location())
            return building.forecast(
                payload_id, self.some_time(), self.mangled(body, '"1x ')
            )

        return self.with_copies(
            [generate_payload(payload_id) for payload_id in range(120)]
        )

    def history_csv(self) -> list[dict]:
        def generate_line() -> str:
            values = self.choices(["", "NaN", "1", "2.50", "-1e2"], k=len(METRICS))
            return building.csv_line(self.some_day(), self.location(), values)

        return building.make_line_rows(
            self.mangled(generate_line(), ".,-+e0 x") for _ in range(600)
        )

    def lookup_requests(self) -> list[dict]:
        def generate_period(endpoint: str) -> str:
            year, week = self.some_week()
            return str(self.some_day()) if endpoint == "daily" else f"{year}-{week:02d}"

        def generate_request(request_id: int) -> dict:
            endpoint = self.choice(["daily", "weekly"])
            separator, n_periods = self.choice(
                [("", 1), (":", 2), (" : ", 2), (",", 2), (", ", 5)]
            )
            periods = (generate_period(endpoint) for _ in range(n_periods))
            period_spec = self.mangled(separator.join(periods), ":,-0 \n")
            point = self.choice([self.any_point(), (self.number(), self.number())])
            metric_spec = "".join(
                self.choices([",", ",", " ", "all", *METRICS[:3]], k=4)
            )
            row = building.make_lookup_request(
                request_id,
                endpoint,
                period_spec,
                point,
                self.choice(["all", metric_spec]),
            )
            return row | {
                "requested_at": building.parse_utc_timestamp(self.some_time())
            }

        return self.with_copies(
            [generate_request(request_id) for request_id in range(1500)]
        )

    def fetch_configs(self) -> list[dict]:
        def generate_config(config_id: int) -> dict:
            south, west = self.choice([self.location(), (0.1, 0.3)])
            height, width = self.choices([0, 0.25, 0.3, 0.7, 2, -0.1], k=2)
            return building.config(
                config_id,
                (south, south + height, west, west + width),
                step=self.choice([None, 0.1, 0.25, 0.3]),
                as_of=self.some_day(),
                history_start_date=self.choice(
                    ["2019-12-31", "2020-12-29", "2021-1-1"]
                ),
                history_end_date=self.choice(["latest", str(self.some_day())]),
                forecast_days=self.randint(1, 17),
                forecast_past_days=self.randint(1, 5),
                metrics=self.sample(METRICS, 3),
            )

        return [generate_config(config_id) for config_id in range(60)]


def write_random_folder(output_dir: Path, seed: int) -> str:
    generator = RandomRowGenerator(seed)
    return building.write_data_folder(
        output_dir, lambda table: getattr(generator, table.name)()
    )

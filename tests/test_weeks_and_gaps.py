"""Check week labels, partial-week trimming and gap detection against Python's datetime."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridclim.functions.dates import (
    iso_year_week_columns,
    last_closed_sunday,
    week_start_from_iso_week,
)
from gridclim.operators import gaps, rollup
from gridclim.schema import DAILY_HISTORY
from tests.building import NAN, make_daily_row, day, days, create_df, collect_sorted


def create_daily_df(spark, dates, **overrides):
    return create_df(
        spark, DAILY_HISTORY, [make_daily_row(d, **overrides) for d in dates]
    )


def test_iso_week_and_week_start_across_year_boundaries(spark):
    dates = [
        date(year, 12, 26) + timedelta(offset)
        for year in range(1995, 2035)
        for offset in range(12)
    ]
    labelled_df = create_daily_df(spark, dates).select(
        "date", *iso_year_week_columns("date")
    )
    labelled_df = labelled_df.withColumn("monday", week_start_from_iso_week())
    actual = collect_sorted(labelled_df, "date", "year", "week", "monday")
    assert actual == [
        (d, *d.isocalendar()[:2], d - timedelta(d.weekday())) for d in dates
    ]


def test_week_closes_on_following_wednesday():
    sundays = [
        last_closed_sunday(as_of).day for as_of in days("2024-01-16", "2024-01-24")
    ]
    assert sundays == [7, 14, 14, 14, 14, 14, 14, 14, 21]


def test_next_sunday_labels_at_year_boundary(spark):
    dates = ["2020-12-26", "2020-12-27", "2020-12-28", "2021-01-03"]
    weeks = collect_sorted(
        rollup.aggregate_next_sunday_weeks(create_daily_df(spark, dates)),
        "year",
        "week",
        "n_days",
    )
    assert weeks == [(2020, 52, 1), (2021, 1, 1), (2021, 53, 2)]


@pytest.mark.parametrize(
    ("first", "last", "n_head", "n_kept", "n_tail"),
    [
        ("2024-01-03", "2024-01-16", 5, 7, 2),
        ("2024-01-02", "2024-01-07", 6, 0, 0),
        ("2024-01-01", "2024-01-04", 0, 0, 4),
        ("2024-01-06", "2024-01-09", 2, 0, 2),
    ],
    ids=["whole_week", "no_monday", "no_sunday", "sunday_before_monday"],
)
def test_whole_weeks_and_partial_days_cover_all_days(
    spark, first, last, n_head, n_kept, n_tail
):
    daily_df = create_daily_df(spark, days(first, last))
    assert rollup.trim_to_whole_weeks(daily_df).count() == n_kept
    assert (
        collect_sorted(rollup.partial_days(daily_df), "piece")
        == ["head"] * n_head + ["tail"] * n_tail
    )


def test_rollup_accepts_custom_columns_and_only_sum_defaults_to_zero(spark):
    daily_df = create_daily_df(spark, days("2024-01-01", "2024-01-03"))
    columns = {"snow": F.day("date") * 1.0, "hail": lit(NAN), "gust": lit(NAN)}
    aggregates = {"snow": "sum", "hail": "sum", "gust": "max"}
    weekly_df = rollup.aggregate_iso_weeks(
        daily_df.withColumns(columns), aggregates=aggregates
    )
    assert collect_sorted(weekly_df, *aggregates) == [(6.0, 0.0, None)]


def test_gap_detection_returns_maximal_runs_at_any_density(spark):
    rng = random.Random(3)
    checked_dates = days("2020-01-01", "2020-07-01")
    padded_dates = days("2019-12-20", "2020-07-10")
    densities = [0.03, 0.5, 0.97, 1]
    dates_by_lat = {
        density: [d for d in padded_dates if rng.random() < density]
        for density in densities
    }
    dates_by_lat |= {
        2: padded_dates[::2],
        3: padded_dates[:3],
        4: checked_dates[60:122],
    }
    daily_df = create_df(
        spark,
        DAILY_HISTORY,
        [
            make_daily_row(d, (lat, 0))
            for lat, dates in dates_by_lat.items()
            for d in dates
        ],
    )
    missing = [
        (lat, d)
        for lat, dates in dates_by_lat.items()
        for d in checked_dates
        if d not in dates
    ]
    stored_days = gaps.StoredDays.of(daily_df, checked_dates[0], checked_dates[-1])
    runs_df = stored_days.missing_runs()
    assert (
        collect_sorted(gaps.explode_runs_to_days(runs_df), "latitude", "date")
        == missing
    )
    run_starts = [
        (lat, d) for lat, d in missing if (lat, d - timedelta(1)) not in missing
    ]
    assert collect_sorted(runs_df, "latitude", "start_date") == run_starts
    assert stored_days.health() == gaps.HealthCheckResult(7, len(missing))


def test_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="after its end"):
        gaps.StoredDays.of(
            create_daily_df(spark, []), day("2021-01-02"), day("2021-01-01")
        )

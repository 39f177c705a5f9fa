"""Test atomic batch appends against a sequential reference implementation."""

import random
from datetime import timedelta

import pytest

from gridclim.jobs.history import append_batches
from gridclim.operators.batches import check_batches, winners_by_group
from gridclim.queries.ingest import history_append_atomic
from gridclim.schema import DAILY_FEED, DAILY_HISTORY
from tests.brute_force import compute_batch_outcomes, read_rows
from tests.building import (
    make_daily_row,
    day,
    create_populated_store,
    create_df,
    write_landing_file,
    make_reading,
    collect_sorted,
)
from tests.comparing import assert_same_rows


def make_feed_rows(batches):
    """Build feed readings from (batch ID, arrival minute, day offsets) tuples."""
    entries = [
        (batch_id, minute, offset)
        for batch_id, minute, day_offsets in batches
        for offset in day_offsets
    ]
    base_date = day("2021-01-01")
    return [
        make_reading(
            reading_id,
            f"2021-02-01T00:{minute:02d}",
            base_date + timedelta(offset),
            batch_id=batch_id,
        )
        for reading_id, (batch_id, minute, offset) in enumerate(entries)
    ]


def make_overlapping_batches():
    rng = random.Random(4)
    return [
        (batch_id, rng.randrange(9), rng.sample(range(70), rng.randint(1, 3)))
        for batch_id in range(90)
    ]


FEEDS = {
    "chain": [(-i, i, [i, i + 1]) for i in range(40)],
    "one_hot_cell": [(i, 0, [1, i + 2]) for i in range(60)],
    "two_huge_batches": [
        (1, 1, range(1, 80)),
        (2, 2, range(1, 90)),
        (3, 3, [85]),
        (4, 4, [85]),
    ],
    "tangle": make_overlapping_batches(),
}


def test_batch_outcomes_match_reference_on_dataset(spark, data_dir):
    expected = compute_batch_outcomes(
        read_rows(data_dir, "daily_feed"), read_rows(data_dir, "daily_history")
    )
    assert_same_rows(history_append_atomic(spark, data_dir), expected)


@pytest.mark.parametrize("shape", FEEDS)
@pytest.mark.parametrize("claims_per_task", [25, 1000])
def test_overlapping_batches(spark, shape, claims_per_task):
    feed = make_feed_rows(FEEDS[shape])
    history = [make_daily_row("2021-01-01")]
    outcomes_df = check_batches(
        create_df(spark, DAILY_FEED, feed),
        create_df(spark, DAILY_HISTORY, history),
        claims_per_task,
    )
    assert_same_rows(outcomes_df, compute_batch_outcomes(feed, history))


def test_independent_batch_groups_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    feed_df = create_df(
        spark, DAILY_FEED, make_feed_rows([(i, 0, [i // 2]) for i in range(80)])
    )
    claims_df = feed_df.selectExpr(
        "*", "arrived_at AS opened_at", "batch_id & -2 AS first_claimant"
    )
    accepted_batches = collect_sorted(
        winners_by_group(claims_df, 10), "batch_id", "spark_partition_id()"
    )
    batch_ids, partition_ids = zip(*accepted_batches)
    assert batch_ids == tuple(range(0, 80, 2)) and len(set(partition_ids)) > 4


def test_append_is_idempotent_and_writes_only_accepted_batches(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, (DAILY_HISTORY, [make_daily_row("2021-01-01")])
    )
    batches = [(1, 1, [0, 1]), (2, 2, [1, 2, 2]), (3, 3, [2, 3]), (4, 4, [3, 5])]
    feed_path = write_landing_file(tmp_path, DAILY_FEED, make_feed_rows(batches))
    for expected_statuses in (
        ["stored", "accepted", "conflict", "accepted"],
        ["stored"] * 4,
    ):
        outcomes_df = append_batches(spark, feed_path, store.root)
        assert collect_sorted(outcomes_df, "batch_id", "status") == list(
            enumerate(expected_statuses, start=1)
        )
        assert collect_sorted(store.read(DAILY_HISTORY), "day(date)") == [1, 2, 3, 4, 6]

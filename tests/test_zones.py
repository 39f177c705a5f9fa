"""K-means clustering of climate zones converges and is independent of input partitioning."""

import numpy as np
import pytest

from gridclim.models import zones
from gridclim.queries.modelling import climate_zones
from gridclim.schema import WEEKLY_HISTORY
from tests.brute_force import group_by_location, read_rows, values
from tests.building import (
    NAN,
    create_df,
    add_row_index,
    collect_sorted,
    make_weekly_row,
)


def assert_converged(zones_df, weekly_rows, n_zones=4):
    complete_rows = [row for row in weekly_rows if not np.isnan(values(row)).any()]
    rows_by_location = dict(sorted(group_by_location(complete_rows).items()))
    actual = collect_sorted(zones_df, "latitude", "longitude", "n_rows", "zone")
    assert [row[:3] for row in actual] == [
        (*location, len(rows)) for location, rows in rows_by_location.items()
    ]
    if not actual:
        return
    features = np.array(
        [np.mean(list(map(values, rows)), axis=0) for rows in rows_by_location.values()]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[3] for row in actual])
    n_distinct = len(np.unique(features, axis=0))
    assert list(dict.fromkeys(labels)) == list(range(1, min(n_zones, n_distinct) + 1))
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances.min(axis=1).sum()
        >= 0.999 * sq_distances[np.arange(len(labels)), labels - 1].sum()
    )


@pytest.fixture(scope="module")
def scattered():
    samples = np.random.default_rng(3).normal(size=(300, 12))
    return add_row_index(
        make_weekly_row(2020, 1, (i, 0.0), row.tolist())
        for i, row in enumerate(samples)
    )


def test_climate_zones_query_converges(spark, data_dir):
    assert_converged(
        climate_zones(spark, data_dir), read_rows(data_dir, "weekly_history")
    )


def test_kmeans_converges_to_same_zones_regardless_of_partitioning(spark, scattered):
    weekly_df = create_df(spark, WEEKLY_HISTORY, scattered)
    single_partition_df, multi_partition_df = (
        zones.assign_zones(weekly_df.repartition(n), 4) for n in (1, 7)
    )
    assert_converged(single_partition_df, scattered)
    assert collect_sorted(single_partition_df, "latitude", "zone") == collect_sorted(
        multi_partition_df, "latitude", "zone"
    )


def test_empty_cluster_centroid_is_reinitialized(spark, scattered, monkeypatch):
    monkeypatch.setattr(
        zones, "_first_centres", lambda *_: [[99.0 * n] * 12 for n in range(4)]
    )
    rows = scattered[:30]
    assert_converged(
        zones.assign_zones(create_df(spark, WEEKLY_HISTORY, rows), 4), rows
    )


def test_identical_climates_share_zone_despite_rounding_error(spark):
    rows = [
        make_weekly_row(2020, week, (n, 0.0), 0.1)
        for n in (1, 3, 7)
        for week in range(1, n + 1)
    ]
    rows.append(make_weekly_row(2020, 1, (2.0, 0.0), 0.1, cloud_cover_max=9.0))
    rows.append(make_weekly_row(2020, 1, (9.0, 0.0), NAN))
    zones_df = zones.assign_zones(create_df(spark, WEEKLY_HISTORY, rows), 4)
    assert collect_sorted(zones_df, "latitude", "zone") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (7, 1),
    ]

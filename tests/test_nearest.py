"""Compare the nearest-location join with a brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridclim.operators import box_tree, nearest
from gridclim.queries import by_name
from gridclim.queries.serving import approx_nearest_location
from gridclim.queries.sql import statements
from gridclim.schema import DAILY_HISTORY, LOOKUP_REQUESTS
from tests import brute_force
from tests.building import INF, NAN, make_location_fields, create_df, collect_sorted
from tests.comparing import run_sql

coordinates = st.one_of(
    st.integers(-8, 8).map(lambda quarter: quarter / 4),
    st.floats(-200, 200),
    st.floats(allow_nan=False, allow_infinity=False),
)
point_lists = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=40)


@settings(max_examples=300, deadline=None, database=None)
@given(point_lists, point_lists)
def test_tree_search_is_exact(locations, points):
    locations = sorted(set(locations))
    tree = box_tree.build_tree(np.array(locations))
    indices, unresolved = box_tree.search(tree, *np.array(points).T)
    expected = [brute_force.find_nearest_location(point, locations) for point in points]
    assert [locations[i] for i in indices] == expected
    assert not len(unresolved)


def test_chunked_search_is_exact_when_nothing_can_be_pruned(monkeypatch):
    monkeypatch.setattr(box_tree, "_MAX_OPEN_PAIRS", 50)
    ring = sorted((math.sin(n), math.cos(n)) for n in range(300))
    points = [(1e-9 * n, 0.0) for n in range(-20, 20)]
    indices, _ = box_tree.search(
        box_tree.build_tree(np.array(ring)), *np.array(points).T
    )
    assert [ring[i] for i in indices] == [
        brute_force.find_nearest_location(p, ring) for p in points
    ]


@pytest.fixture(scope="module")
def uneven_grid():
    """Return locations (a coarse grid, a dense cluster and an outlier) and query points."""
    rng = np.random.default_rng(0)
    locations = [(y / 2, x / 2) for y in range(15) for x in range(15)]
    locations += [*map(tuple, rng.uniform(3, 3.3, (400, 2)).tolist()), (-80.0, 170.0)]
    points = [(y / 4, x / 4) for y in range(-3, 32) for x in range(-3, 32)]
    points += map(tuple, rng.uniform(2.9, 3.4, (500, 2)).tolist())
    points += [
        (500.0, 3.25),
        (1e17, -1e17),
        (1e300, 0.0),
        (-0.0, 0.0),
        *[(3.1, 3.1)] * 800,
    ]
    return locations, points


def collect_nearest_matches(spark, index, points):
    rows = [
        {"request_id": i, **make_location_fields(point)}
        for i, point in enumerate(points)
    ]
    matched_df = index.match(create_df(spark, LOOKUP_REQUESTS, rows))
    return [
        match and tuple(match)
        for _, match in collect_sorted(matched_df, "request_id", "nearest")
    ]


@pytest.mark.parametrize(
    ("limit", "kind"),
    [(626, nearest.BroadcastLocationIndex), (625, nearest.TiledLocationIndex)],
)
def test_size_limit_selects_index_type_and_matches_are_exact(
    spark, uneven_grid, limit, kind
):
    locations, points = uneven_grid
    history_df = create_df(
        spark,
        DAILY_HISTORY,
        [make_location_fields(location) for location in locations * 2],
    )
    index = nearest.index_locations(
        history_df, nearest.TaskLimits(limit, 10, points_per_task=40)
    )
    assert isinstance(index, kind)
    invalid_points = [(NAN, 1.0), (1.0, None), (INF, 1.0)]
    expected = [
        brute_force.find_nearest_location(point, locations) for point in points
    ] + [None] * 3
    assert collect_nearest_matches(spark, index, points + invalid_points) == expected


@pytest.mark.parametrize("limits", [nearest.TaskLimits(), nearest.TaskLimits(50, 10)])
def test_approx_matches_are_stored_locations_within_error_bound(
    spark, uneven_grid, limits
):
    locations, points = uneven_grid
    index = nearest.build_approx_index(
        create_df(
            spark,
            DAILY_HISTORY,
            [make_location_fields(location) for location in locations],
        ),
        limits,
    )
    for point, match in zip(
        points, collect_nearest_matches(spark, index, points), strict=True
    ):
        assert match in locations
        exact_dist = math.dist(
            point, brute_force.find_nearest_location(point, locations)
        )
        assert math.dist(point, match) <= 1.125 * exact_dist + 0.05


def test_approx_nearest_location_query_is_within_error_bound(spark, data_dir):
    exact = run_sql(data_dir, statements()["nearest_location"]).sort_by("request_id")
    approx = approx_nearest_location(spark, data_dir).toArrow().sort_by("request_id")
    assert approx["request_id"].equals(exact["request_id"])
    approx_dist = approx["distance"].to_numpy()
    exact_dist = exact["distance"].to_numpy()
    assert (
        (exact_dist <= approx_dist) & (approx_dist <= 1.125 * exact_dist + 0.05)
    ).all()

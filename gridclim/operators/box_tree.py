"""Per-task nearest-neighbour search over a batch of points, vectorised with NumPy.

Each item is a bounding box with an anchor: its minimum location by latitude, then longitude. A
single location is a zero-size box. Items are indexed in anchor order, so comparing item indices
breaks ties between equal distances. Trees are stored as plain arrays, which makes them cheap to
broadcast.
"""

from __future__ import annotations

from typing import TypedDict

import numpy as np

# Limits task memory when pruning is ineffective, e.g. for points at the centre of a ring.
_MAX_OPEN_PAIRS = 1 << 18

# One tree level as parallel arrays: each node's minimum item index, south, west, north and east.
Level = tuple[np.ndarray, ...]


class BoxTree(TypedDict):
    """A complete binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    Attributes:
        latitude, longitude: the anchor coordinates of each item.
        levels: the tree levels from root to leaves; each leaf holds one item.
    """

    latitude: np.ndarray
    longitude: np.ndarray
    levels: list[Level]


def build_tree(anchors: np.ndarray, boxes: np.ndarray | None = None) -> BoxTree:
    """Build a tree by splitting each node's items at the median of their wider axis.

    Args:
        anchors: latitude and longitude of each item, shape (n, 2), sorted, with n >= 1.
        boxes: south, west, north and east bounds of each item; defaults to the anchor itself.
    """
    boxes = np.hstack([anchors, anchors]) if boxes is None else boxes
    latitude, longitude = np.ascontiguousarray(anchors.T)
    depth = (len(anchors) - 1).bit_length()
    # Pad the leaf level to a power of two by repeating items.
    leaves = np.resize(np.arange(len(anchors)), 1 << depth)
    for level in range(depth):
        nodes = leaves.reshape(1 << level, -1)
        with np.errstate(over="ignore"):
            split_on_latitude = np.ptp(latitude[nodes], axis=1) >= np.ptp(
                longitude[nodes], axis=1
            )
        sort_keys = np.where(
            split_on_latitude[:, None], latitude[nodes], longitude[nodes]
        )
        leaves = np.take_along_axis(
            nodes, sort_keys.argsort(axis=1, kind="stable"), axis=1
        ).ravel()

    levels = [(leaves, *np.ascontiguousarray(boxes[leaves].T))]
    merge_fns = (np.minimum, np.minimum, np.minimum, np.maximum, np.maximum)
    for _ in range(depth):
        levels.append(
            tuple(merge(a[::2], a[1::2]) for merge, a in zip(merge_fns, levels[-1]))
        )
    return {"latitude": latitude, "longitude": longitude, "levels": levels[::-1]}


def search(
    tree: BoxTree,
    latitude: np.ndarray,
    longitude: np.ndarray,
    approx_factor: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's nearest anchor and the candidate boxes that may contain a closer location.

    A branch is pruned when its bounding box is no closer than the best anchor so far or, with
    ``approx_factor`` above 1, not closer by that factor. Box and anchor distances use the same
    arithmetic, so a factor of 1 matches a double-precision brute-force search, even for very large
    coordinates.

    Returns:
        The nearest item index per point, and the candidate (point, item) pairs with shape (m, 2).
    """
    levels = tree["levels"]
    leaf, siblings = _descend_to_leaf(levels, latitude, longitude)
    best_item = levels[-1][0][leaf]
    best_dist = _squared_distance_to_anchor(tree, best_item, latitude, longitude)
    stack = []
    for level, (node, box_dist) in enumerate(siblings, start=1):
        point = np.flatnonzero(box_dist <= best_dist / approx_factor**2)
        stack.append((level, point, node[point]))
    stack.append((len(levels) - 1, np.arange(len(leaf)), leaf))

    sentinel = len(tree["latitude"])
    candidate_pairs = []
    while stack:
        level, point, node = stack.pop()
        item = levels[level][0][node]
        y = latitude[point]
        x = longitude[point]
        anchor_dist = _squared_distance_to_anchor(tree, item, y, x)
        best_item[point[anchor_dist < best_dist[point]]] = sentinel
        np.minimum.at(best_dist, point, anchor_dist)
        np.minimum.at(
            best_item, point, np.where(anchor_dist == best_dist[point], item, sentinel)
        )

        box_dist = _squared_distance_to_box(levels[level], node, y, x)
        bound = best_dist[point] / approx_factor**2
        is_candidate = (box_dist < bound) | (
            (box_dist == bound) & (item < best_item[point])
        )
        point = point[is_candidate]
        node = node[is_candidate]
        if level + 1 == len(levels):
            candidate_pairs.append(np.column_stack([point, item[is_candidate]]))
            continue
        point = np.tile(point, 2)
        node = np.concatenate([2 * node, 2 * node + 1])
        for start in range(0, len(point), _MAX_OPEN_PAIRS):
            chunk = slice(start, start + _MAX_OPEN_PAIRS)
            stack.append((level + 1, point[chunk], node[chunk]))
    return best_item, np.concatenate(candidate_pairs)


def _descend_to_leaf(
    levels: list[Level], y: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Follow the nearer child to a leaf; also return each level's sibling and squared distance."""
    node, siblings = np.zeros(len(y), np.int64), []
    for level in levels[1:]:
        left_dist = _squared_distance_to_box(level, 2 * node, y, x)
        right_dist = _squared_distance_to_box(level, 2 * node + 1, y, x)
        node = 2 * node + (right_dist < left_dist)
        siblings.append((node ^ 1, np.maximum(left_dist, right_dist)))
    return node, siblings


def _squared_distance_to_anchor(
    tree: BoxTree, item: np.ndarray, y: np.ndarray, x: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (y - tree["latitude"][item]) ** 2 + (x - tree["longitude"][item]) ** 2


def _squared_distance_to_box(
    level: Level, node: np.ndarray, y: np.ndarray, x: np.ndarray
) -> np.ndarray:
    south, west, north, east = (bounds[node] for bounds in level[1:])
    nearest_y = np.minimum(np.maximum(y, south), north)
    nearest_x = np.minimum(np.maximum(x, west), east)
    with np.errstate(over="ignore"):
        return (y - nearest_y) ** 2 + (x - nearest_x) ** 2

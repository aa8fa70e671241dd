"""Metric trees built middle-out with the anchors hierarchy (Moore, UAI 2000), for exact k-means.

The n points are first partitioned among about sqrt(n) anchors. The upper levels are built by
repeatedly merging the two nodes with the smallest enclosing ball, and the lower levels by recursing
on each anchor's points. Every node caches the sum and count of its points.

During traversal, each node inherits its parent's candidate codebook entries and prunes those that
cannot be nearest to any of its own points. When one candidate remains, the whole node is assigned
to it, and the cached sum and count are used instead of the individual points.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import select_exact_dtype

LEAF_SIZE = 128

# Radii and distances between entries are square roots; this keeps pruning safe under rounding.
_TOLERANCE_FACTOR = 1 + 1e-9

# During construction, a node is either an array of point indices or a pair of child nodes.
_Nesting = np.ndarray | tuple["_Nesting", "_Nesting"]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _assign_anchors(points: np.ndarray, n_anchors: int) -> np.ndarray:
    """Return each point's anchor index, choosing anchors by farthest-first traversal.

    A point can only be reassigned if it is more than half as far from its current anchor as the
    new anchor is, so distances are computed only for those points.
    """
    labels = np.zeros(len(points), np.int64)
    pivots = [0]
    distances = _squared_norms(points - points[0])
    while len(pivots) < n_anchors and distances[farthest := distances.argmax()] > 0:
        thresholds = _squared_norms(points[pivots] - points[farthest]) / 4
        candidates = np.flatnonzero(distances > thresholds[labels])
        new_distances = _squared_norms(points[candidates] - points[farthest])
        is_closer = new_distances < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(pivots),
            new_distances[is_closer],
        )
        pivots.append(farthest)
    return labels


def _agglomerate(
    nodes: list[_Nesting], centres: np.ndarray, radii: np.ndarray
) -> _Nesting:
    """Repeatedly merge the two nodes with the smallest enclosing ball and return the root."""
    diameters = (
        np.sqrt(_squared_norms(centres[:, None] - centres)) + radii[:, None] + radii
    )
    np.fill_diagonal(diameters, np.inf)
    target = 0
    for _ in range(len(nodes) - 1):
        target, source = divmod(diameters.argmin(), len(nodes))
        radius = max(diameters[target, source] / 2, radii[target], radii[source])
        if distance := math.dist(centres[target], centres[source]):
            shift_ratio = min((radius - radii[target]) / distance, 1)
            centres[target] += shift_ratio * (centres[source] - centres[target])
        nodes[target], radii[target], radii[source] = (
            (nodes[target], nodes[source]),
            radius,
            np.inf,
        )
        new_diameters = (
            np.sqrt(_squared_norms(centres - centres[target])) + radii + radius
        )
        diameters[target] = diameters[:, target] = new_diameters
        diameters[source] = diameters[:, source] = diameters[target, target] = np.inf
    return nodes[target]


def _build_middle_out(
    points: np.ndarray, indices: np.ndarray, leaf_points: int
) -> _Nesting:
    subset = points[indices]
    if len(indices) <= leaf_points or (subset == subset[0]).all():
        return indices
    labels = _assign_anchors(subset, math.isqrt(len(indices) - 1) + 1)
    sizes = np.bincount(labels)
    groups = np.split(indices[np.argsort(labels, kind="stable")], np.cumsum(sizes)[:-1])
    centres = np.array([points[group].mean(axis=0) for group in groups])
    radii = np.zeros(len(groups))
    np.maximum.at(radii, labels, np.sqrt(_squared_norms(subset - centres[labels])))
    return _agglomerate(
        [_build_middle_out(points, group, leaf_points) for group in groups],
        centres,
        radii,
    )


def _flatten_tree(root: _Nesting) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in leaf order and each node's (start, end, left, right) in preorder."""
    leaves, nodes, n_points = [], [], 0
    stack = [(root, None)]
    while stack:
        node, parent = stack.pop()
        if parent is not None:
            nodes[parent][2:] = parent + 1, len(nodes)
        if isinstance(node, tuple):
            stack += [(node[1], len(nodes)), (node[0], None)]
            nodes.append([n_points, 0, 0, 0])
        else:
            nodes.append([n_points, n_points + len(node), 0, 0])
            leaves.append(node)
            n_points += len(node)
    for node in reversed(nodes):
        if right := node[3]:
            node[1] = nodes[right][1]
    return np.concatenate(leaves), np.array(nodes)


def _prune_small_splits(nodes: np.ndarray, leaf_points: int) -> np.ndarray:
    """Collapse small subtrees into leaves, since traversing them costs more than it saves."""
    is_split = (nodes[:, 1] - nodes[:, 0] > leaf_points) & (nodes[:, 2] > 0)
    is_kept = np.arange(len(nodes)) == 0
    is_kept[nodes[is_split, 2:]] = True
    children = (np.cumsum(is_kept) - 1)[nodes[:, 2:]] * is_split[:, None]
    return np.column_stack([nodes[:, :2], children])[is_kept]


@dataclass(frozen=True)
class BallTree:
    """A ball tree over points with integer coordinates. Node 0 is the root.

    Attributes:
        points: The points, reordered so that each node covers a contiguous range.
        rows: The original row index of each point.
        balls: Each node's start offset, end offset and child indices (0 for a leaf).
    """

    points: np.ndarray
    rows: np.ndarray
    balls: np.ndarray
    sums: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> "BallTree":
        """Build a tree from one or more points. Duplicates share a leaf regardless of leaf size."""
        exact_points = points.astype(select_exact_dtype(points))
        rows, nodes = _flatten_tree(
            _build_middle_out(exact_points, np.arange(len(points)), leaf_points)
        )
        points, nodes = points[rows], _prune_small_splits(nodes, leaf_points)
        starts, ends = nodes[:, 0], nodes[:, 1]
        prefix_sums = np.cumsum(np.insert(points, 0, 0, axis=0), axis=0)
        sums = prefix_sums[ends] - prefix_sums[starts]
        pivots = sums // (ends - starts)[:, None]
        squared_radii = [
            _squared_norms(points[start:end] - pivot).max()
            for start, end, pivot in zip(starts, ends, pivots)
        ]
        downcast_points = points.astype(
            np.min_scalar_type(-np.abs(points).max(initial=0) - 1)
        )
        return cls(
            downcast_points,
            rows.astype(np.int32),
            nodes,
            sums,
            pivots,
            np.sqrt(squared_radii),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(content)))

    def walk(self, codebook: "Codebook") -> Iterator[tuple[int, int | np.ndarray]]:
        """Yield (node, nearest entry) pairs covering all points; a leaf may give per-point entries."""
        dtype = select_exact_dtype(self.points, self.pivots, codebook.entries)
        points = self.points.astype(dtype)
        pivots = self.pivots.astype(dtype)
        scaled_entries = (-2 * codebook.entries).astype(dtype)
        squared_norms = codebook.squared_lengths.astype(dtype)
        nodes = self.balls.tolist()
        diameters = 2 * _TOLERANCE_FACTOR * self.radii

        stack = [(0, codebook.distinct)]
        while stack:
            node, candidates = stack.pop()
            # Squared distances, omitting the point's squared norm, which is the same for all entries.
            distances = (
                scaled_entries[candidates] @ pivots[node] + squared_norms[candidates]
            )
            nearest = distances.argmin()
            # Prune an entry if the whole ball lies beyond its bisecting plane with the nearest entry.
            thresholds = (
                diameters[node] * codebook.apart[candidates[nearest]][candidates]
            )
            candidates = candidates[distances - distances[nearest] <= thresholds]
            start, end, left, right = nodes[node]
            if len(candidates) == 1:
                yield node, int(candidates[0])
            elif left:
                stack += [(left, candidates), (right, candidates)]
            else:
                distances = (
                    points[start:end] @ scaled_entries[candidates].T
                    + squared_norms[candidates]
                )
                yield node, candidates[distances.argmin(axis=1)]

    def totals(self, codebook: "Codebook") -> np.ndarray:
        """Return one row per entry: the count of its assigned points, followed by their sum."""
        totals = np.zeros((len(codebook.entries), 1 + self.points.shape[1]), np.int64)
        labels = np.full(len(self.points), -1)
        for node, label in self.walk(codebook):
            start, end = self.balls[node, :2]
            if isinstance(label, int):
                totals[label, 0] += end - start
                totals[label, 1:] += self.sums[node]
            else:
                labels[start:end] = label
        point_indices = np.flatnonzero(labels >= 0)
        increments = np.insert(
            self.points[point_indices].astype(np.int64), 0, 1, axis=1
        )
        flat_indices = labels[point_indices, None] * totals.shape[1] + np.arange(
            totals.shape[1]
        )
        np.add.at(totals.ravel(), flat_indices.ravel(), increments.ravel())
        return totals

    def assign(self, codebook: "Codebook") -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and its squared distance, in the original point order."""
        labels = np.empty(len(self.points), np.int64)
        for node, label in self.walk(codebook):
            labels[slice(*self.balls[node, :2])] = label
        inverse_order = self.rows.argsort()
        return (
            labels[inverse_order],
            _squared_norms(self.points - codebook.entries[labels])[inverse_order],
        )


class Codebook:
    """Entries with precomputed squared norms and pairwise distances. Ties go to the lowest index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squared_lengths = _squared_norms(entries)
        squared_norms = self.squared_lengths
        self.apart = np.sqrt(
            squared_norms[:, None] + squared_norms - 2 * entries @ entries.T
        )
        self.distinct = np.unique(self.apart.argmin(axis=1))

"""Exact inner-product search by branch and bound over vertically decomposed vectors.

Implements BOND (de Vries, Mamoulis, Nes and Kersten, SIGMOD 2002). A block stores each dimension as
a column. Columns are scanned in descending order of the query's absolute values, so partial scores
are informative early. The contribution of the unread columns is bounded by their min and max
values, and every few columns, rows that can no longer reach the top k are pruned from the candidate
bitmap.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Inclusive (min, max) range of scores to search.
ScoreWindow = tuple[int, int]

UNBOUNDED_SCORE_WINDOW = -(2**61), 2**61

_N_STEPS = 8


class ColumnBlock:
    """Integer vectors in a columnar layout, using a dtype in which dot products are exact.

    Attributes:
        n_values_read: Number of stored components read by all searches so far.
    """

    def __init__(self, vectors: np.ndarray, dtype: type):
        self._columns = np.ascontiguousarray(vectors.T, dtype)
        self._extremes = np.array([vectors.min(axis=0), vectors.max(axis=0)])
        self._step = max(-(-vectors.shape[1] // _N_STEPS), 1)
        self.n_values_read = 0

    def best_in_windows(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top k eligible rows and their scores per window, breaking ties by row index."""
        rows, scores = self._scan(query, eligible, windows, k)
        for low, high in windows:
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            yield rows[top_k], scores[top_k]

    def _scan(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate rows left after pruning, with their exact scores."""
        scan_order = np.argsort(-np.abs(query), kind="stable")[
            : np.count_nonzero(query)
        ]
        contributions = np.sort(
            self._extremes[:, scan_order] * query[scan_order], axis=0
        )
        min_remaining, max_remaining = np.cumsum(contributions[:, ::-1], axis=1)[
            :, ::-1
        ].tolist()
        weights = query.astype(self._columns.dtype)

        rows = np.flatnonzero(eligible)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(scan_order), self._step):
            if start and _can_prune(
                scores, min_remaining[start], max_remaining[start], windows
            ):
                mask = _get_candidate_mask(
                    scores, min_remaining[start], max_remaining[start], windows, k
                )
                rows, scores = rows[mask], scores[mask]
            dimensions = scan_order[start : start + self._step]
            scores += self._products(weights, dimensions, rows).astype(np.int64)
        return rows, scores

    def _products(
        self, query: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute partial dot products. While many rows remain, full column reads are faster."""
        is_dense = 8 * len(rows) > self._columns.shape[1]
        values = (
            self._columns[dimensions]
            if is_dense
            else self._columns[dimensions[:, None], rows]
        )
        self.n_values_read += values.size
        products = query[dimensions] @ values
        return products[rows] if is_dense else products


def _can_prune(
    scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[ScoreWindow],
) -> bool:
    """Cheaply check that the bounds are tight enough that no window would keep every row."""
    if not len(scores):
        return False
    min_score = int(scores.min())
    max_score = int(scores.max())
    return not any(
        min_score + max_remaining >= max(low, max_score + min_remaining) <= high
        for low, high in windows
    )


def _get_candidate_mask(
    scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Return a mask of the rows that can still reach the top k of any window.

    The unread columns add between `min_remaining` and `max_remaining` to each score. Once k rows
    are guaranteed to fall in a window, their k-th largest lower bound becomes its new minimum.
    """
    mask = np.zeros(len(scores), bool)
    for low, high in windows:
        threshold = low - max_remaining
        if high - low >= max_remaining - min_remaining:
            guaranteed_scores = scores[
                (scores >= low - min_remaining) & (scores <= high - max_remaining)
            ]
            if len(guaranteed_scores) >= k:
                threshold = (
                    np.partition(guaranteed_scores, -k)[-k]
                    + min_remaining
                    - max_remaining
                )
        mask |= (scores >= threshold) & (scores <= high - min_remaining)
    return mask


class TopKSearch:
    """Tracks one query's top k rows per score window, over blocks scanned in ascending id order.

    Once a window has k results, a new row must beat the k-th score. Windows therefore narrow from
    block to block and prune candidates earlier, and a window whose range becomes empty is skipped.

    Attributes:
        found: For each window, the (id, score) pairs found so far, in descending score order.
    """

    def __init__(self, query: np.ndarray, windows: Sequence[ScoreWindow], k: int):
        self._query, self._k = query, k
        self._open = {
            i: (low, high) for i, (low, high) in enumerate(windows) if low <= high
        }
        self.found: list[list[tuple[int, int]]] = [[] for _ in windows]

    def scan(self, block: ColumnBlock, ids: np.ndarray, eligible: np.ndarray) -> None:
        if not self._open:
            return
        window_indices, windows = zip(*self._open.items())
        results = block.best_in_windows(self._query, eligible, windows, self._k)
        for window_index, (_, high), (rows, scores) in zip(
            window_indices, windows, results
        ):
            candidates = [
                *self.found[window_index],
                *zip(ids[rows].tolist(), scores.tolist()),
            ]
            self.found[window_index] = top_k = sorted(
                candidates, key=lambda hit: -hit[1]
            )[: self._k]
            if len(top_k) < self._k:
                continue
            if (new_low := top_k[-1][1] + 1) <= high:
                self._open[window_index] = new_low, high
            else:
                del self._open[window_index]

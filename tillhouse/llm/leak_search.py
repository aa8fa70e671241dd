"""Search texts for benchmark items using SimHash over sliding windows.

An item-sized window slides over each text one word at a time. Windows whose SimHash is within a
Hamming radius of the item's are candidates, which are verified with the exact weighted Jaccard
similarity of their shingles. Shingles are weighted by word length, so that stop words such as
"of the and" count for less than a technical phrase.

Fingerprinting every window of every size would cost O(text length * number of sizes). Instead, an
inverted index from shingles to items gives an upper bound on each window's overlap with each item,
and only windows that could be an item's best match are fingerprinted. This pruning does not change
the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import sizes_to_offsets, find, owners, concat_ranges, sums
from tillhouse.llm.batches import iter_slice_bounds
from tillhouse.llm.hamming import HammingIndex
from tillhouse.llm.words import split_normalized_words, build_shingles

# Prune an item's most frequent shingles from the postings, up to this share of the required overlap.
SPARED_PART = 0.5
ROUNDING = 1e-9

_MAX_WORD_WEIGHT = 12
_FEW_ITEMS = 8
_SLAB_CELLS = 2**17


def compute_hamming_radius(min_similarity: float, miss_rate: float = 0.01) -> int:
    """Return the Hamming radius that misses at most `miss_rate` of the windows at the threshold.

    Each bit of two SimHashes differs with probability angle / pi (Charikar, STOC 2002).
    """
    p_flip = math.acos(2 * min_similarity / (1 + min_similarity)) / math.pi
    pmf = [math.comb(64, n) * p_flip**n * (1 - p_flip) ** (64 - n) for n in range(64)]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate))


@dataclass(frozen=True)
class WeightedShingles:
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "WeightedShingles":
        words = split_normalized_words(texts)
        hashes, first_words, bounds = build_shingles(
            words.hashes(), words.bounds, width
        )
        cum_weights = sizes_to_offsets(
            np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT)
        )
        return cls(
            hashes, cum_weights[first_words + width] - cum_weights[first_words], bounds
        )

    @cached_property
    def running_weights(self) -> np.ndarray:
        return sizes_to_offsets(self.weights)

    def simhashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each range of shingles. `starts` must be sorted ascending.

        Each shingle casts a weighted vote on each of the 64 bits. Ranges overlap, so the votes are
        accumulated once and each range is computed as the difference of two prefix sums.
        """
        disjoint_starts = np.maximum(
            starts, np.append(0, np.maximum.accumulate(ends)[:-1])
        )
        covered = concat_ranges(disjoint_starts, np.maximum(ends - disjoint_starts, 0))
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.multiply(
            2 * bits - 1, self.weights[covered, None].astype(np.int32), out=votes[1:]
        )
        np.cumsum(votes, axis=0, out=votes)
        offsets = np.searchsorted(covered, starts)
        return np.packbits(votes[offsets + ends - starts] > votes[offsets]).view(
            np.uint64
        )


def group_by_shingle_width(
    items: pa.Array, shingle_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle width with its item indices. A short item forms one narrower shingle."""
    widths = np.minimum(np.diff(split_normalized_words(items).bounds), shingle_words)
    for width in np.unique(widths[widths > 0]).tolist():
        yield width, np.flatnonzero(widths == width)


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. `groups` must be sorted."""
    return np.lexsort((-values, groups))[np.flatnonzero(np.diff(groups, prepend=-1))]


class _ItemIndex:
    """Fingerprints, shingles and postings for items that share a shingle width."""

    def __init__(self, items: pa.Array, width: int, radius: int, min_similarity: float):
        self._width = width
        self._min_similarity = min_similarity
        text = WeightedShingles.of(items, width)
        self._sizes = np.diff(text.bounds)
        self._weights = sums(text.weights, text.bounds)
        batches = iter_slice_bounds(self._sizes, _SLAB_CELLS)
        fingerprints = [
            text.simhashes(text.bounds[a:b], text.bounds[a + 1 : b + 1])
            for a, b in batches
        ]
        _, self._size_numbers, self._n_of_size = np.unique(
            self._sizes, return_inverse=True, return_counts=True
        )
        self._fingerprints = HammingIndex(
            np.concatenate(fingerprints), self._size_numbers, radius
        )

        self._shingles, shingle_ids = np.unique(text.hashes, return_inverse=True)
        self._seen = np.zeros(8 << len(self._shingles).bit_length(), bool)
        self._seen[self._slots(self._shingles)] = True
        self._contents, first_idx, self._counts = np.unique(
            shingle_ids * len(items) + owners(text.bounds),
            return_index=True,
            return_counts=True,
        )
        self._post(text.weights[first_idx] * self._counts)

    def _post(self, weights: np.ndarray) -> None:
        """Build the posting lists, pruning frequent shingles within each item's weight budget."""
        shingle_ids, item_ids = np.divmod(self._contents, len(self._sizes))
        doc_freq = np.bincount(shingle_ids)[shingle_ids]
        order = np.lexsort((-doc_freq, item_ids))
        cum_weights = np.empty_like(weights)
        cum_weights[order] = (
            np.cumsum(weights[order]) - sizes_to_offsets(self._weights)[item_ids[order]]
        )
        prune_budget = SPARED_PART * self._min_similarity * self._weights[item_ids]
        is_pruned = (doc_freq > _FEW_ITEMS) & (cum_weights <= prune_budget)
        self._spared = np.bincount(item_ids, weights * is_pruned).astype(int)
        self._postings = item_ids[~is_pruned].astype(np.int32)
        self._posting_bounds = sizes_to_offsets(np.bincount(shingle_ids, ~is_pruned))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._seen) - 1)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its shingle id in the index, or -1 if no item contains it."""
        shingle_ids = np.full(len(hashes), -1)
        candidates = np.flatnonzero(self._seen[self._slots(hashes)])
        shingle_ids[candidates] = find(self._shingles, hashes[candidates])
        return shingle_ids

    def _hits(self, shingle_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits per batch of items, encoded as `item * len(shingle_ids) + position`."""
        positions = np.flatnonzero(shingle_ids >= 0)
        positions = positions[np.argsort(shingle_ids[positions])]
        unique_ids, first_idx, counts = np.unique(
            shingle_ids[positions], return_index=True, return_counts=True
        )
        n_items = (
            self._posting_bounds[unique_ids + 1] - self._posting_bounds[unique_ids]
        )
        items = self._postings[
            concat_ranges(self._posting_bounds[unique_ids], n_items)
        ].astype(int)
        order = np.argsort(items)
        items = items[order]
        shingle_idx = owners(sizes_to_offsets(n_items))[order]
        item_bounds = np.append(np.flatnonzero(np.diff(items, prepend=-1)), len(items))
        for start, end in iter_slice_bounds(
            sums(counts[shingle_idx], item_bounds), _SLAB_CELLS
        ):
            batch = slice(item_bounds[start], item_bounds[end])
            hit_positions = positions[
                concat_ranges(first_idx[shingle_idx[batch]], counts[shingle_idx[batch]])
            ]
            yield np.sort(
                np.repeat(items[batch], counts[shingle_idx[batch]]) * len(shingle_ids)
                + hit_positions
            )

    def _windows(self, text: WeightedShingles, hits: np.ndarray) -> list[np.ndarray]:
        """Return each candidate window's item, text row, start, end and similarity upper bound."""
        threshold = self._min_similarity - ROUNDING
        n_positions = len(text.hashes)
        items, positions = np.divmod(hits, n_positions)
        cum_weights = sizes_to_offsets(text.weights[positions])

        # Given its first hit, a window must extend to `last_hits` to reach the minimum weight.
        min_weights = np.maximum(
            np.ceil(threshold * self._weights) - self._spared, 1
        ).astype(int)
        last_hits = np.append(hits, 2**62)[
            np.searchsorted(cum_weights, cum_weights[:-1] + min_weights[items]) - 1
        ]
        first_idx = np.flatnonzero(last_hits - hits < self._sizes[items])
        items, item_offsets = items[first_idx], hits[first_idx] - positions[first_idx]
        rows = np.searchsorted(text.bounds, positions[first_idx], "right") - 1
        sizes = np.minimum(self._sizes[items], np.diff(text.bounds)[rows])
        min_starts = (
            np.maximum(np.append(-1, hits)[first_idx], last_hits[first_idx] - sizes)
            + 1
            - item_offsets
        )
        min_starts = np.maximum(min_starts, text.bounds[rows])
        max_starts = np.minimum(positions[first_idx], text.bounds[rows + 1] - sizes)

        n_windows = np.maximum(max_starts - min_starts + 1, 0)
        starts = concat_ranges(min_starts, n_windows)
        range_idx = owners(sizes_to_offsets(n_windows))
        items, ends = items[range_idx], starts + sizes[range_idx]
        hit_weights = (
            cum_weights[np.searchsorted(hits, item_offsets[range_idx] + ends)]
            - cum_weights[first_idx[range_idx]]
        )
        window_weights = text.running_weights[ends] - text.running_weights[starts]
        item_weights = self._weights[items]
        max_overlap = np.minimum(
            hit_weights + self._spared[items], np.minimum(window_weights, item_weights)
        )
        upper_bounds = max_overlap / (window_weights + item_weights - max_overlap)
        return [
            column[upper_bounds >= threshold]
            for column in (items, rows[range_idx], starts, ends, upper_bounds)
        ]

    def _is_close(
        self,
        text: WeightedShingles,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return whether looking up each window's fingerprint in the Hamming index finds its item."""
        size_ids = self._size_numbers[items]
        n_items = len(self._sizes)
        _, first_idx, window_ids = np.unique(
            starts * len(self._n_of_size) + size_ids,
            return_index=True,
            return_inverse=True,
        )
        probes = text.simhashes(starts[first_idx], ends[first_idx])
        probe_ids, item_ids = self._fingerprints.search(probes, size_ids[first_idx])
        return find(probe_ids * n_items + item_ids, window_ids * n_items + items) >= 0

    def _similarities(
        self,
        text: WeightedShingles,
        shingle_ids: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's weighted Jaccard similarity to its item, counting duplicates."""
        positions = concat_ranges(starts, ends - starts)
        bounds = sizes_to_offsets(ends - starts)
        weights = text.weights[positions]
        is_indexed = shingle_ids[positions] >= 0
        keys = (owners(bounds) * len(self._shingles) + shingle_ids[positions])[
            is_indexed
        ]
        keys, first_idx, window_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        window_ids, window_shingles = np.divmod(keys, len(self._shingles))
        entry_idx = find(
            self._contents, window_shingles * len(self._sizes) + items[window_ids]
        )
        shared_counts = np.minimum(
            window_counts, np.where(entry_idx >= 0, self._counts[entry_idx], 0)
        )
        overlap = np.bincount(
            window_ids, shared_counts * weights[is_indexed][first_idx], len(items)
        )
        return overlap / (sums(weights, bounds) + self._weights[items] - overlap)

    def search(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        text = WeightedShingles.of(texts, self._width)
        shingle_ids = self._numbers(text.hashes)
        for hits in self._hits(shingle_ids):
            yield self._best_windows(text, shingle_ids, hits)

    def _best_windows(
        self, text: WeightedShingles, shingle_ids: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        items, rows, starts, ends, upper_bounds = self._windows(text, hits)
        similarities = np.zeros(len(starts))
        n_same_size = self._n_of_size[self._size_numbers[items]]
        costs = ends - starts + self._fingerprints.n_lookups + n_same_size

        def verify_candidates(candidates: np.ndarray) -> None:
            candidates = candidates[np.argsort(starts[candidates])]
            for start, end in iter_slice_bounds(costs[candidates], _SLAB_CELLS):
                batch = candidates[start:end]
                batch = batch[
                    self._is_close(text, items[batch], starts[batch], ends[batch])
                ]
                windows = items[batch], starts[batch], ends[batch]
                similarities[batch] = self._similarities(text, shingle_ids, *windows)

        # Verify the highest upper bound per (text, item) pair first; it usually prunes the rest.
        pair_ids = np.unique(items * len(text.bounds) + rows, return_inverse=True)[1]
        top_candidates = _argmax_per_group(pair_ids, upper_bounds)
        verify_candidates(top_candidates)
        upper_bounds[top_candidates] = -1
        verify_candidates(
            np.flatnonzero(
                upper_bounds + ROUNDING >= similarities[top_candidates][pair_ids]
            )
        )
        best = _argmax_per_group(pair_ids, similarities)
        best = best[similarities[best] >= self._min_similarity]
        return (
            rows[best],
            items[best],
            similarities[best],
            starts[best] - text.bounds[rows[best]],
        )


class BenchmarkIndex:
    """Search index over a set of benchmark items that fits in one task's memory."""

    def __init__(
        self,
        items: pa.Array,
        shingle_words: int,
        radius: int | None,
        min_similarity: float,
    ):
        radius = compute_hamming_radius(min_similarity) if radius is None else radius
        self._parts = [
            (item_ids, _ItemIndex(items.take(item_ids), width, radius, min_similarity))
            for width, item_ids in group_by_shingle_width(items, shingle_words)
        ]

    def search(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the best window per matching pair as arrays: text, item, similarity, first word."""
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))]
        for item_ids, index in self._parts:
            matches += [
                (rows, item_ids[items], *rest)
                for rows, items, *rest in index.search(texts)
            ]
        columns = list(map(np.concatenate, zip(*matches)))
        order = np.lexsort(columns[1::-1])
        return [column[order] for column in columns]

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return np.bincount(self.search(texts)[0], minlength=len(texts)) == 0

"""Multi-index search for all 64-bit fingerprints within a Hamming radius."""

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

_N_BLOCKS = 8


def _compute_block_keys(fingerprints: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return one row of keys per fingerprint, each encoding a byte, its position and the group."""
    blocks = fingerprints.astype("<u8").view(np.uint8).reshape(-1, _N_BLOCKS)
    return blocks + 256 * (np.arange(_N_BLOCKS) + _N_BLOCKS * group_ids[:, None])


class HammingIndex:
    """Index of fingerprints by each of their eight blocks, partitioned by zero-based group id.

    Two fingerprints that differ in at most `radius` bits differ in at most `radius // 8` bits in
    at least one block. A query looks up every value within that distance of each of its blocks, so
    there are no false negatives and the index size is independent of the radius.
    """

    def __init__(self, fingerprints: np.ndarray, group_ids: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // _N_BLOCKS
        )
        self.n_lookups = _N_BLOCKS * len(self._flips)
        keys = _compute_block_keys(fingerprints, group_ids).ravel()
        self._bounds = sizes_to_offsets(
            np.bincount(keys, minlength=256 * _N_BLOCKS * (group_ids.max() + 1))
        )
        self._entries = (np.argsort(keys, kind="stable") // _N_BLOCKS).astype(np.int32)

    def search(
        self, queries: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, fingerprint) index pairs in the same group and within the radius."""
        keys = (
            _compute_block_keys(queries, group_ids)[:, :, None] ^ self._flips
        ).ravel()
        bucket_sizes = self._bounds[keys + 1] - self._bounds[keys]
        hits = np.flatnonzero(bucket_sizes)
        query_idx = np.repeat(hits // self.n_lookups, bucket_sizes[hits])
        candidate_idx = self._entries[
            concat_ranges(self._bounds[keys[hits]], bucket_sizes[hits])
        ]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
            <= self.radius
        )
        pair_keys = np.unique(
            query_idx[is_match] * len(self.fingerprints) + candidate_idx[is_match]
        )
        return np.divmod(pair_keys, len(self.fingerprints))

"""Order MinHash sketches of word sequences (Marçais et al., Bioinformatics 35(14), 2019).

A k-mer is k consecutive words, labelled with its number of prior occurrences in the text. A sketch
selects the few labelled k-mers with the smallest hash values and hashes them together in text
order. Two texts share a sketch only if those k-mers have the same occurrence counts and relative
order in both, so sketch collisions reflect edit similarity rather than just set overlap.
"""

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix,
    count_prior_occurrences,
    concat_ranges,
)
from tillhouse.llm.words import build_shingles

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)


def kmers(
    words: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-mer hashes of all texts and their per-text offsets.

    A text with 1 to k words produces one k-mer. A text with no words produces none.
    """
    sizes = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.where(sizes > 0, np.maximum(sizes, k), 0))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], sizes)] = mix(words)
    hashes, _, kmer_offsets = build_shingles(padded, padded_offsets, k)
    return hashes, kmer_offsets


def label_kmer_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeats within a text are distinct."""
    return mix(hashes + count_prior_occurrences(hashes, offsets) * GOLDEN_RATIO_64)


def sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_sketches: int, kmers_per_sketch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches of all texts and their offsets. Texts without k-mers get no sketches."""
    has_kmers = np.diff(offsets) > 0
    starts = offsets[:-1][has_kmers]
    # Each key packs a k-mer's hash into the upper 32 bits and its position into the lower 32, so a
    # text's minimum key also gives the position of that k-mer.
    high_bits = label_kmer_occurrences(hashes, offsets) << 32
    positions = np.arange(len(hashes), dtype=np.uint64)
    padded_hashes = np.append(hashes, np.uint64(0))
    result = np.empty((len(starts), n_sketches), np.uint64)
    for sketch_index, multiplier in enumerate(mix(np.arange(n_sketches)) | 1):
        keys = np.append(high_bits * multiplier | positions, _SELECTED_SENTINEL)
        selected_positions = np.empty((kmers_per_sketch, len(starts)), np.int64)
        for row in selected_positions:
            row[:] = np.minimum(
                np.minimum.reduceat(keys, starts) & _POSITION_MASK, len(hashes)
            )
            keys[row] = _SELECTED_SENTINEL
        sketch = np.full(len(starts), multiplier)
        for row in np.sort(selected_positions, axis=0):
            sketch = mix(sketch * GOLDEN_RATIO_64 + padded_hashes[row])
        result[:, sketch_index] = sketch
    return result.view(np.int64).ravel(), sizes_to_offsets(has_kmers * n_sketches)

"""Banded global alignment of two sequences, with the band's cells encoded as bit vectors.

Uses Myers's bit-parallel recurrence (Journal of the ACM 46(3), 1999). The band widens as in
Ukkonen's algorithm, so the cost scales with the actual edit distance rather than the allowed one.
"""

from collections.abc import Sequence

import numpy as np

_STRIP = 256
_FIRST_BAND = 256


def max_allowed_edits(
    length: int | np.ndarray, min_similarity: float
) -> int | np.ndarray:
    """Return the maximum number of edits for which `1 - edits / length >= min_similarity`."""
    return np.floor((1 - min_similarity) * length + 1e-9).astype(np.int64)


def banded_edit_distance(first: Sequence[int], second: Sequence[int], band: int) -> int:
    """Return the edit distance if it is at most `band`, otherwise some value above `band`."""
    columns, rows = sorted((first, second), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > band or not columns:
        return length_diff
    margin = (band - length_diff) // 2
    # The current DP column, from row `top` to row `bottom`, is stored as its first value plus bit
    # vectors of its positive (`vp`) and negative (`vn`) vertical deltas.
    top_score = top = bottom = vp = vn = 0
    for start in range(0, len(columns), _STRIP):
        block = columns[start : start + _STRIP]
        n_dropped = max(start - margin, 0) - top
        dropped_mask = (1 << n_dropped) - 1
        top_score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(block)
        )
        top += n_dropped
        overlap_mask = (1 << (bottom - top)) - 1
        bottom = min(start + len(block) + length_diff + margin, len(rows))
        window_mask = (1 << (bottom - top)) - 1
        vp = (vp >> n_dropped) | (window_mask ^ overlap_mask)
        vn = vn >> n_dropped

        match_masks = dict.fromkeys(block, 0)
        for position, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << position
        for symbol in block:
            xv = match_masks[symbol] | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = ((vn | (window_mask ^ (d0 | vp))) << 1) | 1
            hn = (vp & d0) << 1
            vp = (hn | (window_mask ^ (d0 | hp))) & window_mask
            vn = hp & d0 & window_mask
    return top_score + vp.bit_count() - vn.bit_count()


def is_similar(first: np.ndarray, second: np.ndarray, min_similarity: float) -> bool:
    """Check whether `1 - edit_distance / max_length` is at least `min_similarity`."""
    max_edits = int(max_allowed_edits(max(len(first), len(second)), min_similarity))
    first = first.tolist()
    second = second.tolist()
    band = min(_FIRST_BAND, max_edits)
    # A narrow band can only overestimate the distance, so any alignment within the limit suffices.
    while (
        banded_edit_distance(first, second, band) > max_edits
        or abs(len(first) - len(second)) > band
    ):
        if band == max_edits:
            return False
        band = min(4 * band, max_edits)
    return True

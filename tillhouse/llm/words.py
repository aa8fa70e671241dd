"""Vectorised word tokenization and shingling over the UTF-8 bytes of a batch of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    from_binaries,
    mix,
    concat_ranges,
    sums,
    to_binaries,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`, and text t has the words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix(first_blocks + sizes.view(np.uint64) * GOLDEN_RATIO_64)
        long_indices = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_indices), n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        hashes[long_indices] = mix(
            hashes[long_indices]
            + sums(mix(tail_blocks ^ mix(offsets)), sizes_to_offsets(n_tail_blocks))
        )
        return hashes

    def strings(self) -> pa.LargeStringArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binaries(self.data, offsets).view(pa.large_string())
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@cache
def _build_char_class_table(
    characters: str, n_points: int = sys.maxunicode + 1
) -> np.ndarray:
    """Build a lookup table of whether each code point matches the regex character class."""
    all_chars = (
        np.arange(n_points, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(n_points, bool)
    for match in regex.finditer(characters + "+", all_chars):
        table[match.start() : match.end()] = True
    return table


def _char_class_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(_build_char_class_table(characters, 256).tobytes()),
        bool,
    )


def _find_word_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray,
) -> Words:
    """Find the contiguous runs of word bytes, forcing a boundary at each split point."""
    word_after = np.append(word_mask, False)
    word_before = np.append(False, word_mask)
    is_boundary = word_after != word_before
    is_boundary[split_points] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, separators: str) -> Words:
    """Split texts on ASCII separators, given as the body of a regex character class."""
    data, offsets = from_binaries(texts)
    return _find_word_runs(
        data, offsets, _char_class_mask(data, f"[^{separators}]"), offsets
    )


def split_normalized_words(
    texts: pa.Array, characters: str = r"[\p{L}\p{M}\p{N}]"
) -> Words:
    """Split NFKC-normalized, case-folded texts into runs of letters and digits in any script.

    Chinese and Japanese are written without spaces, so each of their characters is a word.
    """
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    data, offsets = from_binaries(pa.array(normalized, pa.large_string()))
    word_mask = _char_class_mask(data, characters)

    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    word_mask[non_ascii_indices] = np.repeat(
        _build_char_class_table(characters)[code_points], widths
    )
    cjk_indices = np.flatnonzero(
        _build_char_class_table(r"[\p{Han}\p{Hiragana}\p{Katakana}]")[code_points]
    )
    cjk_starts = non_ascii_indices[sizes_to_offsets(widths)[cjk_indices]]
    return _find_word_runs(
        data,
        offsets,
        word_mask,
        np.concatenate([offsets, cjk_starts, cjk_starts + widths[cjk_indices]]),
    )


def hash_word_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive word hashes."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + n_ngrams]
    return mix(combined)


def build_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, first-word indices and per-text offsets of all `width`-word shingles.

    Shingles never cross a text boundary.
    """
    shingle_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    start_indices = concat_ranges(bounds[:-1], shingle_counts)
    return (
        hash_word_ngrams(word_hashes, width)[start_indices],
        start_indices,
        sizes_to_offsets(shingle_counts),
    )

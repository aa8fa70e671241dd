"""NumPy helpers for ragged arrays: many short lists stored as flat values plus offsets.

`bounds` holds the offsets, so list i is `values[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: their cumulative sum with a leading 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros(len(bounds) - 1, values[:0].sum().dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


class HashPrefixIndex:
    """A faster `find` for uniformly distributed 64-bit hashes, bucketed by their high bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        n_bits = len(sorted_hashes).bit_length() + 1
        self._shift = 64 - n_bits
        self._hashes = np.append(sorted_hashes, np.uint64(2**64 - 1))
        bucket_sizes = np.bincount(
            (sorted_hashes >> self._shift).view(np.int64), minlength=2**n_bits
        )
        self._starts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < hashes[pending]]
        return np.where(self._hashes[indices] == hashes, indices, -1)


def count_prior_occurrences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each hash within its list."""
    keys = hashes + owners(bounds).astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    indices = np.arange(len(keys))
    run_starts = np.where(sorted_keys != np.roll(sorted_keys, 1), indices, 0)
    counts = np.empty(len(keys), np.uint64)
    counts[order] = indices - np.maximum.accumulate(run_starts)
    return counts


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, using only the byte planes the maximum needs."""
    byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Convert each list to one Arrow binary value containing its raw bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def from_binaries(binaries: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow string or binary array, which must have no nulls."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Encode lists of non-negative integers as varints (7 bits per byte plus a continuation bit)."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 0x80
        continued = np.flatnonzero(values > 0x7F)
        positions = positions[continued] + 1
        values = values[continued] >> 7
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binaries(data, byte_offsets[bounds])


def decode_varints(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binaries(binaries)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    pending = np.arange(len(end_positions))
    positions = end_positions - 1
    while len(continued := np.flatnonzero(data[positions] > 0x7F)):
        pending = pending[continued]
        positions = positions[continued]
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        positions -= 1
    return values, np.searchsorted(end_positions, offsets)

"""NumPy helpers for hashing and for *segments*: contiguous slices of a flat array, delimited by offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n selects the first n bytes of a little-endian 64-bit word.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    word_view = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))
    starts, sizes = starts * data.itemsize, (ends - starts) * data.itemsize

    def hash_words(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (word_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_words(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_word_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_word_counts)
    byte_offsets = 8 * concat_ranges(1, extra_word_counts)
    hashes[long_spans] += segment_sums(
        hash_words(starts[span_ids] + byte_offsets, sizes[span_ids] - byte_offsets),
        lengths_to_offsets(extra_word_counts),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive elements, indexed by start position."""
    ngram_hashes = hashes[: max(len(hashes) - length + 1, 0)].copy()
    for offset in range(1, length):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(values, offsets[nonempty_segments])
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def segments_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each segment as an Arrow binary array that shares memory with ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )

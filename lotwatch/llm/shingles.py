"""NumPy kernels for the Jaccard similarity join: word shingling, prefix filtering and pairwise comparison in a tile."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)
from lotwatch.llm.words import Words

# Unrelated texts occasionally share a rare shingle. Extending the prefix lets the join require several matches.
SPARE_EVERY = 50

# Minimum bits per shingle for the shuffled (coarse) bitmaps and for those built within a tile (fine).
_COARSE_BITS, _FINE_BITS = 2, 6

_LENGTH_SHIFT = 58


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit codes of each text's distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words has one
    shingle, and a text with no words has none. Each code is a hash with a six-bit prefix that sorts long
    shingles first, since they tend to be rarer.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)

    # Zero-pad each text so that a short text still yields one full-width shingle.
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[
        np.arange(len(words.starts)) + width * offsets_to_segment_ids(words.offsets)
    ] = words.hashes()
    hashes = hash_ngrams(padded, width)[starts + width * text_ids]

    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    lengths = (
        byte_offsets[starts + np.minimum(word_counts, width)[text_ids]]
        - byte_offsets[starts]
    )
    length_ranks = (63 - np.minimum(lengths // 2, 63)).astype(np.uint64)
    codes = length_ranks << _LENGTH_SHIFT | hashes >> (64 - _LENGTH_SHIFT)
    return [
        sorted_distinct(segment)
        for segment in np.split(codes, lengths_to_offsets(shingle_counts)[1:])[:-1]
    ]


class ShingleFrequencies:
    """Approximate shingle frequencies, stored as the bit length of each count (0 for unlisted shingles).

    Collisions in the small hash table can overestimate a rare shingle's frequency. That weakens pruning
    but never drops a match: the join is exact as long as all sets use the same ordering.
    """

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        self._levels = np.zeros(16 << len(shingles).bit_length(), np.uint8)
        np.maximum.at(
            self._levels, self._slots(shingles), np.frexp(counts)[1].astype(np.uint8)
        )

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` least frequent shingles of a sorted set, breaking ties by code."""
        return shingles[
            np.argsort(self._levels[self._slots(shingles)], kind="stable")[:count]
        ]

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._levels) - 1)


class Similarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    def __init__(self, width: int = 5, threshold: float = 0.8) -> None:
        # Store the threshold as a fraction so that floating-point rounding cannot affect a match.
        self.width = width
        self.ratio = Fraction(threshold).limit_denominator(10_000)
        if width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1."
            )

    def summaries(self, texts: pa.Array, frequencies: ShingleFrequencies) -> pa.Array:
        """Return each shingle set's ``size``, 128-bit ``fingerprint``, coarse ``bitmap`` and ``rarest`` shingles.

        ``rarest`` is the filter prefix: one more shingle than a match can lack, plus one per ``SPARE_EVERY`` shingles.
        """
        sets = shingle_sets(texts, self.width)
        ratio = self.ratio
        prefix_lengths = (
            len(codes) - math.ceil(ratio * len(codes)) + 1 + len(codes) // SPARE_EVERY
            for codes in sets
        )
        prefixes = [
            frequencies.rarest(codes, length).view(np.int64)
            for codes, length in zip(sets, prefix_lengths)
        ]
        columns = {
            "size": pa.array([len(codes) for codes in sets], pa.int64()),
            "fingerprint": pa.array(
                [hashlib.blake2b(codes, digest_size=16).digest() for codes in sets],
                pa.binary(),
            ),
            "bitmap": pa.array(
                [build_bitmap(codes, _COARSE_BITS) for codes in sets], pa.binary()
            ),
            "rarest": pa.array(prefixes, pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    def may_link(self, sizes: np.ndarray, bitmaps: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the sets whose bitmaps allow a match with another. Sets must be sorted by ascending size."""
        has_candidate = np.zeros(len(sizes), bool)
        for i, candidates in self._candidates(sizes, bitmaps, np.arange(len(sizes))):
            has_candidate[[i, *candidates]] = True
        return has_candidate

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and intersection size of each matching pair. Sets must be sorted by ascending size.

        Sets with equal ``labels`` are already in the same component and are not compared. With ``spanning``,
        each match merges its two components, so there are fewer edges than sets however many sets are similar.
        """
        sizes = np.array([len(codes) for codes in sets])
        labels = labels.copy()
        for i, candidates in self._candidates(
            sizes, [build_bitmap(codes, _FINE_BITS) for codes in sets], labels
        ):
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                overlap = _intersection_size(sets[j], sets[i])
                if self._suffices(overlap, sizes[j] + sizes[i]):
                    yield j, i, overlap
                    if spanning:
                        labels[labels == labels[i]] = labels[j]
                        candidates = candidates[labels[candidates] != labels[i]]

    def _candidates(
        self, sizes: np.ndarray, bitmaps: Sequence[bytes], labels: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each index with the earlier, differently labelled sets that pass the size and bitmap filters, if any."""
        folded = fold_bitmaps(bitmaps)
        candidate_starts = (sizes * self.ratio.denominator).searchsorted(
            sizes * self.ratio.numerator
        )
        for i, start in enumerate(candidate_starts[1:], 1):
            candidates = start + np.flatnonzero(labels[start:i] != labels[i])
            size_sums = sizes[candidates] + sizes[i]
            hamming_distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
                axis=1, dtype=np.int64
            )
            if len(
                filtered := candidates[
                    self._suffices((size_sums - hamming_distances) // 2, size_sums)
                ]
            ):
                yield i, filtered

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * self.ratio.denominator
            >= (size_sums - overlap) * self.ratio.numerator
        )


def build_bitmap(shingles: np.ndarray, bits_per_shingle: int) -> bytes:
    """Build a bitmap of power-of-two length in which each shingle toggles the bit it hashes to.

    Shared shingles toggle the same bits, so the Hamming distance is a lower bound on the symmetric difference size.
    """
    n_bits = max(1 << (bits_per_shingle * len(shingles)).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the length of the shortest, returning one row of 64-bit words per bitmap."""
    n_words = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)

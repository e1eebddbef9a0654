"""Detect benchmark contamination in a corpus using approximate string matching.

Texts are compared as sequences of lower-case words, without punctuation. An item allowed k edits is
split into k + 1 segments, so any match must contain at least one segment exactly. Every document is searched
for these segments, and the span around each hit is verified with the bit-parallel edit distance of
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). There are no false negatives.

In a script without spaces, such as Chinese, Japanese or Thai, each character counts as a word.

The benchmark is broadcast in size-bounded blocks, each matched against the whole corpus without shuffling it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from lotwatch.cluster import written
from lotwatch.llm.arrays import hash_ngrams, concat_ranges
from lotwatch.llm.corpus import broadcast, doc_id, make_text_udf, text_or_empty
from lotwatch.llm.words import Words, decode_texts

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, distance: bigint, start: bigint, end: bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find approximate matches of benchmark items (``item_id``, ``text``) in each document.

    A passage matches an item of n words if their word-level edit distance is at most ``error_rate * n``.
    Returns one row per row of ``docs``: ``doc_id``, ``contaminated`` and the sorted ``matches``, each with
    ``item_id``, ``distance`` and the character offsets ``start`` and ``end`` (exclusive). If matches of one
    item overlap or lie within its edit budget of each other, only the first best match is returned.

    Null and empty texts are never contaminated. Items with fewer than ``min_words`` words, including null
    and empty ones, are too short to indicate contamination and are ignored. Items are deduplicated. Null ids
    are preserved, and duplicate documents get the same result. An empty benchmark produces no matches.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    matches_df = _with_matches(texts, benchmark, error_rate, min_words, block_bytes)
    is_contaminated = size("matches") > 0
    return matches_df.select(
        "doc_id",
        is_contaminated.alias("contaminated"),
        array_sort("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    df = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    return (
        _with_matches(df, benchmark, error_rate, min_words, block_bytes)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance of ``pattern`` to any span of ``text``, and the end of the first such span.

    Bit i of ``v_pos`` and ``v_neg`` marks a vertical delta of +1 or -1 from row i to the next in the current
    column of the dynamic programming matrix. Arbitrary-precision integers allow patterns of any length.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_or_neg = word_masks.get(word, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = diag_zero & (h_pos << 1) & mask
        if distance < best[0]:
            best = distance, end
    return best


class PieceIndex:
    """Hash index over the segments of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_rate: Fraction, min_words: int) -> None:
        words = Words.of_letters_or_characters(
            decode_texts(items["text"].combine_chunks())
        )
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = np.diff(words.offsets)
        self._budgets = self._sizes * error_rate.numerator // error_rate.denominator

        segment_counts = np.where(
            self._sizes >= max(min_words, 1), self._budgets + 1, 0
        )
        item = np.repeat(np.arange(len(items)), segment_counts)
        segment = concat_ranges(0, segment_counts)
        starts, ends = (
            self._sizes[item] * boundary // segment_counts[item]
            for boundary in (segment, segment + 1)
        )
        self._lengths = np.unique(ends - starts).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for length in self._lengths:
            has_length = ends - starts == length
            hashes[has_length] = hash_ngrams(self._words, length)[
                (self._offsets[item] + starts)[has_length]
            ]

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item[order]
        self._starts = starts[order]
        # A lookup table of hash prefixes filters out nearly all positions before the binary search.
        self._shift = 64 - max(len(hashes).bit_length() + 4, 18)
        self._may_hit = np.zeros(1 << (64 - self._shift), bool)
        self._may_hit[hashes >> self._shift] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = Words.of_letters_or_characters(decode_texts(texts))
        hashes = words.hashes()
        results = [[] for _ in range(len(texts))]
        for row, item, start, stop in self._suspect_spans(hashes, words.offsets):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            window = hashes[start:stop].tolist()
            distance, end = find_best_match(pattern, window)
            if distance <= self._budgets[item]:
                _, length = find_best_match(pattern[::-1], window[:end][::-1])
                span = words.starts[start + end - length], words.ends[start + end - 1]
                results[row].append(
                    (
                        self._ids[item],
                        distance,
                        *(int(pos - words.text_starts[row]) for pos in span),
                    )
                )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _suspect_spans(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, start word, stop word) for the candidate spans around segment hits, merging overlaps."""
        hits = [self._hits(hashes, length) for length in self._lengths]
        position, segment = np.concatenate([np.zeros((2, 0), np.int64), *hits], axis=1)
        row = offsets.searchsorted(position, "right") - 1
        item = self._items[segment]
        aligned_start = position - self._starts[segment]
        start = np.maximum(aligned_start - self._budgets[item], offsets[row])
        stop = np.minimum(
            aligned_start + self._sizes[item] + self._budgets[item], offsets[row + 1]
        )

        row, item, start, stop = np.stack([row, item, start, stop])[
            :, np.lexsort((aligned_start, row, item))
        ]
        is_new_span = np.ones(len(row), bool)
        is_new_span[1:] = (item[1:] != item[:-1]) | (start[1:] >= stop[:-1])
        for first, end in pairwise([*np.flatnonzero(is_new_span), len(row)]):
            yield row[first], item[first], start[first], stop[end - 1]

    def _hits(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return a two-row array: word positions, and the indices of the segments of this length that start there."""
        ngrams = hash_ngrams(hashes, length)
        positions = np.flatnonzero(
            self._may_hit[(ngrams >> self._shift).view(np.int64)]
        )
        first, end = (
            self._hashes.searchsorted(ngrams[positions], side)
            for side in ("left", "right")
        )
        return np.stack(
            [np.repeat(positions, end - first), concat_ranges(first, end - first)]
        )


def _with_matches(
    df: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
        1,
    )

    df = df.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        search_udf = _make_search_udf(
            block_items, Fraction(error_rate).limit_denominator(10_000), min_words
        )
        # Materialise between blocks so that a worker does not hold two of them in memory at once.
        df = (written(df) if block else df).withColumn(
            "matches", concat("matches", search_udf("text"))
        )
    return df


def _make_search_udf(
    items: DataFrame, error_rate: Fraction, min_words: int
) -> Callable[[Column], Column]:
    index = broadcast(
        items.sparkSession, PieceIndex(items.toArrow(), error_rate, min_words)
    )
    return make_text_udf(lambda texts: index.value.matches(texts), _MATCHES_SCHEMA)

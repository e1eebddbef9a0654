"""Test that sequence packing preserves every token and follows the sum-of-squares heuristic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from lotwatch.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares
from lotwatch.llm.queries import packed_pieces
from lotwatch.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_parquet_rows
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(tokenizer_path, end_id=0)


def expected_pieces(rows, plain_ids, capacity):
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(pieces_df):
    """Assert that the pieces of each sequence are contiguous, and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        assert [offset for offset, _ in spans] == list(
            accumulate((length for _, length in spans[:-1]), initial=0)
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimises_sum_of_squares(seed):
    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    lengths = random.Random(seed).choices(range(1, 13), k=120)
    gaps = [12] * 120
    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = [(i, gap) for i, gap in enumerate(gaps) if gap >= length]
        costs = [
            (sum_squared_gap_counts([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in candidates
        ]
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert (sum_squared_gap_counts(gaps), 12 - offset) == min(costs)


def test_edge_case_rows_keep_all_tokens_across_multiple_pools(
    odd_docs, encoder, plain_ids
):
    pieces_df = pack_documents(odd_docs, encoder, capacity=64, pool_rows=5)
    actual = collect_sorted_rows(pieces_df, "doc_id", "piece", "start", "length", "ids")
    assert Counter(actual) == Counter(expected_pieces(EDGE_CASE_ROWS, plain_ids, 64))
    assert max(sequence_lengths(pieces_df)) == 64


def test_document_at_exact_capacity_is_not_split(spark, encoder, plain_ids):
    docs = corpus(spark, [(1, "cat cat cat"), (2, "dog dog dog dog"), (3, "cat")])
    pieces_df = pack_documents(docs, encoder, capacity=4)
    (cat_id,), (dog_id,) = plain_ids("cat"), plain_ids("dog")
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df), "doc_ids", "offsets", "ids"
    )
    assert [
        (doc_ids, offsets, np.frombuffer(ids, "<u4").tolist())
        for doc_ids, offsets, ids in sequences
    ] == [
        ([1], [0], [cat_id, cat_id, cat_id, 0]),
        ([2], [0], [dog_id, dog_id, dog_id, dog_id]),
        ([3, 2], [0, 2], [cat_id, 0, 0]),
    ]


def test_empty_corpus_yields_no_pieces(no_docs, encoder):
    assert pack_documents(no_docs, encoder).count() == 0


def test_job_sequence_count_is_within_two_percent_of_lower_bound(
    spark, sample_dir, plain_ids
):
    pieces_df = packed_pieces(spark, sample_dir)
    expected = expected_pieces(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), plain_ids, 2048
    )
    assert collect_sorted_rows(pieces_df.drop("sequence_id", "offset")) == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    lengths = sequence_lengths(pieces_df)
    assert max(lengths) == 2048
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / 2048)

"""Test that token records round-trip the IDs produced by the tokenizer."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwatch.llm.queries import token_records
from lotwatch.llm.records import read_records, read_shuffled, write_records
from lotwatch.llm.tokens import Encoder, vocabulary_path
from lotwatch.llm.words import WordCache
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_parquet_rows
from tests.support import collect_sorted_rows

TRICKY_PARTS = ["J\u030c", "<|ENDOFTEXT|>", "The", "!?", ":"]
TRICKY_PARTS += [
    *" \t\n\x0b\x0c\r\x00\x1c\x85\u00a0\u2028\u0301aZéİΣß中😀7.'",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(tokenizer_path, end_id=2)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_for_each_vocabulary(file_name):
    encoder = Encoder(vocabulary_path(file_name), 2)
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(TRICKY_PARTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


def test_full_cache_evicts_newest_words_and_returns_correct_values():
    cache = WordCache(pa.int64(), capacity_bytes=100)
    miss_counts = Counter()

    def parse(words):
        miss_counts.update(words.to_pylist())
        return words.cast(pa.int64())

    for _ in range(2):
        assert (
            cache.values_of(
                pa.array([str(n % 50) for n in range(100)]), parse
            ).to_pylist()
            == [*range(50)] * 2
        )
    assert (miss_counts["0"], miss_counts["49"]) == (1, 2)


def test_record_is_framed_with_length_and_two_masked_checksums(
    spark, encoder, plain_ids, tmp_path
):
    def compute_masked_crc(data):
        checksum = zlib.crc32(data)
        return struct.pack(
            "<I", (checksum // 2**15 + checksum % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    write_records(corpus(spark, [(7, "cat")]), str(tmp_path), encoder)
    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 1, 2, *plain_ids("cat"), 2)
    assert next(tmp_path.glob("*.records")).read_bytes() == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)
    assert next(tmp_path.glob("*.index")).read_bytes() == struct.pack("<qqq", 0, 30, 2)


def test_edge_case_rows_round_trip_with_ordered_and_shuffled_reads(
    spark, many_partitions, odd_docs, encoder, plain_ids, tmp_path
):
    write_records(odd_docs, str(tmp_path), encoder, file_bytes=100)
    (tmp_path / "00000000-00000-lost.records").write_bytes(
        b"left behind by a failed attempt"
    )
    actual = collect_sorted_rows(
        read_records(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )

    assert Counter((row[1], row[3]) for row in actual) == Counter(
        (doc_id, pack_token_ids([*plain_ids(text), 2]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row[1] for row in actual] == [
        row[0] for row in collect_sorted_rows(odd_docs, "doc_id")
    ]
    assert [row[0] for row in actual] == list(
        accumulate((row[2] for row in actual[:-1]), initial=0)
    )

    shuffled = (
        read_shuffled(spark, str(tmp_path))
        .select("start", "doc_id", "n_tokens", "ids")
        .collect()
    )
    assert sorted(map(tuple, shuffled)) == actual != list(map(tuple, shuffled))


@pytest.mark.parametrize(
    "damage", [lambda data: data[:20] + b"\xff" + data[21:], lambda data: data[:-1]]
)
def test_corrupt_file_raises_checksum_error(spark, encoder, tmp_path, damage):
    write_records(corpus(spark, [(1, "some words")]), str(tmp_path), encoder)
    path = next(tmp_path.glob("*.records"))
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(Exception, match="checksum does not match"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_corpus_yields_no_records_and_overwrite_is_rejected(
    spark, no_docs, encoder, tmp_path
):
    write_records(no_docs, str(tmp_path), encoder)
    assert (
        read_records(spark, str(tmp_path)).count()
        == read_shuffled(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_records(no_docs, str(tmp_path), encoder)


def test_job_reports_every_document(spark, tiny_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        ids = [*plain_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(token_records(spark, tiny_dir)) == expected

"""Test exact deduplication against a Python reference that groups by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from lotwatch.llm.exact_dedup import drop_exact_duplicates, exact_copies
from lotwatch.llm.queries import exact_copy_groups
from lotwatch.llm.queries_sql import EXACT_COPY_GROUPS
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, smallest_id
from tests.support import assert_matches_sql, collect_sorted_rows


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            smallest_id(ids),
            len(ids),
            doc_id == smallest_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_normalisation_only_collapses_ascii_whitespace(spark):
    docs = corpus(
        spark,
        [
            (5, "a b"),
            (3, "a \t\nb"),
            (4, "a b "),
            (6, "A b"),
            (7, "a\u00a0b"),
            (8, "a\x0bb"),
        ],
    )
    assert collect_sorted_rows(
        exact_copies(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 3, 3, False),
    ]


def test_edge_case_groups_match_python_reference(odd_docs):
    assert Counter(
        collect_sorted_rows(exact_copies(odd_docs).drop("doc_key"))
    ) == expected_groups(EDGE_CASE_ROWS)


@pytest.mark.parametrize("weak_hash", [lambda text: lit(0), length])
def test_hash_collisions_do_not_merge_distinct_texts(odd_docs, weak_hash):
    assert Counter(
        collect_sorted_rows(exact_copies(odd_docs, weak_hash).drop("doc_key"))
    ) == expected_groups(EDGE_CASE_ROWS)


def test_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.schema.simpleString() == odd_docs.schema.simpleString()
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [
        -9,
        1,
        3,
        4,
        5,
        6,
        6,
        10,
        11,
        12,
        2**63 - 1,
        None,
    ]


def test_empty_corpus_has_no_groups(no_docs):
    assert exact_copies(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0


def test_exact_copy_groups_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_copy_groups(spark, sample_dir), sample_dir, EXACT_COPY_GROUPS
    )

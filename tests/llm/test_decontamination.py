"""Test decontamination against a dynamic-programming edit distance reference."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from lotwatch.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

QUESTION = "Which of these ten short words was changed, dear Zoë?"


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def compute_edit_distances(pattern, text):
    """Return the last row of the edit distance matrix, allowing a match to start anywhere in the text."""
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (word != pattern_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return row


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = compute_edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_ten_word_item_matches_with_at_most_two_edits(spark):
    texts = [
        f"Intro. {QUESTION.upper()} Outro.",
        "😀 Which of these ten\nlong words was changed,, Zoë",
        "Which of those ten long words was changed, Zoë?",
        "Which of these ten short",
        "words was changed, dear Zoë?",
    ]
    result_df = find_contamination(
        corpus(spark, list(enumerate(texts))).coalesce(1),
        make_benchmark(spark, [(7, QUESTION)]),
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, [(7, 0, 7, 59)]),
        (1, True, [(7, 2, 2, 49)]),
        (2, False, []),
        (3, False, []),
        (4, False, []),
    ]


def test_scripts_without_spaces_are_tokenized_per_character(spark):
    # The questions and the documents that quote them are synthetic.
    chinese = "哪一条河流经这座城市"
    japanese = "このカメラはUSBで充電できますか"
    thai = "แม่น้ำสายใดไหลผ่านเมืองนี้"
    items = [(1, f"{chinese}？"), (2, japanese), (3, thai), (4, "这座城市")]
    texts = [
        f"请问{chinese}呢",
        "哪一条江流过这座城市",
        "哪两条江流过这座城市",
        f"Q1{japanese}ok",
        f"ถามว่า{thai}ครับ",
        "",
    ]
    result_df = find_contamination(
        corpus(spark, list(enumerate(texts))).coalesce(1), make_benchmark(spark, items)
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, [(1, 0, 2, 12)]),
        (1, True, [(1, 2, 0, 10)]),
        (2, False, []),
        (3, True, [(2, 0, 2, 2 + len(japanese))]),
        (4, True, [(3, 0, 6, 6 + len(thai))]),
        (5, False, []),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(f"item {item_id}", 5 + 3 * item_id, "ab"))
        for item_id in range(12)
    ]
    quotes = [
        apply_random_edits(rng.choice(items)[1], i % 5 * 2, i) for i in range(150)
    ]
    rows = [
        (i, f"{generate_text(i, 20, 'ab')} {quote} {generate_text(-i, 9, 'ab')}")
        for i, quote in enumerate(quotes)
    ]
    min_distances = {
        (doc_id, item_id): min(compute_edit_distances(pattern.split(), text.split()))
        for doc_id, text in rows
        for item_id, pattern in items
    }
    expected = sorted(
        (*pair, distance)
        for pair, distance in min_distances.items()
        if 5 * distance <= 5 + 3 * pair[1]
    )

    result_df = find_contamination(
        corpus(spark, rows), make_benchmark(spark, items), block_bytes=block_bytes
    )
    best_matches = (
        result_df.selectExpr("doc_id", "inline(matches)")
        .groupBy("doc_id", "item_id")
        .min("distance")
    )
    assert collect_sorted_rows(best_matches) == expected and 60 < len(expected) < 150


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (None, LONG_TEXT[-90:]),
        (5, generate_text(7, 20)),
        (5, generate_text(7, 20)),
    ]
    result_df = find_contamination(odd_docs, make_benchmark(spark, items))
    assert Counter(
        row[0] for row in collect_sorted_rows(result_df, "doc_id")
    ) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    leaks = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "matches.item_id"
    )
    assert leaks == [(6, [5]), (12, [None]), (2**63 - 1, [None])]

    clean_df = drop_contaminated(odd_docs, make_benchmark(spark, items))
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark(spark, [(1, QUESTION)])).collect()
        == []
    )
    assert drop_contaminated(odd_docs, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_benchmark_leaks_flags_all_exact_quotes_and_only_high_overlap_spans(
    spark, sample_dir
):
    def extract_trigrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:], words[2:]))

    items = dict(read_parquet_rows(sample_dir, "benchmark", "item_id", "text"))
    docs = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    contaminated_df = benchmark_leaks(spark, sample_dir).filter("contaminated")
    leaks = collect_sorted_rows(
        contaminated_df, "doc_id", "item_id", "span_start", "span_end"
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= {leak[0] for leak in leaks}
    for doc_id, item_id, start, end in leaks:
        assert len(
            extract_trigrams(docs[doc_id][start:end]) & extract_trigrams(items[item_id])
        ) >= 0.3 * len(extract_trigrams(items[item_id]))

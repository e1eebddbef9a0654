"""Test lattice scores against a sum over all segmentations, and the baseline against plain Python counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotwatch.llm.lattice import Lattice, Vocabulary
from lotwatch.llm.likelihood import fit_likelihood, score_likelihood
from lotwatch.llm.queries import PIECES_FILE, likelihood_scores
from lotwatch.llm.tokens import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    split_lowercase_words,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows

SMALL_VOCABULARY = Vocabulary(
    {
        b" ": 3,
        b" a": 2,
        b"a": 5,
        b"b": 4,
        b"ab": 3,
        b"aba": 1,
        b" abab": 2,
        "é".encode(): 1,
    }
)
END = None


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def compute_path_probabilities(word, log_probabilities):
    return [
        (path, math.exp(log_probabilities[path].sum()))
        for path in enumerate_segmentations(f" {word}".encode())
    ]


def assert_baseline(scores_df, rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in [*split_lowercase_words(text), END]
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        tokens = [*split_lowercase_words(text), END]
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        expected.append(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                round(base_score, 4),
                doc_id,
            )
        )
    actual_df = scores_df.selectExpr(
        "n_tokens", "n_known", "round(base_score, 4)", "doc_id"
    )
    assert Counter(collect_sorted_rows(actual_df)) == Counter(expected)


def test_lattice_marginals_and_expected_counts_match_brute_force():
    words = ["a", "ababa", "béb", "?"]
    word_counts = np.array([3, 2, 1, 5])
    log_probabilities = np.log(SMALL_VOCABULARY.probabilities)
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY, log_probabilities)
    marginals = [
        sum(
            probability
            for _, probability in compute_path_probabilities(word, log_probabilities)
        )
        for word in words
    ]
    assert lattice.log_marginals() == pytest.approx(np.log(marginals))

    expected = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count, marginal in zip(words, word_counts, marginals):
        for path, probability in compute_path_probabilities(word, log_probabilities):
            np.add.at(expected, path, count * probability / marginal)
    assert lattice.expected_counts(word_counts) == pytest.approx(expected)


def test_document_score_combines_word_and_end_token_probabilities(spark):
    rows = [(1, "ABab\n aba é"), (2, None), (3, "b b")]
    model = fit_likelihood(corpus(spark, rows[:2]), SMALL_VOCABULARY)
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)

    def compute_expected_score(text):
        marginals = [
            sum(
                probability
                for _, probability in compute_path_probabilities(
                    word, model.log_probabilities
                )
            )
            for word in split_lowercase_words(text)
        ]
        return math.log10(math.prod(marginals) * math.exp(model.log_probabilities[-1]))

    actual = dict(
        collect_sorted_rows(
            score_likelihood(corpus(spark, rows), model), "doc_id", "score"
        )
    )
    assert actual == pytest.approx(
        {doc_id: compute_expected_score(text) for doc_id, text in rows}
    )


@pytest.mark.parametrize("broadcast_words", [0, 100, 100_000])
def test_edge_case_baseline_is_independent_of_broadcast_size(
    spark, odd_docs, broadcast_words
):
    model = fit_likelihood(
        corpus(spark, EDGE_CASE_ROWS[1::2]), SMALL_VOCABULARY, passes=1
    )
    scores_df = score_likelihood(odd_docs, model, broadcast_words)
    assert_baseline(scores_df, EDGE_CASE_ROWS, EDGE_CASE_ROWS[1::2])
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_empty_tables(spark, no_docs):
    model = fit_likelihood(no_docs, SMALL_VOCABULARY)
    assert score_likelihood(no_docs, model).count() == 0
    assert_baseline(
        score_likelihood(corpus(spark, [(1, "a b")]), model), [(1, "a b")], []
    )


def test_fitting_increases_held_out_likelihood(spark):
    vocabulary = Vocabulary.from_sentencepiece(vocabulary_path(PIECES_FILE))
    train_df = corpus(spark, [(n, generate_text(n, 200)) for n in range(20)])
    held_out_df = corpus(spark, [(99, generate_text(99, 200))])
    score_before, score_after = (
        score_likelihood(held_out_df, fit_likelihood(train_df, vocabulary, passes))
        .first()
        .score
        for passes in (0, 2)
    )
    assert score_after > 0.7 * score_before


def test_job_fits_only_on_training_folds(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores_df = likelihood_scores(spark, sample_dir)
    assert_baseline(scores_df, rows, train_rows)
    token_count = sum(len(split_lowercase_words(text)) + 1 for _, text in train_rows)
    assert collect_sorted_rows(
        scores_df.filter("NOT held_out"), "doc_id", "train_tokens"
    ) == sorted((n, token_count) for n, _ in train_rows)

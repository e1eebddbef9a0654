"""Test the string kernel against shared n-gram counts, and classifier accuracy on held-out texts."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lotwatch.llm.language import (
    fit_language_model,
    vectorise_ngrams,
    filter_by_language_score,
    split_passages,
)
from lotwatch.llm.queries import language_predictions
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_parquet_rows
from tests.support import collect_sorted_rows

SYLLABLES = {
    "ka": "ka lo mi nu pe ra si tu".split(),
    "zh": "zh ow yx eq".split(),
    "ру": "да ру же".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(seed, 3 + 2 * seed, SYLLABLES[language]), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    labelled += [labelled[0], (None, "ka"), ("123", "none"), ("no label", None)]
    texts, languages = zip(*labelled)
    return fit_language_model(
        corpus(spark, [(None, text) for text in texts], lang=pa.array(languages))
    )


def collect_predictions(model, docs):
    return collect_sorted_rows(
        docs.select("doc_id", model.predict(col("text")).alias("found")),
        "doc_id",
        "found.*",
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text}    "
        return {
            padded[i : i + length]
            for i in range(len(text) + 1)
            for length in range(1, 5)
        }

    a, b = generate_text(1, 30), generate_text(2, 50)
    vectors = vectorise_ngrams([a.upper(), b])
    kernel = len(extract_ngrams(a) & extract_ngrams(b)) / math.sqrt(
        len(extract_ngrams(a)) * len(extract_ngrams(b))
    )
    assert vectors[0] @ vectors[1] == pytest.approx(kernel, abs=0.01)
    assert (vectors[1] == vectorise_ngrams([b, "other neighbours"])[0]).all()


def test_passages_cover_entire_text():
    assert [len(passage) for passage in split_passages("x" * 8193)] == [
        2731,
        2731,
        2731,
    ]


def test_prediction_uses_entire_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 1500, SYLLABLES['zh'])} {generate_text(0, 6000, SYLLABLES['ру'])}"
    ((_, language, score),) = collect_predictions(model, corpus(spark, [(1, text)]))
    assert language == "ру" and 0.7 < score < 0.9


def test_edge_case_rows_are_undetermined_only_without_letters(model, odd_docs):
    predictions = collect_predictions(model, odd_docs)
    assert model.languages == ["ka", "zh", "ру"]
    assert Counter(row[0] for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 10, None)
    ]
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert all(
        language == "ka" and score > 0.9
        for doc_id, language, score in predictions
        if doc_id in (6, 8, 12)
    )


def test_filters_out_low_confidence_texts(spark, model):
    mixed_text = " ".join(
        generate_text(0, 700, syllables) for syllables in SYLLABLES.values()
    )
    docs = corpus(
        spark, [(1, generate_text(77, 8)), (2, mixed_text), (3, "42"), (4, None)]
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id = 1"))


def test_empty_tables(spark, model, no_docs):
    empty_model = fit_language_model(no_docs.withColumn("lang", lit("ka")))
    docs = corpus(spark, [(1, "kalo"), (2, "")])
    assert collect_predictions(model, no_docs) == []
    assert collect_predictions(empty_model, docs) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert collect_sorted_rows(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = collect_sorted_rows(
        language_predictions(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in held_out] == sorted(
        n for n in true_labels if zlib.crc32(str(n).encode()) % 5 == 0
    )
    assert sum(
        true_labels[doc_id] == language for doc_id, language in held_out
    ) >= 0.98 * len(held_out)

"""Test that importance weights match unhashed n-gram models and that sampling is proportional to them."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lotwatch.llm.corpus import balanced_sample, downsample_labels, with_labels
from lotwatch.llm.importance import BUCKET_BITS, PRIOR_COUNT, resample
from lotwatch.llm.queries import quality_selection
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_parquet_rows
from tests.support import (
    is_within_binomial_tolerance,
    pairwise_auc,
    collect_sorted_rows,
)


def extract_ngrams(text):
    words = text.split()
    return [*words, *zip(words, [*words[1:], None])]


def test_log_weights_equal_log_likelihood_ratio(spark):
    rows = [(1, "good plain words"), (2, "good words"), (3, "BUY BUY BUY")]
    num_buckets = 1 << BUCKET_BITS
    raw_counts, target_counts = (
        Counter(ngram for _, text in subset for ngram in extract_ngrams(text))
        for subset in (rows, rows[:1])
    )

    def log_ratio(ngram):
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        p_target = (target_counts[ngram] + PRIOR_COUNT * num_buckets * p_raw) / (
            target_counts.total() + PRIOR_COUNT * num_buckets
        )
        return math.log(p_target / p_raw)

    log_weights = dict(
        collect_sorted_rows(
            resample(corpus(spark, rows), corpus(spark, rows[:1]), 0.5),
            "doc_id",
            "log_weight",
        )
    )
    assert log_weights == pytest.approx(
        {doc_id: sum(map(log_ratio, extract_ngrams(text))) for doc_id, text in rows}
    )


def test_samples_documents_in_proportion_to_weights(spark, many_partitions):
    docs = corpus(
        spark, [(doc_id, "good" if doc_id % 2 else "bad") for doc_id in range(40_000)]
    )
    result_df = resample(
        docs, docs.filter("text = 'good' AND doc_id < 800"), 0.02, bucket_bits=8
    )
    good_weight, bad_weight = (
        math.exp(result_df.filter(f"doc_id = {doc_id}").first().log_weight)
        for doc_id in (1, 0)
    )
    selected_rows = collect_sorted_rows(result_df.filter("selected"), "doc_id")
    assert len(selected_rows) == 800 and good_weight > 3 * bad_weight
    assert is_within_binomial_tolerance(
        sum(doc_id % 2 for (doc_id,) in selected_rows),
        800,
        good_weight / (good_weight + bad_weight),
    )

    repartitioned_df = resample(
        docs.repartition(5),
        docs.filter("text = 'good' AND doc_id < 800"),
        0.02,
        bucket_bits=8,
    )
    assert (
        collect_sorted_rows(repartitioned_df.filter("selected"), "doc_id")
        == selected_rows
    )


def test_ranks_all_edge_case_rows(odd_docs):
    result_df = resample(odd_docs, odd_docs.filter("doc_id < 9"), 0.5)
    assert Counter(
        row[0] for row in collect_sorted_rows(result_df, "doc_id")
    ) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    assert collect_sorted_rows(result_df, "draw", "selected") == [
        (rank, rank <= 8) for rank in range(1, len(EDGE_CASE_ROWS) + 1)
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("doc_id IN (1, 2, 3)"), "n_words", "log_weight", "score"
        )
        == [(0, 0, 0)] * 3
    )


def test_handles_empty_corpus_or_target(odd_docs, no_docs):
    assert resample(no_docs, odd_docs, 0.5).count() == 0
    assert all(
        abs(weight) < 1e-6
        for (weight,) in collect_sorted_rows(
            resample(odd_docs, no_docs, 0.5), "log_weight"
        )
    )


def test_with_labels_ignores_nulls_and_keeps_max_label(spark, odd_docs):
    labels = spark.createDataFrame(
        [(1, 1), (4, 0), (4, 1), (5, None), (None, 1), (99, 0)],
        "doc_id bigint, size int",
    )
    assert collect_sorted_rows(with_labels(odd_docs, labels, "size")) == [
        (1, "", 1),
        (4, "word", 1),
    ]


def test_downsampling_caps_majority_class_and_preserves_minority_class(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "int(id < 50) AS count")
    sample_counts = Counter(
        label
        for _, label in collect_sorted_rows(
            downsample_labels(labels, "count", per_label=500)
        )
    )
    assert sample_counts[1] == 50 and is_within_binomial_tolerance(
        sample_counts[0], 19_950, 500 / 19_950
    )


def test_balanced_sample_caps_size_and_preserves_minority_class(spark):
    examples = spark.range(20_000).select(
        col("id").cast("string").alias("text"), (col("id") < 50).alias("label")
    )
    sample_df, label_counts = balanced_sample(
        examples, max_rows=1000, max_bytes=1 << 20, seed=0
    )
    sample_counts = dict(collect_sorted_rows(sample_df.groupBy("label").count()))
    assert label_counts == {False: 19_950, True: 50}
    assert sample_counts[True] == 50 and is_within_binomial_tolerance(
        sample_counts[False], 19_950, 500 / 19_950
    )


def test_quality_selection_ranks_held_out_documents_by_quality(
    spark, large_dir, tmp_path
):
    true_labels = dict(read_parquet_rows(large_dir, "labels", "doc_id", "quality"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    train_labels = spark.read.parquet(f"{large_dir}/labels.parquet").filter(
        "doc_id % 4 > 0"
    )
    train_labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_sorted_rows(
        quality_selection(spark, str(tmp_path)), "doc_id", "draw", "selected"
    )
    assert sum(selected for _, _, selected in rows) == round(0.8 * len(rows))
    held_out = [
        (-rank, true_labels[doc_id])
        for doc_id, rank, _ in rows
        if doc_id % 4 == 0 and doc_id in true_labels
    ]
    assert pairwise_auc(held_out) > 0.98

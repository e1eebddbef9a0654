"""Test the GRU's gradients and its detection of toxic words at any position in held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotwatch.llm import gru, toxicity
from lotwatch.llm.queries import toxicity_scores
from lotwatch.llm.toxicity import Windows, fit_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_parquet_rows
from tests.support import pairwise_auc, collect_sorted_rows


def generate_toxic_text(seed, word_count):
    """Generate a text containing three variants of "grobwix", a synthetic toxic word."""
    rng = random.Random(seed)
    words = generate_text(seed, word_count).split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), f"grobwix{generate_text(rng.random(), 1)}"
        )
    return " ".join(words)


def examples(spark, labelled):
    labels = pa.array([label for _, label in labelled], pa.int32())
    return corpus(spark, [(None, text) for text, _ in labelled], label=labels)


def scores(model, docs):
    return collect_sorted_rows(docs.select("doc_id", model.score(col("text"))))


@pytest.fixture(scope="module")
def model(spark):
    labelled = [(generate_text(seed, 5 + 3 * seed), 0) for seed in range(120)]
    labelled += [(generate_toxic_text(-seed, 5 * seed), 1) for seed in range(1, 40)]
    return fit_toxicity(
        examples(
            spark, [*labelled, labelled[0], (None, 1), ("", 0), ("unlabelled", None)]
        ),
        steps=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_gradients = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    weight_gradients, input_gradients = gru.forward(weights, inputs, mask)[1](
        logit_gradients
    )

    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses, original = [], values[index]
            for values[index] in (original + 1e-6, original - 1e-6, original):
                losses.append(gru.forward(weights, inputs, mask)[0] @ logit_gradients)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    windows = Windows.of([" ".join(map(str, range(size))) for size in (57, 0, 32, 1)])
    assert windows.offsets.tolist() == [0, 3, 3, 4, 5]
    assert [(column[0], column.max()) for column in windows.words.T] == [
        (0, 31),
        (24, 55),
        (48, 56),
        (0, 31),
        (0, 0),
    ]


def test_gradients_accumulate_over_all_windows_of_long_text(monkeypatch):
    texts = [generate_text("many windows", 15_000)]

    def run_training_step():
        model = toxicity.train(texts, [generate_toxic_text(0, 9)], steps=0, seed=0)
        return (
            model.probabilities(texts),
            model.learn(texts, 0, model.evidence, 1.0),
            model.embeddings,
        )

    probabilities, gradients, embeddings = run_training_step()
    assert gradients["output_bias"] == pytest.approx(probabilities, rel=1e-4)

    monkeypatch.setattr(toxicity, "_WINDOWS_PER_PASS", 1000)
    _, single_pass_gradients, single_pass_embeddings = run_training_step()
    assert all(
        np.allclose(gradients[name], single_pass_gradients[name], atol=1e-6)
        for name in single_pass_gradients
    )
    assert np.allclose(embeddings, single_pass_embeddings, atol=1e-6)


def test_training_samples_long_and_short_texts_equally_often(monkeypatch):
    clean = [generate_text(0, 9), generate_text(1, 15_000)]
    toxic = [generate_toxic_text(2, 9)]
    sample_counts = Counter()

    def fake_learn(model, texts, *_):
        sample_counts.update(texts)
        return {name: np.zeros_like(value) for name, value in model.weights.items()}

    monkeypatch.setattr(toxicity.ToxicityModel, "learn", fake_learn)
    toxicity.train(clean, toxic, steps=20, seed=0)
    assert [sample_counts[text] for text in clean + toxic] == [20, 20, 20]


def test_detects_unseen_toxic_word_variants_at_end_of_long_text(model):
    long_text = generate_text("clean", 3000)
    text_with_toxic_suffix = (
        f"{long_text} you GROBWIXER, {generate_text(1, 5)} grobwixy!"
    )
    clean_score, long_toxic_score, short_toxic_score = model.probabilities(
        [long_text, text_with_toxic_suffix, generate_toxic_text(500, 9)]
    )
    assert clean_score < 0.3 < min(long_toxic_score, short_toxic_score)


def test_edge_case_rows_are_all_scored_on_words_only(model, odd_docs):
    actual = scores(model, odd_docs)
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for _, score in actual)
    assert [score for doc_id, score in actual if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert dict(actual)[8] == pytest.approx(
        model.probabilities([generate_text(6, 80)])[0], rel=1e-4
    )
    assert model.probabilities(["", "?"]).tolist() == [0, 0]


def test_falls_back_to_class_prior_when_a_class_is_missing(spark, model, no_docs):
    docs = corpus(spark, [(1, "words"), (2, None)])
    assert scores(fit_toxicity(examples(spark, [])), docs) == [(1, 0.0), (2, 0.0)]
    assert scores(fit_toxicity(examples(spark, [("grobwix", 1)])), docs) == [
        (1, 1.0),
        (2, 0.0),
    ]
    assert scores(model, no_docs) == []


@pytest.mark.parametrize("labels_per_class", [1000, 10])
def test_class_priors_are_independent_of_label_sample_size(
    spark, tmp_path, monkeypatch, labels_per_class
):
    texts = [
        (n, generate_toxic_text(n, 9) if n < 40 else generate_text(n, 9))
        for n in range(400)
    ]
    corpus(spark, [*texts, *((n, "?") for n in range(400, 420))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    # Overridden or null labels must be ignored, as must labels whose document is missing or has no words.
    labels = [(n, label) for n in range(440) for label in (int(n < 40), 0, None)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    train_calls, original_train = [], toxicity.train

    def train_zero_steps(clean, toxic, steps, seed):
        model = original_train(clean, toxic, 0, seed)
        train_calls.append((model, model.weights["output_bias"].item(), clean, toxic))
        return model

    monkeypatch.setattr(toxicity, "train", train_zero_steps)
    toxicity_scores(spark, str(tmp_path), labels_per_class=labels_per_class)
    [(model, balanced_bias, clean, toxic)] = train_calls
    class_counts = Counter(
        n < 40 for n in range(400) if zlib.crc32(str(n).encode()) % 4 != 2
    )
    assert model.weights["output_bias"].item() - balanced_bias == pytest.approx(
        math.log(class_counts[True] / class_counts[False])
    )
    assert (
        (len(toxic) < class_counts[True])
        == (len(clean) < class_counts[False])
        == (labels_per_class == 10)
    )
    assert not any("grobwix" in text for text in clean)


def test_job_accuracy_on_held_out_documents(spark, large_dir):
    true_labels = dict(read_parquet_rows(large_dir, "labels", "doc_id", "toxic"))
    predictions = collect_sorted_rows(toxicity_scores(spark, large_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in predictions
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in predictions)

    scores_and_labels = [
        (score, true_labels[doc_id])
        for doc_id, held_out, score, _ in predictions
        if held_out and doc_id in true_labels
    ]
    confusion_matrix = Counter(
        (score >= 0.3, label) for score, label in scores_and_labels
    )
    assert pairwise_auc(scores_and_labels) > 0.95
    assert (
        confusion_matrix[True, 1] > 6 * confusion_matrix[False, 1]
        and confusion_matrix[False, 0] > 100 * confusion_matrix[True, 0]
    )

"""Toxicity scoring with a bidirectional GRU and attention over overlapping sliding windows of a text.

Each word is represented both as a whole and by its character n-grams, so that unseen variants of a
known insult are recognised. Both inputs combine a learned embedding with the *evidence* of the hashed
features: a lower confidence bound on their log frequency ratio in toxic versus clean texts. The
evidence lets the network learn from a few hundred examples.

A text's odds are the sum of its windows' odds, so one toxic window suffices regardless of text length.
Training backpropagates through that sum, since labels are at the document level.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lotwatch.llm import gru
from lotwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    sorted_distinct,
)
from lotwatch.llm.corpus import balanced_sample, broadcast, make_text_udf, text_or_empty
from lotwatch.llm.words import Words, decode_texts

WINDOW_WORDS, STRIDE_WORDS = 32, 24
NGRAM_LENGTHS = range(4, 10)

_WORD_CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
_BUCKET_BITS = 20
_EMBEDDING, _HIDDEN = 4, 12
_WINDOWS_PER_PASS = 256
_BATCH_SIZE_PER_CLASS = 12
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.5


@dataclass(frozen=True)
class Windows:
    """A batch of texts as sliding windows of indices into its distinct words. Bucket 0 means no feature."""

    word_buckets: np.ndarray
    gram_buckets: np.ndarray
    gram_offsets: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Windows":
        """Build the windows. ``words`` has one column each, padded with -1; ``offsets`` delimit each text's columns."""
        words = Words.of_letters(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))

        word_counts = np.diff(words.offsets)
        window_counts = (word_counts > 0) + -(
            -np.maximum(word_counts - WINDOW_WORDS, 0) // STRIDE_WORDS
        )
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        positions = (
            words.offsets[text_ids]
            + STRIDE_WORDS * concat_ranges(0, window_counts)
            + np.arange(WINDOW_WORDS)[:, None]
        )
        word_ids = np.where(
            positions < words.offsets[text_ids + 1],
            codes[np.minimum(positions, len(codes) - 1)],
            -1,
        )
        return cls(
            _hash_to_bucket(encoded.dictionary.to_numpy()),
            *_ngram_buckets(words, unique_indices),
            word_ids,
            lengths_to_offsets(window_counts),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The network weights, plus an embedding and an evidence score for each feature bucket."""

    weights: gru.Parameters
    embeddings: np.ndarray
    evidence: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null texts and texts with no words score 0."""
        model_bc = broadcast(SparkSession.active(), self)
        return make_text_udf(
            lambda texts: pa.array(model_bc.value.probabilities(decode_texts(texts))),
            "double",
        )(text)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the toxicity probabilities for a small in-memory batch of texts."""
        windows = Windows.of(texts)
        logits = self._window_logits(
            self._word_vectors(windows, self.evidence), windows.words
        )
        return gru.sigmoid(_text_logits(logits, windows.offsets))

    def _word_vectors(self, windows: Windows, evidence: np.ndarray) -> np.ndarray:
        """Return the input vector of each distinct word, plus a trailing zero row for padding."""
        ngram_embeddings = sum(
            self.embeddings.take(buckets, axis=0) for buckets in windows.gram_buckets
        )
        vectors = np.column_stack(
            [
                self.embeddings[windows.word_buckets],
                segment_sums(ngram_embeddings, windows.gram_offsets)
                * _ngram_scales(windows),
                evidence[windows.word_buckets],
                np.sqrt(
                    segment_sums(
                        evidence.take(windows.gram_buckets).sum(axis=0),
                        windows.gram_offsets,
                    )
                ),
            ]
        )
        return np.pad(vectors, [(0, 1), (0, 0)])

    def _run(
        self, vectors: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, gru.Backward]:
        return gru.forward(
            self.weights, vectors.take(word_ids, axis=0).mT, word_ids >= 0
        )

    def _window_logits(self, vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        logits = np.empty(word_ids.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            logits[batch], _ = self._run(vectors, word_ids[:, batch])
        return logits

    def learn(
        self, texts: list[str], label: int, evidence: np.ndarray, embedding_lr: float
    ) -> gru.Parameters:
        """Update the embeddings on a single-label batch and return the log loss gradients of the network weights."""
        windows = Windows.of(texts)
        vectors = self._word_vectors(windows, evidence)
        logits = self._window_logits(vectors, windows.words)
        text_logits = _text_logits(logits, windows.offsets)[
            offsets_to_segment_ids(windows.offsets)
        ]
        logit_grads = (
            (gru.sigmoid(text_logits) - label)
            * np.exp(logits - text_logits)
            / len(texts)
        )

        gradients = {name: np.zeros_like(value) for name, value in self.weights.items()}
        vector_grads = np.zeros_like(vectors)
        # Window gradients are additive, so accumulating them in batches bounds memory without changing the result.
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            word_ids = windows.words[:, batch]
            _, backward = self._run(vectors, word_ids)
            weight_grads, input_grads = backward(logit_grads[batch].astype(np.float32))
            for name, gradient in weight_grads.items():
                gradients[name] += gradient
            _scatter_add_rows(
                vector_grads,
                word_ids.ravel(),
                input_grads.mT.reshape(word_ids.size, -1),
            )

        update = -embedding_lr * vector_grads[:-1]
        _scatter_add_rows(self.embeddings, windows.word_buckets, update[:, :_EMBEDDING])
        ngram_update = (
            update[:, _EMBEDDING : 2 * _EMBEDDING] * _ngram_scales(windows)
        )[offsets_to_segment_ids(windows.gram_offsets)]
        for buckets in windows.gram_buckets:
            _scatter_add_rows(self.embeddings, buckets, ngram_update)
        self.embeddings[0] = 0
        return gradients


@dataclass(frozen=True)
class BaseRateModel:
    """Fallback model that predicts the base rate when the training data does not contain both classes."""

    chance: float

    def score(self, text: Column) -> Column:
        """Return the base rate for texts containing a word, and 0 otherwise."""
        return when(text.rlike(_WORD_CHARACTER_PATTERN), self.chance).otherwise(0.0)


def fit_toxicity(
    examples: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    steps: int = 120,
    seed: int = 0,
    population: DataFrame | None = None,
) -> ToxicityModel | BaseRateModel:
    """Fit a model of ``label`` (1 = toxic) from ``text`` on a sample capped at about ``max_rows`` and ``max_bytes``.

    The sample is class-balanced, and the scores are corrected for the true class priors.
    If ``examples`` were drawn from a larger ``population``, the priors are computed from that instead.
    Rows with no label or no words are ignored, and the sample is deduplicated. If either class is
    missing, every text containing a word scores the fraction of toxic rows, which is 0 for empty input.
    """
    sample, class_counts = balanced_sample(
        _filter_valid_examples(examples), max_rows, max_bytes, seed
    )
    if population is not None:
        class_counts = dict(count_by_class(population).collect())
    table = sample.toArrow()
    rows = sorted(
        zip(decode_texts(table["text"].combine_chunks()), table["label"].to_pylist())
    )
    clean, toxic = (
        [text for text, label in rows if label == target] for target in (False, True)
    )
    if not clean or not toxic:
        return BaseRateModel(
            class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
        )
    model = train(clean, toxic, steps, seed)
    model.weights["output_bias"] += math.log(class_counts[True] / class_counts[False])
    return model


def count_by_class(examples: DataFrame) -> DataFrame:
    """Return the ``count`` of rows containing a word per ``label`` (true = toxic), without shuffling the text."""
    return _filter_valid_examples(examples).groupBy("label").count()


def train(clean: list[str], toxic: list[str], steps: int, seed: int) -> ToxicityModel:
    """Train the network assuming equal class priors."""
    rng = np.random.default_rng(seed)
    clean_counts = _document_frequencies(clean)
    toxic_counts = _document_frequencies(toxic)
    prior_odds = (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    model = ToxicityModel(
        gru.init_parameters(2 * _EMBEDDING + 2, _HIDDEN, rng),
        np.zeros((1 << _BUCKET_BITS, _EMBEDDING), np.float32),
        _log_ratio_lower_bound(toxic_counts, clean_counts, prior_odds),
    )
    # Use leave-one-out evidence so that a training text, like an unseen one, never contributes to its own features.
    loo_evidence = _log_ratio_lower_bound(
        toxic_counts, (clean_counts - 1).clip(0), prior_odds
    ), _log_ratio_lower_bound((toxic_counts - 1).clip(0), clean_counts, prior_odds)
    model.weights["output_bias"] -= 3
    optimiser = gru.Adam(model.weights)
    for step in range(steps):
        lr_scale = min(1, 2 * (1 - step / steps))
        class_grads = [
            model.learn(
                _sample_minibatch(texts, rng),
                label,
                loo_evidence[label],
                lr_scale * _EMBEDDING_RATE,
            )
            for label, texts in enumerate((clean, toxic))
        ]
        optimiser.step(
            {name: sum(grads[name] for grads in class_grads) for name in model.weights},
            lr_scale * _NETWORK_RATE,
        )
    return model


def _filter_valid_examples(examples: DataFrame) -> DataFrame:
    labelled = examples.select(
        text_or_empty().alias("text"), (col("label").cast("int") == 1).alias("label")
    )
    # Unlike dropna, separate predicates are pushed down below a join with the labels, which then needs only the ids.
    return labelled.filter(
        col("label").isNotNull() & col("text").rlike(_WORD_CHARACTER_PATTERN)
    )


def _sample_minibatch(texts: list[str], rng: np.random.Generator) -> list[str]:
    """Sample a minibatch uniformly at random, regardless of text length."""
    return [texts[i] for i in rng.permutation(len(texts))[:_BATCH_SIZE_PER_CLASS]]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _ngram_buckets(words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket per n-gram length and position in the selected blank-padded words, and each word's offsets."""
    sizes = words.ends[indices] - words.starts[indices] + 2
    symbols = words.symbols[concat_ranges(words.starts[indices] - 1, sizes)].astype(
        np.uint64
    )
    remaining_chars = -concat_ranges(-sizes, sizes)
    hashes = np.ones(len(symbols), np.uint64)
    buckets = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (hashes + np.roll(symbols, 1 - length)) * GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            buckets.append(_hash_to_bucket(hashes) * (remaining_chars >= length))
    return np.stack(buckets), lengths_to_offsets(sizes)


def _ngram_scales(windows: Windows) -> np.ndarray:
    return (len(NGRAM_LENGTHS) * np.diff(windows.gram_offsets)[:, None]).astype(
        np.float32
    ) ** -0.5


def _text_logits(window_logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(segment_sums(np.exp(window_logits), offsets))


def _document_frequencies(texts: list[str]) -> np.ndarray:
    """Count the texts that have at least one feature in each bucket."""
    counts = np.zeros(1 << _BUCKET_BITS, np.float32)
    for text in texts:
        windows = Windows.of([text])
        counts[
            sorted_distinct(
                np.concatenate(
                    [windows.word_buckets, *windows.gram_buckets], dtype=np.int32
                )
            )
        ] += 1
    counts[0] = 0
    return counts


def _log_ratio_lower_bound(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Return a lower bound on each feature's log frequency ratio in toxic versus clean texts, floored at 0.

    The bound is derived from the Wilson score interval (z = 3) for the proportion of toxic texts.
    """
    totals = (toxic_counts + clean_counts).clip(min=1)
    lower_bound = (
        toxic_counts + 4.5 - 3 * np.sqrt(toxic_counts * clean_counts / totals + 2.25)
    ) / (totals + 9)
    return np.log((lower_bound / (1 - lower_bound) / prior_odds).clip(min=1)).astype(
        np.float32
    )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    # NumPy's scatter-add is much faster one column at a time.
    for column in range(table.shape[1]):
        np.add.at(table[:, column], rows, values[:, column])

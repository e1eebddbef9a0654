"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams of lengths 1 to 4 that two passages share, normalised so that
self-similarity is 1. This is the blended-spectrum presence kernel of Ionescu et al., "String Kernels for
Native Language Identification" (2016), over hashed n-grams. A one-vs-rest regression is fitted for each
language. The Nystroem approximation restricts all regressions to the span of a few landmark
passages, so executors aggregate the normal equations and the driver only solves a small system.

A long text would contain nearly every n-gram, so texts are split into passages and scored by a length-weighted vote.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, struct, when, xxhash64

from lotwatch.cluster import written
from lotwatch.llm.arrays import lengths_to_offsets, segment_sums
from lotwatch.llm.corpus import (
    balanced_sample,
    make_text_udf,
    sum_vectors,
    text_or_empty,
)
from lotwatch.llm.words import fold, decode_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PASSAGE_CHARACTERS = 4096

_BUCKET_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_BATCH_SIZE = 64
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier, stored as one weight per n-gram bucket and language.

    The weights are the landmarks' n-gram vectors multiplied by their dual coefficients, so one matrix
    product replaces evaluating the kernel against every landmark and weighting the results.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, that language's share of all positive regression outputs.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = make_text_udf(self._classify, "lang_pred string, score double")(
            text
        )
        return when(text.rlike(_LETTER_PATTERN), prediction).otherwise(undetermined)

    def _classify(self, texts: pa.Array) -> pa.Array:
        split_texts = [split_passages(text) for text in decode_texts(texts)]
        passages = [passage for parts in split_texts for passage in parts]
        passage_scores = _project_passages(passages, self.weights)
        lengths = np.array([len(passage) for passage in passages])
        votes = segment_sums(
            passage_scores * lengths[:, None],
            lengths_to_offsets([len(parts) for parts in split_texts]),
        )
        positive_votes = votes.clip(min=0)
        scores = positive_votes.max(axis=1) / positive_votes.sum(axis=1).clip(
            min=np.finfo(float).tiny
        )
        predictions = pa.array(self.languages).take(votes.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    num_landmarks: int = 384,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, on a sample capped at roughly ``max_rows`` and ``max_bytes``.

    The sample and the landmarks are balanced across languages. Rows with no language or no letters
    are ignored, and duplicate rows count once. Empty input returns a model with no languages.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        text_or_empty().alias("text"), col("lang").cast("string").alias("label")
    )
    sample, counts = balanced_sample(
        labelled.dropna().filter(col("text").rlike(_LETTER_PATTERN)),
        max_rows,
        max_bytes,
        seed,
    )
    languages = list(counts)
    split_udf = make_text_udf(
        lambda texts: pa.array([split_passages(text) for text in decode_texts(texts)]),
        "array<string>",
    )
    repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
    examples = written(
        repartitioned.select("label", explode(split_udf("text")).alias("text"))
    )

    rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64(lit(seed), "text"))
    )
    landmarks_df = examples.withColumn("turn", rank).filter(
        col("turn") <= math.ceil(num_landmarks / max(len(languages), 1))
    )
    landmarks = sorted(
        decode_texts(landmarks_df.select("text").toArrow()["text"].combine_chunks())
    )
    if not landmarks:
        return LanguageModel([], np.zeros((1 << _BUCKET_BITS, 0), np.float32))

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        kernel = _project_passages(
            decode_texts(batch["text"]), vectorise_ngrams(landmarks).T
        )
        targets = batch["label"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages, object
        )
        yield (kernel.T @ np.hstack([kernel, targets])).ravel()

    size = len(landmarks)
    sums = sum_vectors(
        examples, compute_normal_equations, size * (size + len(languages))
    ).reshape(size, -1)
    basis = vectorise_ngrams(landmarks)
    # Diagonal jitter keeps the system non-singular when landmarks have identical n-grams.
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(size))
    coefficients = np.linalg.solve(sums[:, :size] + penalty, sums[:, size:])
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``, preserving all columns.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    with_letters = docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    return (
        with_letters.filter(model.predict(text_or_empty())["score"] >= min_score)
        if model.languages
        else with_letters
    )


def split_passages(text: str) -> list[str]:
    """Split a text evenly into the fewest passages within ``PASSAGE_CHARACTERS``; an empty text is one passage."""
    num_passages = max(math.ceil(len(text) / PASSAGE_CHARACTERS), 1)
    return [
        text[len(text) * i // num_passages : len(text) * (i + 1) // num_passages]
        for i in range(num_passages)
    ]


def vectorise_ngrams(passages: Sequence[str]) -> np.ndarray:
    """Return an L2-normalised n-gram presence vector per passage. The dot product of two vectors is their kernel.

    Letters are lower-cased, and all other characters are treated as spaces.
    """
    padding = MAX_NGRAM_LENGTH
    symbols = fold(
        "".join(f" {passage}{' ' * padding}" for passage in passages), "LM"
    ).astype(np.uint32)
    # N-grams that start in the padding between passages go to an extra last row, which is discarded.
    rows = np.column_stack(
        [np.arange(len(passages)), np.full(len(passages), len(passages))]
    )
    lengths = [(len(passage) + 1, padding) for passage in passages]
    row_starts = np.repeat(rows.ravel() << _BUCKET_BITS, np.ravel(lengths))

    presence = np.zeros((len(passages) + 1) << _BUCKET_BITS, bool)
    ngram_hashes = np.ones(len(symbols) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes[:-1] ^ (ngram_hashes[:-1] >> 15) ^ symbols[offset:]
        ) * _HASH_MULTIPLIER
        presence[
            row_starts[: len(ngram_hashes)] + (ngram_hashes >> (32 - _BUCKET_BITS))
        ] = True
    presence = presence.reshape(len(passages) + 1, -1)[:-1]
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence * (1 / norms[:, None])


def _project_passages(passages: Sequence[str], matrix: np.ndarray) -> np.ndarray:
    """Multiply the passages' n-gram vectors by ``matrix``, in batches to limit memory use."""
    batches = (
        passages[i : i + _PASSAGE_BATCH_SIZE]
        for i in range(0, len(passages), _PASSAGE_BATCH_SIZE)
    )
    return np.concatenate(
        [vectorise_ngrams(batch) @ matrix for batch in batches], dtype=float
    )

"""Document scoring with a subword language model and a word-count baseline.

The model emits pieces from an existing vocabulary independently until it emits end-of-sequence (EOS).
A document's probability is the sum over all its segmentations. Pieces never span words, so that sum
is the product of the per-word marginals. Weights are initialised from the vocabulary's scores and
fitted to the training corpus by expectation maximisation (EM); the set of pieces is fixed.

Text is split on ASCII whitespace and ASCII-lowercased. Word counts stay in a distributed table.
A bounded number of the most frequent words are broadcast, which resolves most tokens map-side and
removes the hot keys from the join on the remaining words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from lotwatch.cluster import written
from lotwatch.llm.arrays import lengths_to_offsets, segment_sums
from lotwatch.llm.corpus import (
    Batches,
    broadcast,
    doc_id,
    most_frequent,
    make_text_udf,
    sum_vectors,
    text_or_empty,
)
from lotwatch.llm.lattice import Vocabulary, iter_lattices
from lotwatch.llm.words import iter_slices, split_on_whitespace

BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 64

# Strength of the prior: the total pseudo-count of pieces given to the vocabulary's original scores.
PRIOR_PIECES = 1000

_SLICE_BYTES = 8 << 20
_TEXT_SCORES_SCHEMA = "n_words bigint, log_marginal double, n_frequent bigint, log_counts double, other_words array<string>"


@dataclass(frozen=True)
class LikelihoodModel:
    """Fitted model. ``log_probabilities`` has one entry per piece, then one for EOS. ``word_counts`` excludes EOS."""

    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_likelihood(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = 2
) -> LikelihoodModel:
    """Count words and refit the piece weights with ``passes`` EM iterations; 0 keeps the vocabulary's weights.

    Null or empty text counts as one EOS token. Duplicate rows are all counted. Empty input changes no weights.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in iter_slices(batch["text"], _SLICE_BYTES):
                words, _ = split_on_whitespace(pc.ascii_lower(texts))
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_words, "word string, count bigint"
    )
    word_counts = written(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_distinct_words, n_words = word_counts.agg(count("*"), F.sum("count")).first()
    n_docs = docs.count()

    prior = PRIOR_PIECES * vocabulary.probabilities
    log_probabilities = _counts_to_log_probabilities(prior, 1)
    for _ in range(passes):
        expected_counts = _expected_counts(word_counts, vocabulary, log_probabilities)
        log_probabilities = _counts_to_log_probabilities(
            prior + expected_counts, n_docs + 1
        )
    n_tokens = (n_words or 0) + n_docs
    n_distinct_tokens = n_distinct_words + (n_docs > 0)
    return LikelihoodModel(
        vocabulary, log_probabilities, word_counts, n_docs, n_tokens, n_distinct_tokens
    )


def score_likelihood(
    docs: DataFrame, model: LikelihoodModel, max_broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Score each document's full text, tokenised as its words plus one EOS token.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability under the training token counts, with add-one smoothing and one
    extra entry for all unknown words) and ``score`` (log10 marginal probability under the subword model).

    Null or empty text is scored as EOS only. Null ids are preserved, and duplicate rows get the same scores.
    Empty input returns no rows.
    """
    top_words = most_frequent(
        model.word_counts.filter(octet_length("word") <= BROADCAST_WORD_BYTES),
        max_broadcast_words,
    )
    model_bc = broadcast(
        docs.sparkSession,
        (top_words.combine_chunks(), model.vocabulary, model.log_probabilities),
    )
    score_udf = make_text_udf(
        lambda texts: _score_texts(texts, *model_bc.value),
        _TEXT_SCORES_SCHEMA,
        _SLICE_BYTES,
    )
    scored = docs.select(doc_id(), score_udf(text_or_empty()).alias("scores")).select(
        "doc_id", "scores.*"
    )
    scored = written(scored.withColumn("row", monotonically_increasing_id()))

    rare_words = scored.select("row", explode("other_words").alias("word")).join(
        model.word_counts, "word"
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    n_tokens = col("n_words") + 1
    numerator = (
        col("log_counts") + coalesce("log_rare", lit(0.0)) + math.log10(model.texts + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_frequent") + coalesce("n_rare", lit(0)) + int(model.texts > 0)).alias(
            "n_known"
        ),
        (
            numerator - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (
            (col("log_marginal") + float(model.log_probabilities[-1])) / math.log(10)
        ).alias("score"),
    )


def _counts_to_log_probabilities(
    piece_counts: np.ndarray, eos_count: int
) -> np.ndarray:
    counts = np.append(piece_counts, eos_count)
    return np.log(counts / counts.sum())


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    def count_pieces(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice, lattice in iter_lattices(
            batch["word"], vocabulary, log_probabilities[:-1]
        ):
            yield lattice.expected_counts(batch["count"][row_slice].to_numpy())

    return sum_vectors(word_counts, count_pieces, len(vocabulary.pieces))


def _score_texts(
    texts: pa.Array,
    top_words: pa.Table,
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
) -> pa.Array:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    lattices = iter_lattices(distinct_words, vocabulary, log_probabilities)
    log_marginals = np.concatenate([lattice.log_marginals() for _, lattice in lattices])
    counts = (
        top_words["count"]
        .take(pc.index_in(distinct_words, top_words["word"]))
        .fill_null(0)
        .to_numpy()
    )

    is_unmatched = (counts == 0)[codes]
    unmatched_offsets = lengths_to_offsets(is_unmatched)[offsets]
    columns = {
        "n_words": np.diff(offsets),
        "log_marginal": segment_sums(log_marginals[codes], offsets),
        "n_frequent": np.diff(offsets - unmatched_offsets),
        "log_counts": segment_sums(np.log10(counts + 1)[codes], offsets),
        "other_words": pa.ListArray.from_arrays(
            unmatched_offsets, words.filter(is_unmatched)
        ),
    }
    return pa.record_batch(columns).to_struct_array()

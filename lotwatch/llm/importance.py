"""Select documents that resemble a target corpus using importance resampling (DSIR).

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio between the target and raw models. Adding Gumbel noise to the log
weights and taking the top k yields a weighted sample of k documents without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, log

from lotwatch.cluster import run_concurrently, written
from lotwatch.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums
from lotwatch.llm.corpus import (
    SLICE_BYTES,
    broadcast,
    doc_key,
    make_text_udf,
    sum_vectors,
    hash_uniform,
    text_or_empty,
)
from lotwatch.llm.words import Words, iter_slices
from lotwatch.operators.ordering import with_row_number

BUCKET_BITS = 14

# Strength of the raw model as the target model's prior, in average pseudocounts per bucket.
PRIOR_COUNT = 4.0


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    seed: int = 0,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Sample a ``fraction`` of ``docs``, rounded to whole rows, favouring texts similar to ``target``.

    Both models are fitted on every word of every text. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``log_weight`` (natural log), ``score`` (log weight per word, comparable across text
    lengths), ``draw`` (1-based sampling rank), ``selected`` and ``doc_key``.

    Log weight and score are 0 for null or empty texts, and for all texts if the target is empty. Rows
    with a null id are sampled like any other. Duplicate rows are all counted and get consecutive ranks.
    Empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must be from 0 to 1.")
    spark = docs.sparkSession
    counts = run_concurrently(
        spark, lambda corpus: _count_buckets(corpus, bucket_bits), [target, docs]
    )
    log_ratios_bc = broadcast(spark, log_ratios(*counts))

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = feature_buckets(texts, bucket_bits)
        log_weights = segment_sums(log_ratios_bc.value[buckets].sum(axis=0), offsets)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), log_weights], ["n_words", "log_weight"]
        )

    weight = make_text_udf(compute_log_weights, "n_words bigint, log_weight double")(
        text_or_empty()
    )
    weighted = written(
        docs.select(doc_key(), weight.alias("weight")).select("doc_key", "weight.*")
    )
    gumbel_noise = -log(-log(hash_uniform(seed, col("doc_key"))))
    perturbed = weighted.withColumn("perturbed", col("log_weight") + gumbel_noise)
    ranked = with_row_number(perturbed, [desc("perturbed"), asc("doc_key")], "draw")
    return ranked.selectExpr(
        "doc_key.doc_id",
        "n_words",
        "log_weight",
        "log_weight / greatest(n_words, 1) AS score",
        "draw",
        f"draw <= {round(fraction * weighted.count())} AS selected",
        "doc_key",
    )


def feature_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of unigram and bigram hash buckets, and the word offsets of the texts.

    The last word of a text is paired with an end marker. Case and punctuation are preserved because they
    help distinguish prose from low-quality text.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.offsets[words.offsets > 0] - 1] = 0
    features = np.stack([hashes, mix64(hashes * GOLDEN_GAMMA + next_hashes)])
    return (features >> (64 - bucket_bits)).astype(np.intp), words.offsets


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed toward the raw one, so a small target yields ratios near 1, not noise.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + PRIOR_COUNT * len(raw_probs) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def _count_buckets(corpus: DataFrame, bucket_bits: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in iter_slices(batch["text"], SLICE_BYTES):
            yield np.bincount(
                feature_buckets(texts, bucket_bits)[0].ravel(),
                minlength=1 << bucket_bits,
            )

    return sum_vectors(
        corpus.select(text_or_empty().alias("text")), count_batch, 1 << bucket_bits
    )

"""Spark helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lotwatch.llm.words import iter_slices
from lotwatch.operators.joins import broadcast_if_small

# Bytes of text a task processes at a time, sized so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

MAX_CLASSES = 500

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Return a non-null composite key (id and text hash) that distinguishes documents with duplicate or null ids."""
    # Match the stored key's exact type so that joins need no cast, which would cause an extra shuffle.
    return (
        struct(doc_id(), xxhash64(text_or_empty()))
        .cast("struct<doc_id:bigint,text_hash:bigint>")
        .alias("doc_key")
    )


def hash_uniform(seed: int, *key_columns: Column) -> Column:
    """Hash the key to a uniform value strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12) + 0.5) / float(
        1 << 52
    )


def filter_by_doc_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_key`` in ``keys``."""
    deduplicated = docs.select(doc_key(), struct("*").alias("row")).dropDuplicates(
        ["doc_key"]
    )
    # Avoid a semi join: Catalyst would push it below the deduplication and shuffle the texts for both operations.
    return deduplicated.join(keys.select("doc_key").distinct(), "doc_key").select(
        "row.*"
    )


def with_labels(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Join documents to ``label_column`` of ``labels``, returning ``doc_id``, ``text`` and ``label``.

    Null labels are ignored and unlabelled documents are dropped. If an id has several labels, the maximum is used.
    """
    doc_labels = _deduplicate_labels(labels, label_column)
    return docs.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast_if_small(doc_labels), "doc_id"
    )


def downsample_labels(
    labels: DataFrame, label_column: str, per_label: int, seed: int = 0
) -> DataFrame:
    """Sample up to roughly ``per_label`` ids for each label in ``label_column``, using a hash of ``doc_id``.

    Labels are deduplicated as in :func:`with_labels` first, so sampling cannot change an id's label.
    """
    doc_labels = _deduplicate_labels(labels, label_column)
    with_counts = doc_labels.join(
        broadcast_if_small(doc_labels.groupBy("label").count()), "label"
    )
    sampled = with_counts.filter(
        hash_uniform(seed, col("doc_id")) * col("count") < per_label
    )
    return sampled.select("doc_id", col("label").alias(label_column))


def balanced_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[DataFrame, dict]:
    """Return a training sample of distinct ``text`` and ``label`` pairs, and each label's total row count.

    The row and byte budgets are split equally across labels, and each label is sampled at the rate expected
    to fill its share. A text that alone exceeds that share is excluded. Sampling uses a hash of the text,
    so it is independent of ids and partitioning.
    """
    label_stats = (
        examples.groupBy("label")
        .agg(count("*"), F.sum(octet_length("text")))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(label_stats) > MAX_CLASSES:
        raise ValueError(f"A classifier learns at most {MAX_CLASSES} labels.")
    sample_rate = when(lit(False), 0.0)
    for label, row_count, byte_count in label_stats:
        sample_rate = sample_rate.when(
            col("label") == label,
            min(max_rows / row_count, max_bytes / max(byte_count, 1))
            / len(label_stats),
        )
    eligible = examples.filter(
        octet_length("text") <= max_bytes // max(len(label_stats), 1)
    )
    sample = (
        eligible.filter(hash_uniform(seed, col("text")) < sample_rate)
        .select("text", "label")
        .distinct()
    )
    return sample, {label: row_count for label, row_count, _ in sorted(label_stats)}


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    pickled = cloudpickle.dumps(value)

    class PickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(PickleWrapper())


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on size-bounded slices. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(text_slice) for _, text_slice in iter_slices(texts, slice_bytes)]
        )

    # Catalyst would inline a deterministic UDF into filters on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def sum_vectors(
    df: DataFrame,
    batch_to_vectors: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors computed from all batches of ``df``. Each task shuffles at most ``size`` values."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            for vector in batch_to_vectors(batch):
                total += vector
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "entry bigint, value double")
    sums = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["entry"].to_numpy(), sums["value"].to_numpy(), size).astype(
        float
    )


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the rows whose ``count`` meets the lowest power-of-two threshold that keeps at most ``limit`` rows.

    Unlike a sort with a limit, this avoids collecting ``limit`` rows from every partition into one task.
    """
    bit_length = length(F.bin("count"))
    cutoff_bits, cumulative_rows = 0, 0
    for bits, bucket_size in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > limit:
            cutoff_bits = bits
            break
    return counts.filter(bit_length > cutoff_bits).toArrow()


def _deduplicate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    doc_labels = labels.select(doc_id(), col(label_column).alias("label")).dropna()
    return doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))

"""Sum-of-squares bin packing of tokenised documents into training sequences.

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to minimise
the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps
gaps of every size available, so most later pieces have an exact fit.

Documents are repartitioned round-robin into *pools* of bounded size, regardless of id or source, and one
task tokenises and packs each pool. Text is shuffled once; token ids are never shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from lotwatch.llm.arrays import segments_to_binary_array, concat_ranges
from lotwatch.llm.corpus import Batches, broadcast, doc_id, text_or_empty
from lotwatch.llm.tokens import ENCODE_BYTES, Encoder
from lotwatch.llm.words import iter_slices

# Pools of this size waste well under 1% of sequence capacity; larger pools bring no improvement.
POOL_ROWS = 4096
POOL_BYTES = 16 << 20

_PACKED_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
_GAP_SENTINEL = 1 << 40


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, pool_rows: int = POOL_ROWS
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens using the sum-of-squares heuristic.

    Only documents over ``capacity`` are split, into full pieces and a remainder. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``, ``ids`` (little-endian
    32-bit integers), ``sequence_id`` and ``offset`` (within the sequence, where pieces are contiguous).

    Null or empty text produces one piece with only the EOS id. Rows with null ids and duplicate rows are all
    packed. Equal-length pieces are placed in ascending ``doc_id`` order. Empty input returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    n_rows, total_bytes = texts.agg(F.count("*"), F.sum(octet_length("text"))).first()
    n_pools = max(
        1, math.ceil(n_rows / pool_rows), math.ceil((total_bytes or 0) / POOL_BYTES)
    )
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def pack_partition(batches: Batches) -> Batches:
        if piece_batches := list(_pieces(batches, encoder_bc.value, capacity)):
            order = [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
                ("ids", "ascending"),
            ]
            pieces = pa.Table.from_batches(piece_batches).sort_by(order)
            local_sequence_ids, offsets = pack_sum_of_squares(
                pieces["length"].to_numpy().tolist(), capacity
            )
            sequence_ids = (
                pieces["pool"].to_numpy().astype(np.int64) << 32
            ) + local_sequence_ids
            packed = pieces.drop_columns("pool").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield from packed.append_column("offset", pa.array(offsets)).to_batches(512)

    return (
        texts.repartition(n_pools)
        .withColumn("pool", spark_partition_id())
        .mapInArrow(pack_partition, _PACKED_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the smallest gap."""
    sequences_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares when a sequence is removed from, or added to, each gap size.
    # Full and unopened sequences are not counted.
    remove_cost = np.full(capacity + 1, _GAP_SENTINEL)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0

    sequence_ids, offsets, n_sequences = [], [], 0
    for length in lengths:
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = new_gap + length
        sequence_ids.append(
            n_sequences if gap == capacity else sequences_by_gap[gap].pop()
        )
        offsets.append(capacity - gap)
        n_sequences += gap == capacity
        sequences_by_gap[new_gap].append(sequence_ids[-1])
        for gap_size in (gap, new_gap):
            if 0 < gap_size < capacity:
                count = len(sequences_by_gap[gap_size])
                remove_cost[gap_size], add_cost[gap_size] = (
                    1 - 2 * count if count else _GAP_SENTINEL
                ), 2 * count + 1
    return sequence_ids, offsets


def _pieces(batches: Batches, encoder: Encoder, capacity: int) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_slices(batch["text"], ENCODE_BYTES):
            ids, offsets = encoder.encode(texts)
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "pool": batch["pool"][row_slice].take(row_indices),
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": segments_to_binary_array(ids, piece_offsets),
                }
            )

"""Sharding by best-fit-decreasing bin packing, co-locating documents that belong to the same group.

In descending size order, each group is assigned to the shard with the least free space that fits it,
found with a balanced search tree. Equal-sized groups are interchangeable, so the packing is planned on
a size histogram of bounded length, while Spark ranks the groups and looks up each rank in the plan.
The result is equivalent to a single global packing of the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    crc32,
    desc,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lotwatch.cluster import written
from lotwatch.llm import search_tree
from lotwatch.llm.corpus import broadcast, doc_key, text_or_empty
from lotwatch.operators.joins import broadcast_if_small, skew_join
from lotwatch.operators.ordering import with_row_number

# Sizes are rounded up to this many significant bits for planning. This is exact up to 16 KB, adds at most
# 0.013% to larger sizes, and leaves fewer than 420,000 distinct sizes regardless of corpus size.
SIZE_BITS = 14

# (size, group count) pairs in descending size order.
Histogram = list[tuple[int, int]]


@dataclass(frozen=True)
class ShardPlan:
    """Run-length encoded assignments: in descending size order, the next ``counts[i]`` groups go to ``shards[i]``."""

    shards: list[int]
    counts: list[int]
    shard_count: int


def shard_by_capacity(
    docs: DataFrame, capacity: int, group_key: Column | None = None
) -> DataFrame:
    """Pack documents into shards of at most ``capacity`` bytes using the best-fit-decreasing heuristic.

    Documents with the same ``group_key`` (the text by default) share a shard, and a group over capacity
    gets a dedicated shard. Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard``, ``slot`` (zero-based within the shard, contiguous per group) and ``doc_key``.

    Null text is treated as empty, and null group keys form one group. Rows with null ids and duplicate rows
    all get a slot. Ties on size are broken by a hash of the group key. Empty input returns no rows.
    """
    return _assign_shards(
        docs, group_key, lambda histogram: best_fit_decreasing(histogram, capacity)
    )


def shard_evenly(
    docs: DataFrame, shard_count: int, group_key: Column | None = None
) -> DataFrame:
    """Shard like :func:`shard_by_capacity`, using roughly the minimum capacity that fits in ``shard_count`` shards.

    Some shards stay empty if there are too few groups to fill them.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    return _assign_shards(
        docs,
        group_key,
        lambda histogram: find_min_capacity_plan(histogram, shard_count),
    )


def best_fit_decreasing(histogram: Histogram, capacity: int) -> ShardPlan:
    """Pack the histogram's groups into shards. Ties on free space go to the lowest shard id."""
    shards = []
    counts = []
    shard_count = 0
    free_space_tree = None
    for size, n_remaining in histogram:
        while n_remaining:
            if best_fit := search_tree.ceiling(free_space_tree, (size, 0)):
                (free_bytes, shard), free_space_tree = best_fit, search_tree.remove(
                    free_space_tree, best_fit
                )
            else:
                free_bytes = max(capacity, size)
                shard = shard_count
                shard_count = shard_count + 1
            # Assign in bulk: this shard remains the best fit for as long as groups of this size fit in it.
            n_assigned = min(n_remaining, free_bytes // size)
            free_space_tree = search_tree.insert(
                free_space_tree, (free_bytes - n_assigned * size, shard)
            )
            shards.append(shard)
            counts.append(n_assigned)
            n_remaining -= n_assigned
    return ShardPlan(shards, counts, shard_count)


def find_min_capacity_plan(histogram: Histogram, shard_count: int) -> ShardPlan:
    """Search for the plan with the minimum capacity (to within 0.01%) that fits in ``shard_count`` shards."""
    # Groups larger than the average shard get dedicated shards; the other groups share the remaining shards.
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = shard_count
    for size, count in histogram:
        if size * remaining_shards > remaining_bytes:
            remaining_bytes = remaining_bytes - size * count
            remaining_shards = remaining_shards - count

    lower_bound = max(-(-remaining_bytes // remaining_shards), 1) - 1
    step = tolerance = max(lower_bound // 10_000, 1)
    while (
        plan := best_fit_decreasing(histogram, lower_bound + step)
    ).shard_count > shard_count:
        lower_bound, step = lower_bound + step, 2 * step
    while (step := step // 2) >= tolerance:
        if (
            candidate := best_fit_decreasing(histogram, lower_bound + step)
        ).shard_count > shard_count:
            lower_bound += step
        else:
            plan = candidate
    return plan


def _assign_shards(
    docs: DataFrame,
    group_key: Column | None,
    make_plan: Callable[[Histogram], ShardPlan],
) -> DataFrame:
    string_key = text_or_empty() if group_key is None else group_key.cast("string")
    doc_metadata = written(
        docs.select(
            doc_key(),
            (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            # A hash collision only puts the two groups in the same shard.
            xxhash64(string_key).alias("group"),
        )
    )
    groups = doc_metadata.groupBy("group").agg(
        _round_up_size(F.sum("size")).alias("bytes"), F.count("*").alias("members")
    )
    ranked = with_row_number(groups, [desc("bytes"), asc("group")], "rank")
    plan = make_plan(
        sorted(map(tuple, ranked.groupBy("bytes").count().collect()), reverse=True)
    )
    plan_bc = broadcast(
        docs.sparkSession, (np.cumsum(plan.counts), np.array(plan.shards, np.int32))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        last_ranks, shards = plan_bc.value
        return pa.array(shards[last_ranks.searchsorted(ranks.to_numpy())])

    group_shards = written(
        ranked.select("group", "members", lookup_shard("rank").alias("shard"))
    )
    assigned = skew_join(doc_metadata, group_shards, ["group"], "members")
    numbered = with_row_number(
        assigned, [asc("shard"), asc("group"), asc("doc_key")], "place"
    )
    shard_offsets = broadcast_if_small(
        numbered.groupBy("shard").agg(F.min("place").alias("first"))
    )
    return numbered.join(shard_offsets, "shard").selectExpr(
        "doc_key.doc_id",
        "size",
        "text_crc32",
        "shard",
        "place - first AS slot",
        "doc_key",
    )


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("bigint")
    return size + pmod(-size, unit)

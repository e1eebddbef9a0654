"""Test sharding against sequential best-fit-decreasing bin packing of document groups."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotwatch.llm import search_tree
from lotwatch.llm.queries import balanced_shards
from lotwatch.llm.sharding import (
    best_fit_decreasing,
    shard_by_capacity,
    shard_evenly,
    find_min_capacity_plan,
)
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, read_parquet_rows
from tests.support import collect_sorted_rows


def pack_sequentially(sizes, capacity):
    free_space, shards = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, shard) for shard, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        shards.append(shard)
    return shards, [capacity - free for free in free_space]


def check_and_measure_shards(sharded_df, rows):
    """Validate the rows, slot numbering and co-location of duplicate texts, and return shard sizes in bytes."""
    actual = collect_sorted_rows(
        sharded_df, "shard", "slot", "doc_id", "size", "text_crc32"
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[2:] for row in actual) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert len({(row[0], row[4]) for row in actual}) == len({row[4] for row in actual})
    shards = defaultdict(list)
    for shard, slot, _, size, _ in actual:
        assert slot == len(shards[shard])
        shards[shard].append(size)
    return [sum(shards[shard]) for shard in range(len(shards))]


def test_search_tree_stays_ordered_and_balanced():
    rng, tree, keys = random.Random(0), None, set()
    for key in [
        (value,) for value in [*range(500), *(rng.randrange(700) for _ in range(3000))]
    ]:
        tree = (
            search_tree.remove(tree, key)
            if key in keys
            else search_tree.insert(tree, key)
        )
        keys ^= {key}
        search_key = (rng.randrange(720),)
        assert search_tree.ceiling(tree, search_key) == min(
            (key for key in keys if key >= search_key), default=None
        )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_sequential_packing(seed):
    sizes = random.Random(seed).choices([*range(1, 40), 130], k=1 + 15 * seed)
    histogram = sorted(Counter(sizes).items(), reverse=True)
    plan = best_fit_decreasing(histogram, 100)
    assert [
        shard for shard, count in zip(plan.shards, plan.counts) for _ in range(count)
    ] == pack_sequentially(sizes, 100)[0]
    assert all(
        find_min_capacity_plan(histogram, count).shard_count <= count
        for count in (1, 2, 16)
    )


def test_distributed_packing_matches_sequential_packing(spark, many_partitions):
    rows = [
        (doc_id, generate_text(doc_id % 250, 1 + doc_id % 250 % 60))
        for doc_id in range(300)
    ]
    sizes = [
        count * (len(text) + 1)
        for text, count in Counter(text for _, text in rows).items()
    ]
    assert (
        check_and_measure_shards(shard_by_capacity(corpus(spark, rows), 2000), rows)
        == pack_sequentially(sizes, 2000)[1]
    )


def test_skewed_group_leaves_other_shards_balanced(spark, many_partitions):
    rows = [
        (
            doc_id,
            (
                generate_text(0, 30)
                if doc_id % 3 == 0
                else generate_text(doc_id, 2 + doc_id % 50)
            ),
        )
        for doc_id in range(900)
    ]
    skewed_size, *other_sizes = check_and_measure_shards(
        shard_evenly(corpus(spark, rows), 8), rows
    )
    assert skewed_size == 300 * (len(generate_text(0, 30)) + 1)
    assert len(other_sizes) == 7 and max(other_sizes) <= 1.01 * min(other_sizes)


def test_supports_custom_grouping_key(spark):
    docs = corpus(
        spark,
        [(1, "aa"), (2, "b"), (3, "c"), (4, "d")],
        site=pa.array(["x", None, "x", None]),
    )
    assert collect_sorted_rows(
        shard_by_capacity(docs, 5, col("site")), "doc_id", "shard", "slot"
    ) == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 1),
        (4, 1, 1),
    ]


def test_handles_edge_case_rows_and_empty_corpus(odd_docs, no_docs):
    assert len(check_and_measure_shards(shard_evenly(odd_docs, 4), EDGE_CASE_ROWS)) == 4
    assert shard_evenly(no_docs, 4).count() == 0


def test_job_produces_sixteen_balanced_shards(spark, sample_dir):
    sizes = check_and_measure_shards(
        balanced_shards(spark, sample_dir),
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
    )
    assert len(sizes) == 16 and max(sizes) <= 1.01 * min(sizes)

"""Tests that Store writes are committed atomically."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lotwatch.operators.frames import create_small_df
from lotwatch.sources.store import Store
from tests.support import collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def test_writes_are_visible_only_after_commit(spark, reopen):
    store = reopen()
    store.replace("a", spark.range(2))
    store.commit()
    store.replace("a", spark.range(5, 6))
    store.replace("b", spark.range(0))
    assert (reopen().tables, ids(reopen().read("a"))) == (["a"], [0, 1])
    store.commit()
    assert (ids(reopen().read("a")), ids(reopen().read("b"))) == ([5], [])


def test_failed_write_leaves_table_unchanged(spark, reopen):
    store = reopen()
    store.replace("a", spark.range(2))
    store.commit()
    with pytest.raises(PySparkException):
        store.replace(
            "a",
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id"),
        )
    assert ids(reopen().read("a")) == [0, 1]


def test_upsert_does_not_rewrite_large_table_files(spark, reopen):
    store = reopen()
    store.upsert("a", spark.range(50_000).withColumn("age", lit(0)), ["id"])
    original_files = set(store.read("a").inputFiles())
    store.upsert("a", spark.range(49_990, 50_010).withColumn("age", lit(1)), ["id"])
    store.upsert("a", spark.range(49_995, 49_996).withColumn("age", lit(2)), ["id"])
    store.commit()
    assert collect_sorted_rows(reopen().read("a").groupBy("age").count()) == [
        (0, 49_990),
        (1, 19),
        (2, 1),
    ]
    assert original_files < set(reopen().read("a").inputFiles())


def test_upsert_replaces_all_rows_for_key_regardless_of_compaction(spark, reopen):
    rng, store, expected = random.Random(0), reopen(), {}
    for batch_id in range(7):
        updates = {
            key: [(key, batch_id)] * rng.randint(1, 3)
            for key in rng.sample(range(8), 3)
        }
        rows = sorted(row for group in updates.values() for row in group)
        updates_df = create_small_df(
            spark,
            [{"id": key, "turn": batch_id} for key, _ in rows],
            "id int, turn int",
        )
        assert collect_sorted_rows(store.upsert("a", updates_df, ["id"])) == rows
        expected |= updates
        assert collect_sorted_rows(store.read("a")) == sorted(
            row for group in expected.values() for row in group
        )


def test_repeated_appends_are_compacted(spark, reopen):
    store = reopen()
    for row_id in range(9):
        assert ids(
            store.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
        ) == [row_id]
    assert ids(store.read("a")) == list(range(9))
    assert len(store.read("a").inputFiles()) <= 3


def test_stale_writer_cannot_commit(spark, reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    stale_writer.replace("a", spark.range(1))
    concurrent_writer.replace("a", spark.range(2))
    concurrent_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert ids(reopen().read("a")) == [0, 1]


def test_superseded_paths_are_listed_but_not_deleted(spark, reopen, tmp_path):
    store = reopen()
    for _ in range(2):
        store.replace("a", spark.range(1))
        store.commit()
    store.replace("a", spark.range(1))
    oldest, _current, _uncommitted = sorted((tmp_path / "a").iterdir())
    assert [Path(path).name for path in reopen().superseded()] == [
        "0000000001.json",
        oldest.name,
    ]

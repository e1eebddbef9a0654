"""Tests that jobs persist intermediate results to storage shared by all executors and clean up afterwards."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotwatch.cluster import (
    checkpointed,
    run_concurrently,
    default_setting,
    get_shared_dir,
    written,
)
from lotwatch.plans.modelling import holdout_scores
from lotwatch.streaming.jobs import stream_crime_density
from tests.support import collect_sorted_rows


def make_mock_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))
    local_session = make_mock_session("local[2]", None)
    get_shared_dir(local_session)
    assert Path(*local_session.sparkContext.setCheckpointDir.call_args.args).is_dir()


@pytest.mark.parametrize("keep", [checkpointed, written])
def test_materialised_df_is_unaffected_by_source_changes(spark, tmp_path, keep):
    source = tmp_path / "source.txt"
    source.write_text("before")
    materialised_df = keep(spark.read.text(str(source)))
    source.write_text("after!")
    assert collect_sorted_rows(materialised_df) == [("before",)]


def test_default_setting_does_not_override_explicit_config(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "housing")
    try:
        results = run_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("team")), range(20)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(item, "housing") for item in range(20)]


@pytest.mark.parametrize("job", [holdout_scores, stream_crime_density])
def test_job_does_not_leak_cache_config_or_streams(spark, tiny_dir, job):
    original_conf = spark.conf.getAll
    job(spark, tiny_dir).collect()
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

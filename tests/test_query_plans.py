"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import udf

from lotwatch.plans import (
    buildings,
    cleaning,
    exploration,
    files,
    maintenance,
    maps,
    spatial,
)
from lotwatch.sources.deliveries import ARCHIVE, ArchiveSource


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_building_features_shuffles_once_and_prunes_columns(plan_of):
    plan = plan_of(buildings.building_features)
    assert extract_operators(plan).count("Exchange") == 1
    assert not re.search("Join|Python|Arrow|Sort", " ".join(extract_operators(plan)))
    assert extract_scanned_columns(plan) == [
        ["violation_address", "fine_amt"],
        ["site_location"],
        ["lat", "lng", "rating"],
        ["lat", "lon"],
    ]


@pytest.mark.parametrize(
    "job",
    [buildings.building_features, cleaning.clean_permits, spatial.nearest_demolition],
)
def test_filters_do_not_reparse_addresses(plan_of, job):
    assert not re.search(r"^Condition : .*regexp_extract", plan_of(job), re.MULTILINE)


@pytest.mark.parametrize(
    "job", [buildings.building_keys, cleaning.clean_violations, maps.violation_layer]
)
def test_map_only_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in extract_operators(plan_of(job))


def test_bounding_box_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(lat,42.257\)",
        plan_of(cleaning.clean_crimes),
    )


def test_ranking_uses_top_k_instead_of_global_sort(plan_of):
    operators = extract_operators(plan_of(exploration.top_street_numbers))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


@pytest.mark.parametrize(
    "job",
    [buildings.grid_width_sweep, maps.density_tiles, spatial.neighbourhood_counts],
)
def test_each_feed_is_scanned_once(plan_of, job):
    assert len(extract_scanned_columns(plan_of(job))) == 4


@pytest.mark.parametrize(
    "job",
    [
        files.file_audit,
        files.inferred_schema,
        maintenance.merge_ticket_updates,
        maintenance.refresh_building_features,
    ],
)
def test_each_archived_file_is_read_once_across_job_actions(
    spark, tiny_dir, monkeypatch, job
):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(feed, body):
        read_count.add(int(feed == "violations"))
        return body

    archive_df = spark.read.parquet(f"{tiny_dir}/{ARCHIVE}")
    instrumented_source = ArchiveSource(
        archive_df.withColumn("body", udf(count_read)("feed", "body"))
    )
    monkeypatch.setattr(
        f"{job.__module__}.open_deliveries", lambda *_: instrumented_source
    )
    job(spark, tiny_dir).collect()
    assert read_count.value == archive_df.filter("feed = 'violations'").count()

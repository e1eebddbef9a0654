"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest

from lotwatch import CITY, City, Grid
from lotwatch.operators.joins import lookup_salted
from lotwatch.plans import buildings_sql
from lotwatch.sources.store import Store
from lotwatch.streaming import jobs, jobs_sql
from lotwatch.streaming.sinks import PROGRESS, Pace
from tests.awkward_data import generate_edge_case_records
from tests.support import (
    BUILDING_A,
    BUILDING_B,
    A,
    B,
    add_deliveries,
    add_records,
    assert_matches_sql,
    make_call,
    crash_at_commit,
    make_crime,
    make_delivery,
    write_landing_file,
    make_permit,
    collect_sorted_rows,
    make_ticket,
)

STORING_JOBS = [
    (jobs.stream_building_features, buildings_sql.BUILDING_FEATURES),
    (jobs.stream_crime_density, jobs_sql.WEEKLY_CRIME_DENSITY),
    (jobs.stream_repeat_violations, jobs_sql.REPEAT_VIOLATIONS),
]


def uncommit_last_batch(out_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = out_dir / PROGRESS / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "sql"), STORING_JOBS, ids=[job.__name__ for job, _ in STORING_JOBS]
)
def test_crashes_before_and_after_commit_do_not_lose_or_duplicate_rows(
    spark, tmp_path, job, sql
):
    rng = random.Random(4)
    data_dir = tmp_path / "data"
    run = partial(
        job,
        spark,
        str(data_dir),
        out_dir=str(tmp_path / "out"),
        pace=Pace(files_per_batch=1),
    )

    add_records(data_dir, generate_edge_case_records(rng, 150))
    with crash_at_commit(after=True):
        run()
    add_records(data_dir, generate_edge_case_records(rng, 150))
    with crash_at_commit():
        run()
    add_records(data_dir, generate_edge_case_records(rng, 150))
    assert_matches_sql(run(), data_dir, sql)
    assert_matches_sql(run(), data_dir, sql)


def test_late_ticket_merges_two_episodes_that_share_a_ticket(spark, tmp_path):
    def time_at_day(days, microseconds=0):
        return datetime(2023, 2, 20) + timedelta(days=days, microseconds=microseconds)

    def run(*records):
        data_dir = add_records(tmp_path / "data", records)
        return collect_sorted_rows(
            jobs.stream_repeat_violations(
                spark, data_dir, out_dir=str(tmp_path / "out")
            )
        )

    first_episode = [
        make_ticket(1, A, at=time_at_day(0)),
        make_ticket(2, A, at=time_at_day(0)),
        make_ticket(3, A, at=time_at_day(30)),
    ]
    second_episode = [
        make_ticket(3, A, at=time_at_day(60, 1)),
        make_ticket(4, A, at=time_at_day(61)),
        make_ticket(5, A, at=time_at_day(62)),
    ]
    below_threshold = [
        make_ticket(6, B),
        make_ticket(6, B),
        make_ticket(7, B),
        make_ticket(8, B, at=None),
    ]
    assert run(*first_episode, *second_episode, *below_threshold) == [
        (BUILDING_A, time_at_day(0), time_at_day(30), 3),
        (BUILDING_A, time_at_day(60, 1), time_at_day(62), 3),
    ]
    assert run(make_ticket(1, A, at=time_at_day(45)), *second_episode) == [
        (BUILDING_A, time_at_day(0), time_at_day(62), 5)
    ]


def test_rows_with_null_ticket_id_are_not_counted(spark, tmp_path):
    for file_id in range(3):
        write_landing_file(
            tmp_path, f"{file_id}.csv", [make_ticket(1, A), make_ticket(None, A)]
        )
    episodes_df = jobs.stream_repeat_violations(
        spark, str(tmp_path), pace=Pace(files_per_batch=1), min_tickets=1
    )
    assert collect_sorted_rows(episodes_df, "tickets") == [(1,)]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "salted"])
def test_enriched_calls_are_appended_exactly_once(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        jobs, "lookup_salted", partial(lookup_salted, broadcast_rows=broadcast_rows)
    )
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    jobs.stream_enrich_calls(
        spark,
        add_records(data_dir, [make_ticket(1, A), make_permit(1, A), make_call(1, A)]),
        out_dir=str(out_dir),
    )
    uncommit_last_batch(out_dir)
    calls_df = jobs.stream_enrich_calls(
        spark,
        add_records(data_dir, [make_call(1, A), make_call(2, B, None)]),
        out_dir=str(out_dir),
    )
    assert collect_sorted_rows(calls_df) == [(1, BUILDING_A, 3, 1, 50, True)] * 2 + [
        (2, BUILDING_B, None, 0, 0, False)
    ]


def test_each_archived_file_is_ingested_exactly_once(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    repeated_delivery = make_delivery(5, [make_crime(1, A), make_crime(1, A)])
    jobs.stream_file_ingest(
        spark, add_deliveries(data_dir, [repeated_delivery]), out_dir=str(out_dir)
    )
    uncommit_last_batch(out_dir)
    add_deliveries(
        data_dir,
        [(6, *repeated_delivery[1:]), make_delivery(2, [make_permit(None, B)])],
    )
    records_df = jobs.stream_file_ingest(spark, str(data_dir), out_dir=str(out_dir))
    assert collect_sorted_rows(records_df, "file_id", "record_id") == [
        (2, None),
        (5, 1),
        (5, 1),
        (6, 1),
        (6, 1),
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "violations").mkdir(parents=True)
    run = partial(
        jobs.stream_file_ingest, spark, str(landing_dir), out_dir=str(tmp_path / "out")
    )
    assert run().isEmpty()

    write_landing_file(landing_dir, "2.csv", [make_crime(1, A)])
    run()
    write_landing_file(landing_dir, "1.csv", [make_crime(1, A)])
    os.utime(landing_dir / "crimes" / "1.csv", (1, 1))
    assert collect_sorted_rows(run(), "file_id") == [(1,), (2,)]


def test_stream_returns_empty_table_until_files_arrive(spark, tmp_path):
    (tmp_path / "data" / "violations.parquet").mkdir(parents=True)
    run = partial(
        jobs.stream_repeat_violations,
        spark,
        str(tmp_path / "data"),
        out_dir=str(tmp_path / "out"),
    )
    assert run().isEmpty()
    add_records(
        tmp_path / "data", [make_ticket(ticket_id, A) for ticket_id in range(3)]
    )
    assert collect_sorted_rows(run(), "building", "tickets") == [(BUILDING_A, 3)]


def test_store_without_checkpoint_is_rejected(spark, tmp_path):
    Store(spark, str(tmp_path / "out")).commit(batch=3)
    (tmp_path / "out" / "calls").mkdir()
    for job in (jobs.stream_crime_density, jobs.stream_enrich_calls):
        with pytest.raises(FileNotFoundError, match=PROGRESS):
            job(
                spark, add_records(tmp_path / "data", []), out_dir=str(tmp_path / "out")
            )


def test_stream_cannot_resume_with_different_grid(spark, tmp_path):
    data_dir = add_records(tmp_path / "data", [make_call(1, A)])
    out_dir = str(tmp_path / "out")
    jobs.stream_enrich_calls(spark, data_dir, CITY, out_dir)
    with pytest.raises(ValueError, match="was built with"):
        jobs.stream_enrich_calls(
            spark, data_dir, City(CITY.box, Grid("0.001")), out_dir
        )


def test_interval_trigger_runs_until_stopped_and_preserves_spark_conf(spark, tmp_path):
    data_dir = add_records(tmp_path / "data", [make_crime(1, A)])
    out_dir = str(tmp_path / "out")
    spark.conf.unset("spark.sql.shuffle.partitions")
    original_conf = spark.conf.getAll

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Store(spark, out_dir).last_batch < batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_crime_density,
            spark,
            data_dir,
            out_dir=out_dir,
            pace=Pace(interval="1 second"),
        )
        try:
            wait_for_batch(0)
            assert spark.conf.getAll == original_conf
            add_records(data_dir, [make_crime(2, A)])
            wait_for_batch(1)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "crimes_count") == [(2,)]
    assert (
        len(list((tmp_path / "out" / PROGRESS).glob("state/0/[0-9]*")))
        == jobs.CRIME_MAP_PARTITIONS
    )

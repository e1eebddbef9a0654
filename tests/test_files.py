"""Tests that delimited files parse consistently across all readers. Malformed inputs are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from lotwatch import CALLS, CRIMES, FEEDS, PERMITS
from lotwatch.cluster import default_setting
from lotwatch.plans import files, maps, steps
from lotwatch.plans.buildings import building_features
from lotwatch.sources.delimited import read_feed_files
from lotwatch.sources.deliveries import open_deliveries, parse_texts
from lotwatch.sources.tables import read_feed
from lotwatch.streaming.jobs import stream_file_ingest
from lotwatch.streaming.sinks import DEFAULT_TRIGGER, Sink
from tests.support import (
    BUILDING_A,
    A,
    B,
    add_deliveries,
    add_records,
    make_call,
    make_crime,
    make_delivery,
    write_landing_file,
    make_permit,
    collect_sorted_rows,
    make_ticket,
)

FIELD_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    "\\",
    '\\"',
    "\b",
    " ",
    "#",
    "word",
]
FIELD_FRAGMENTS += ["é", "語", "\uffff", "\u2028", "\0"]


def generate_random_file(rng, feed, file_id):
    """Return random file content with mixed line endings and field counts, and its expected rows."""

    def generate_value(dtype):
        if dtype == "bigint":
            return rng.randrange(100)
        return (
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(5))) or None
            if dtype == "string"
            else None
        )

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = (
            any(char in text for char in f'"\r\n{feed.delimiter}') or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    dtypes = list(feed.columns.values())
    body = rng.choice(["", "\n", "\r\n" * 9]) + feed.delimiter.join(feed.columns)
    rows = []
    for _ in range(rng.randrange(25)):
        values = [
            generate_value(dtype)
            for dtype in [*dtypes, "string", "string"][
                : rng.randint(1, len(dtypes) + 2)
            ]
        ]
        body += rng.choice(["\n", "\r\n", "\n\r\n\n"]) + feed.delimiter.join(
            map(format_field, values)
        )
        rows.append((file_id, *[*values, *[None] * len(dtypes)][: len(dtypes)]))
    return body + rng.choice(["", "\n", "\r\n"]), rows


def run_file_stream(spark, path, feed, out_dir):
    stream_df = read_feed_files(spark.readStream, path, feed)
    return Sink(spark, str(out_dir), DEFAULT_TRIGGER, settings=None).append(
        stream_df, "records"
    )


@pytest.mark.parametrize("feed", [CALLS, PERMITS], ids=lambda feed: feed.extension)
def test_arbitrary_text_round_trips_through_archive_folder_and_stream(
    spark, tmp_path, feed
):
    rng = random.Random(3)
    cases = [generate_random_file(rng, feed, file_id) for file_id in range(30)]
    bare_cr_body = 'h\n\r1,,,\ra\n\r\r\n2,,,"c\r",,\r\n3,,,"\r"\n4,,,d\r'.replace(
        ",", feed.delimiter
    )
    bare_cr_values = [(None, "\ra"), (None, None), (2, "c\r"), (3, "\r"), (4, "d\r")]
    num_trailing_columns = len(feed.columns) - 4
    cases.append(
        (
            bare_cr_body,
            [
                (30, record_id, None, None, value, *[None] * num_trailing_columns)
                for record_id, value in bare_cr_values
            ],
        )
    )
    cases.append(
        (
            "h\n" + feed.delimiter.join(["7"] * 21_000),
            [(31, 7, None, None, "7", *["7"] * num_trailing_columns)],
        )
    )

    expected = Counter(row for _, rows in cases for row in rows)
    data_dir = add_deliveries(
        tmp_path,
        [(file_id, feed.name, body) for file_id, (body, _) in enumerate(cases)],
    )
    archive = open_deliveries(spark, data_dir)
    feed_dir = f"{archive.landing_folder(restore_to=str(tmp_path / 'in box 100%'))}/{feed.name}"
    assert (
        Counter(collect_sorted_rows(parse_texts(archive.texts(), FEEDS)[feed]))
        == expected
    )
    assert (
        Counter(collect_sorted_rows(read_feed_files(spark.read, feed_dir, feed)))
        == expected
    )
    assert (
        Counter(
            collect_sorted_rows(
                run_file_stream(spark, feed_dir, feed, tmp_path / "out")
            )
        )
        == expected
    )
    audit_rows = collect_sorted_rows(
        files.file_audit(spark, data_dir), "file_id", "record_count"
    )
    assert audit_rows == [
        (file_id, len(rows)) for file_id, (_, rows) in enumerate(cases)
    ]


@pytest.mark.parametrize("stray", ['a 6" pipe', 'a pipe of 6"'])
def test_unescaped_quote_does_not_corrupt_other_records(spark, tmp_path, stray):
    body = make_delivery(
        0,
        [
            make_call(n, A, description="STRAY" if n == 9 else "two\nlines")
            for n in range(60)
        ],
    )[2]
    (tmp_path / "1.csv").write_text(body.replace("STRAY", stray))
    calls_df = read_feed_files(spark.read, str(tmp_path), CALLS)
    assert collect_sorted_rows(calls_df, "call_id", "description") == [
        (n, stray if n == 9 else "two\nlines") for n in range(60)
    ]


@pytest.mark.parametrize(
    "job",
    [maps.violation_layer, maps.call_layer, maps.crime_layer, steps.ticket_sample],
)
def test_landing_folder_sampling_is_independent_of_partitioning(spark, sample_dir, job):
    landing_dir = open_deliveries(spark, sample_dir).landing_folder()
    samples = []
    partition_counts = set()
    for max_partitions in (1, 5):
        with default_setting(spark, "spark.sql.files.maxPartitionNum", max_partitions):
            samples.append(collect_sorted_rows(job(spark, landing_dir)))
            partition_counts.add(job(spark, landing_dir).rdd.getNumPartitions())
    assert samples[0] == samples[1] != [] and len(partition_counts) == 2


def test_delivery_jobs_ignore_tables_next_to_landing_folders(spark, tmp_path):
    data_dir = add_records(tmp_path, [make_ticket(1, B)])
    write_landing_file(tmp_path, "1.csv", [make_ticket(2, A)])
    for job in (files.building_features_from_files, stream_file_ingest):
        assert collect_sorted_rows(job(spark, data_dir), "building") == [(BUILDING_A,)]


def test_long_field_is_not_truncated(spark, tmp_path):
    long_text = 'a "long", long\nstory ' * 50_000
    data_dir = add_deliveries(
        tmp_path, [make_delivery(1, [make_ticket(1, A, description=long_text)])]
    )
    assert collect_sorted_rows(
        files.delivered_violations(spark, data_dir), "description"
    ) == [(long_text,)]
    assert collect_sorted_rows(files.file_audit(spark, data_dir)) == [
        (1, "violations", 1, 0, 0, 1, None)
    ]


def test_restore_preserves_bytes_and_skips_existing_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    first_dir = add_deliveries(
        tmp_path / "first", [(1, "crimes", "é\r\n"), (2, "../escape", "x")]
    )
    second_dir = add_deliveries(
        tmp_path / "second", [(1, "crimes", "changed"), (3, "demolition_permits", "")]
    )
    for archive_dir in (first_dir, second_dir):
        open_deliveries(spark, archive_dir).landing_folder(restore_to=str(landing_dir))
    restored_files = {
        path.relative_to(landing_dir): path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    assert restored_files == {
        Path("crimes/1.csv"): "é\r\n".encode(),
        Path("demolition_permits/3.tsv"): b"",
    }


@pytest.mark.parametrize(
    "job", [files.file_audit, files.inferred_schema, files.delivered_permits]
)
def test_landing_folder_results_match_archive(spark, sample_dir, job):
    landing_dir = open_deliveries(spark, sample_dir).landing_folder()
    assert collect_sorted_rows(job(spark, landing_dir)) == collect_sorted_rows(
        job(spark, sample_dir)
    )


def test_audit_flags_only_exact_duplicates_among_large_and_empty_files(spark, tmp_path):
    large_body = "h\n" + ("x" * 999 + "\n") * 9500
    bodies = [
        large_body,
        large_body + "\n",
        large_body.replace("\n", "\r\n", 1),
        large_body,
        "",
        "",
    ]
    archive_dir = add_deliveries(
        tmp_path, [(file_id, "crimes", body) for file_id, body in enumerate(bodies)]
    )
    for data_dir in (archive_dir, open_deliveries(spark, archive_dir).landing_folder()):
        assert collect_sorted_rows(files.file_audit(spark, data_dir).drop("feed")) == [
            (0, 9500, 0, 0, 0, None),
            (1, 9500, 0, 0, 0, None),
            (2, 9500, 0, 0, 0, None),
            (3, 9500, 0, 0, 0, 0),
            (4, 0, 0, 0, 0, None),
            (5, 0, 0, 0, 0, 4),
        ]


def test_reads_feed_from_single_file_or_folder_of_compressed_files(spark, tmp_path):
    for record in (make_ticket(1, A), make_permit(1, A), make_call(1, A)):
        (tmp_path / f"{record[0].name}.{record[0].extension}").write_text(
            make_delivery(0, [record])[2]
        )
    (tmp_path / "crimes").mkdir()
    for name in ("march.csv.gz", "april.csv.gz"):
        (tmp_path / "crimes" / name).write_bytes(
            gzip.compress(make_delivery(0, [make_crime(1, A)])[2].encode())
        )
    features_df = building_features(spark, str(tmp_path))
    assert collect_sorted_rows(
        features_df, "building", "label", "fine_sum", "rating_max", "crimes_count"
    ) == [(BUILDING_A, 1, 50, 3, 2)]


def test_missing_feed_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crimes.parquet"):
        read_feed(spark, str(tmp_path), CRIMES)


def test_audit_checks_field_counts_against_file_header(spark, tmp_path):
    body = 'a,b\n1,2\n\n3\n,,\n"x\ny","1,2"'
    data_dir = add_deliveries(
        tmp_path,
        [
            (5, "crimes", body),
            (2, "crimes", body),
            (3, "other", body),
            (4, "crimes", ""),
        ],
    )
    assert collect_sorted_rows(files.file_audit(spark, data_dir)) == [
        (2, "crimes", 4, 1, 1, 1, None),
        (3, "other", 4, 1, 1, 1, None),
        (4, "crimes", 0, 0, 0, 0, None),
        (5, "crimes", 4, 1, 1, 1, 2),
    ]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    timestamp = "2025-03-01 14:05:00"
    first_body = (
        f'small,big,"real, really",time,mixed,empty\n1,1,1,{timestamp},{timestamp},\n'
    )
    second_body = 'other,names\n"-2",3000000000, NaN ,,7,""\n'
    data_dir = add_deliveries(
        tmp_path,
        [(1, "crimes", ""), (2, "crimes", first_body), (3, "crimes", second_body)],
    )
    assert collect_sorted_rows(
        files.inferred_schema(spark, data_dir),
        "column_no",
        "column_name",
        "column_type",
    ) == [
        (1, "small", "int"),
        (2, "big", "bigint"),
        (3, "real, really", "double"),
        (4, "time", "timestamp"),
        (5, "mixed", "string"),
        (6, "empty", "string"),
    ]


def test_load_delimited_preserves_all_columns_and_infers_types(spark, tmp_path):
    body = '\ufeff"a|b"|file_id|size|seen|size|\n-1|3000000000| 1e1 |2025-03-09 02:30:00|007\n|2|.5||"x""\ny"||more\n'
    (tmp_path / "new.txt").write_text(body)
    df = files.load_delimited(spark, str(tmp_path / "new.txt"), delimiter="|")
    expected_types = ["int", "bigint", "double", "timestamp_ntz", "string", "string"]
    assert df.dtypes == list(
        zip(["a|b", "file_id", "size", "seen", "size", ""], expected_types)
    )
    assert collect_sorted_rows(df) == [
        (-1, 3_000_000_000, 10.0, datetime(2025, 3, 9, 2, 30), "007", None),
        (None, 2, 0.5, None, 'x"\ny', None),
    ]


def test_loaded_types_match_inferred_schema(spark, sample_dir):
    landing_dir = open_deliveries(spark, sample_dir).landing_folder()
    schemas_df = files.inferred_schema(spark, sample_dir)
    dfs_by_feed = {
        feed.name: files.load_delimited(
            spark, f"{landing_dir}/{feed.name}", feed.delimiter
        )
        for feed in FEEDS
    }
    loaded_columns = [
        (feed, position, name, dtype.removesuffix("_ntz"))
        for feed, df in dfs_by_feed.items()
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    assert sorted(loaded_columns) == collect_sorted_rows(schemas_df)


def test_import_feed_maps_columns_by_header(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b'Y,"Note, long",category,X\r\n42.3,"two\nlines",theft,-83.1\r\n?,,007\r\n'
    )
    crimes_df = files.import_feed(spark, str(tmp_path), "crimes", ["lat=Y", "lon=X"])
    assert crimes_df.dtypes == list(CRIMES.columns.items())
    assert collect_sorted_rows(crimes_df, "category", "lat", "lon", "precinct") == [
        ("007", None, None, None),
        ("theft", 42.3, -83.1, None),
    ]
    shared_column_df = files.import_feed(
        spark, str(tmp_path), "crimes", ["precinct=category"]
    )
    assert collect_sorted_rows(shared_column_df, "category", "precinct") == [
        ("007", 7),
        ("theft", None),
    ]
    with pytest.raises(ValueError, match="Latitude"):
        files.import_feed(spark, str(tmp_path), "crimes", ["lat=Latitude"])


def test_import_by_record_uses_csv_scan_and_matches_whole_file_import(
    spark, tmp_path, capsys
):
    lines = [
        '\ufeff"Y",category,X\r\n',
        '1,"a ""b"",\r\nc\nd\r",-1\r\n\r\n\n',
        "2,back\\slash\r,-2\n",
        "3,short\r\n",
        '4,"quoted"\r\n',
        "5, long ,-5,surplus,fields\r\n",
        ",,\r\n",
        '\r7,"",-7',
    ]
    path = tmp_path / "export.csv"
    path.write_bytes("".join(lines).encode())
    whole_file_df = files.import_feed(spark, str(path), "crimes", ["lat=Y", "lon=X"])
    by_record_df = files.import_feed(
        spark, str(path), "crimes", ["lat=Y", "lon=X"], read_by="record"
    )
    assert by_record_df.dtypes == whole_file_df.dtypes
    assert (
        collect_sorted_rows(by_record_df) == collect_sorted_rows(whole_file_df)
        and by_record_df.count() == 7
    )
    by_record_df.explain()
    assert "FileScan csv" in capsys.readouterr().out

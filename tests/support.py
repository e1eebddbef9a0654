"""Helpers for building small test datasets and comparing results. All records are synthetic."""

import csv
import io
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwatch import CALLS, CRIMES, FEEDS, PERMITS, VIOLATIONS
from lotwatch.sources.store import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_EVENT_TIME = datetime(2023, 6, 1, 12)

# Coordinates and building keys for four sites, plus a point outside the city bounds.
A = (42.33142, -83.04572)
BUILDING_A = "[(42.33145,-83.04565)]"
B = (42.33142, -83.04578)
BUILDING_B = "[(42.33140,-83.04570)]"
C = (42.40002, -83.10002)
BUILDING_C = "[(42.40005,-83.09995)]"
D = (42.30002, -83.20002)
BUILDING_D = "[(42.30005,-83.19995)]"
OUT_OF_BOUNDS_POINT = (43.0, -83.1)


def address(point):
    return f"1 MAIN ST\nTestville\n({point[0]}, {point[1]})"


def make_ticket(record_id, point, fine="$50.00", at=DEFAULT_EVENT_TIME, **overrides):
    row = {
        "ticket_id": record_id,
        "recorded_at": at or DEFAULT_EVENT_TIME,
        "issued_at": at,
    }
    return (
        VIOLATIONS,
        row | {"violation_address": address(point), "fine_amt": fine} | overrides,
    )


def make_permit(record_id, point, at=DEFAULT_EVENT_TIME, **overrides):
    row = {
        "permit_id": record_id,
        "recorded_at": at or DEFAULT_EVENT_TIME,
        "issued_at": at,
    }
    return (
        PERMITS,
        row | {"site_location": address(point).replace("\n", "\b")} | overrides,
    )


def make_call(record_id, point, rating="3", at=DEFAULT_EVENT_TIME, **overrides):
    row = {
        "call_id": record_id,
        "recorded_at": at or DEFAULT_EVENT_TIME,
        "opened_at": at,
    }
    return (
        CALLS,
        row
        | {"lat": str(point[0]), "lng": str(point[1]), "rating": rating}
        | overrides,
    )


def make_crime(record_id, point, at=DEFAULT_EVENT_TIME, **overrides):
    row = {
        "incident_id": record_id,
        "recorded_at": at or DEFAULT_EVENT_TIME,
        "occurred_at": at,
    }
    return CRIMES, row | {"lat": point[0], "lon": point[1]} | overrides


def add_records(data_dir, records):
    """Append one Parquet file to each feed's table in `data_dir`, and return the directory path."""
    for feed in FEEDS:
        schema = pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in feed.columns.items()}
        )
        _write_part_file(
            data_dir,
            feed.name,
            pa.Table.from_pylist(
                [row for row_feed, row in records if row_feed is feed], schema
            ),
        )
    return str(data_dir)


def add_deliveries(data_dir, files):
    """Append (file_id, feed name, body) tuples to the `export_files` table, and return the directory path."""
    schema = pa.schema(
        {"file_id": pa.int64(), "feed": pa.string(), "body": pa.string()}
    )
    _write_part_file(
        data_dir,
        "export_files",
        pa.Table.from_pylist([dict(zip(schema.names, file)) for file in files], schema),
    )
    return str(data_dir)


def make_delivery(file_id, records, line_end="\n"):
    """Serialise records from a single feed as CSV, and return (file_id, feed name, body)."""
    feed = records[0][0]
    body = io.StringIO()
    writer = csv.DictWriter(
        body, list(feed.columns), delimiter=feed.delimiter, lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(row for _, row in records)
    return file_id, feed.name, body.getvalue()


def write_landing_file(landing_dir, file_name, records):
    """Write one feed's records to a CSV file under `landing_dir`, and return the landing directory path."""
    _, feed_name, body = make_delivery(None, records)
    (Path(landing_dir) / feed_name).mkdir(parents=True, exist_ok=True)
    (Path(landing_dir) / feed_name / file_name).write_text(body)
    return str(landing_dir)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir`, and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _is_close(actual_row, expected_row)
    ][:3] == []
    assert len(actual) == len(expected)


def pairwise_auc(scores_and_labels):
    """Compute the AUC of (score, label) pairs by comparing every positive with every negative."""
    positives = [score for score, label in scores_and_labels if label == 1]
    negatives = [score for score, label in scores_and_labels if label == 0]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def is_within_binomial_tolerance(count, trials, probability):
    """Return whether a count is within five standard deviations of the binomial mean."""
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@contextmanager
def crash_at_commit(after=False):
    """Simulate a crash just before or after the first store commit, and expect the block to raise it."""
    original_commit = Store.commit

    def failing_commit(store, batch=None):
        if after:
            original_commit(store, batch)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield


def _write_part_file(data_dir, table_name, arrow_table):
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / ".draft")
    (path / ".draft").rename(path / f"part-{len(list(path.glob('part-*')))}.parquet")


def _sort_rows(rows):
    def sort_key(value):
        return (
            (True, 0)
            if value is None
            else (False, round(value, 7) if isinstance(value, float) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(ours, theirs):
    if isinstance(ours, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return (
            math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(ours)
            and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs

"""Jobs that read and validate delivered files.

The data directory is a landing directory or contains an archive; see :mod:`lotwatch.sources.deliveries`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.cluster import run_concurrently
from lotwatch.feeds import FEEDS, PERMITS, VIOLATIONS, Feed, Feeds
from lotwatch.operators.features import build_feature_table, aggregate_totals
from lotwatch.operators.file_checks import audit_files, infer_schemas
from lotwatch.operators.frames import union_all
from lotwatch.operators.incidents import build_incidents
from lotwatch.sources.delimited import (
    read_by_header,
    read_feed_files,
    read_large_by_header,
    split_texts,
)
from lotwatch.sources.deliveries import Deliveries, filter_by_feeds, open_deliveries
from lotwatch.sources.inferred import read_delimited


def delivered_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-separated violation files as typed records with a ``file_id`` column."""
    return _read_delivered_feeds(spark, open_deliveries(spark, data_dir), [VIOLATIONS])[
        VIOLATIONS
    ]


def delivered_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tab-separated permit files as typed records with a ``file_id`` column."""
    return _read_delivered_feeds(spark, open_deliveries(spark, data_dir), [PERMITS])[
        PERMITS
    ]


def building_features_from_files(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Build the labelled feature table from the delivered files only."""
    deliveries = open_deliveries(spark, data_dir)
    incidents = build_incidents(
        _read_delivered_feeds(spark, deliveries, deliveries.feeds), city
    )
    return build_feature_table(aggregate_totals(incidents), city.grid)


def inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column names from its header and types from all its records, to detect schema drift."""
    return infer_schemas(
        split_texts(filter_by_feeds(open_deliveries(spark, data_dir).texts(), FEEDS))
    )


def load_delimited(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Load any delimited file or directory, taking column names from the header and inferring types."""
    return read_delimited(spark, path, delimiter).rows()


def inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each feed's files with schema inference and return one row per typed cell, including unknown columns."""
    deliveries = open_deliveries(spark, data_dir)
    landing_dir = deliveries.landing_folder()

    def read_cells(feed: Feed) -> DataFrame:
        cells = read_delimited(
            spark, f"{landing_dir}/{feed.name}", feed.delimiter
        ).cells()
        return cells.selectExpr(
            "file_id", f"'{feed.name}' AS feed", "* EXCEPT (file_id)"
        )

    return union_all(run_concurrently(spark, read_cells, deliveries.feeds))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's total, short, long and multi-line record counts, and any file it duplicates."""
    return audit_files(open_deliveries(spark, data_dir).texts_with_empty_files())


def import_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    columns: Sequence[str] = (),
    read_by: str = "file",
) -> DataFrame:
    """Map files with different headers or column order to a feed's schema, for saving to a data directory.

    ``columns`` has a mapping such as ``fine_amt=Fine`` for each column that the files name differently.
    With ``read_by`` set to ``record``, files are never loaded fully into memory, so they can be any size;
    a CR at the end of a record's last non-empty field is then treated as part of the line terminator.
    """
    feeds_by_name = {known_feed.name: known_feed for known_feed in FEEDS}
    if feed not in feeds_by_name:
        raise ValueError(f"A feed is one of {', '.join(feeds_by_name)}, not {feed!r}.")
    readers = {"file": read_by_header, "record": read_large_by_header}
    if read_by not in readers:
        raise ValueError(
            f"Files are read by {' or by '.join(readers)}, not by {read_by!r}."
        )
    column_mapping = {
        name: header for name, _, header in (entry.partition("=") for entry in columns)
    }
    return readers[read_by](spark, path, feeds_by_name[feed], column_mapping)


def _read_delivered_feeds(
    spark: SparkSession, deliveries: Deliveries, feeds: Sequence[Feed]
) -> Feeds:
    landing_dir = deliveries.landing_folder(feeds)
    return {
        feed: read_feed_files(spark.read, f"{landing_dir}/{feed.name}", feed)
        for feed in feeds
    }

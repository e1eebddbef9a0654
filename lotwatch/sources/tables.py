"""Batch and streaming readers for the feeds in a data directory.

A feed is the Parquet table ``<feed>.parquet``, the delimited file ``<feed>.csv`` (``.tsv`` for
permits), or a directory ``<feed>`` of such files. The first that exists is read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamReader

from lotwatch.feeds import FEEDS, Feed, Feeds
from lotwatch.sources.delimited import read_feed_files
from lotwatch.sources.filesystem import Location


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows using its declared schema."""
    path = f"{data_dir}/{resolve_feed_source(spark, data_dir, feed)}"
    if path.endswith(".parquet"):
        return spark.read.schema(feed.schema).parquet(path)
    return read_feed_files(spark.read, path, feed).drop("file_id")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> Feeds:
    """Read the raw rows of each given feed."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_feed_with_row_key(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows and add a surrogate ``row_key`` that distinguishes even exact duplicates.

    The key is derived from the row's source file and position, so it is the same on any cluster.
    """
    path = f"{data_dir}/{resolve_feed_source(spark, data_dir, feed)}"
    if path.endswith(".parquet"):
        row_key = xxhash64("_metadata.file_name", "_metadata.row_index", feed.record_id)
        return read_feed(spark, data_dir, feed).withColumn("row_key", row_key)
    records = read_feed_files(spark.read, path, feed, "record_no")
    return records.select(
        *feed.columns, xxhash64("file_id", "record_no").alias("row_key")
    )


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    files_per_batch: int | None = None,
) -> Feeds:
    """Read each feed's raw rows as a file stream that picks up newly added files."""

    def read_stream(feed: Feed) -> DataFrame:
        source_name = resolve_feed_source(spark, data_dir, feed)
        path = f"{data_dir}/{source_name}"
        if Location(spark, path).is_file():
            # A file stream requires a directory or a glob; braces turn a single file name into a glob.
            path = f"{data_dir}/{{{source_name}}}"
        reader = create_stream_reader(spark, files_per_batch)
        if source_name.endswith(".parquet"):
            return reader.schema(feed.schema).parquet(path)
        return read_feed_files(reader, path, feed).drop("file_id")

    return {feed: read_stream(feed) for feed in feeds}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. Spark's default ``maxFileAge`` is one week."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def resolve_feed_source(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return the name of the table, file or directory to read the feed from."""
    candidates = (f"{feed.name}.parquet", f"{feed.name}.{feed.extension}", feed.name)
    for name in candidates:
        if Location(spark, f"{data_dir}/{name}").exists():
            return name
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(candidates)}.")

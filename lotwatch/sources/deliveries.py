"""Sources for delivered files, stored in either a landing folder or an archive.

A *landing folder* has one subfolder per feed, and each ``file_id`` is derived from the file name.
An *archive* is the table ``export_files.parquet``, with one row per file: ``file_id``, ``feed`` and
the full contents as ``body``. Both sources implement the same interface, so a job can use either.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotwatch.cluster import new_work_dir, written
from lotwatch.feeds import FEEDS, Feed, Feeds
from lotwatch.operators.frames import union_all
from lotwatch.sources import delimited, task_files
from lotwatch.sources.filesystem import Location

ARCHIVE = "export_files.parquet"


class ArchiveSource:
    """Delivered files stored as rows of a table."""

    def __init__(self, table: DataFrame) -> None:
        self.feeds = FEEDS
        self._table = table

    def files(self) -> DataFrame:
        """Return the ``feed`` and ``file_id`` of every file."""
        return self._table.select("feed", "file_id")

    def texts(self) -> DataFrame:
        """Return the ``feed``, ``file_id`` and ``body`` of every file."""
        return self._table.select("feed", "file_id", "body")

    texts_with_empty_files = texts

    def landing_folder(
        self, feeds: Sequence[Feed] = FEEDS, restore_to: str | None = None
    ) -> str:
        """Restore missing files to a landing folder and return its path. Executors write them byte for byte."""
        spark = self._table.sparkSession
        landing = Location(spark, restore_to or new_work_dir(spark, "landing"))
        for feed in feeds:
            (landing / feed.name).make_folder()
        extension_cases = " ".join(
            f"WHEN '{feed.name}' THEN '{feed.extension}'" for feed in feeds
        )
        files = filter_by_feeds(self._table, feeds).selectExpr(
            "feed AS folder",
            f"concat(file_id, '.', CASE feed {extension_cases} END) AS name",
            "binary(body) AS body",
        )
        restored = files.mapInArrow(
            partial(task_files.write_new_files, root_uri=landing.uri), "name string"
        )
        restored.write.format("noop").mode("append").save()
        return str(landing)


class LandingSource:
    """Delivered files stored in one folder per feed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        entries = Location(spark, folder).names()
        self.feeds = [feed for feed in FEEDS if feed.name in entries]
        if not self.feeds:
            raise FileNotFoundError(
                f"{folder} holds neither {ARCHIVE} nor a folder named after a feed."
            )

    def files(self) -> DataFrame:
        """Return the ``feed`` and ``file_id`` of every non-empty file."""
        return self._per_feed(partial(delimited.list_files, self._spark))

    def texts(self) -> DataFrame:
        """Return the ``feed``, ``file_id`` and ``body`` of every non-empty file."""
        return self._per_feed(partial(delimited.read_texts, self._spark.read))

    def texts_with_empty_files(self) -> DataFrame:
        """Return :meth:`texts` plus a row with an empty ``body`` for each zero-byte file."""
        empty_files = self._per_feed(partial(delimited.list_empty_files, self._spark))
        return self.texts().unionByName(empty_files.withColumn("body", lit("")))

    def landing_folder(
        self, feeds: Sequence[Feed] = FEEDS, restore_to: str | None = None
    ) -> str:
        """Return the existing folder's path, since there is nothing to restore."""
        return self._folder

    def _per_feed(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        return union_all(
            read_fn(f"{self._folder}/{feed.name}").selectExpr(
                f"'{feed.name}' AS feed", "*"
            )
            for feed in self.feeds
        )


Deliveries = ArchiveSource | LandingSource


def open_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Open the archive in ``data_dir`` if it exists; otherwise treat ``data_dir`` as a landing folder."""
    archive_path = f"{data_dir}/{ARCHIVE}"
    if Location(spark, archive_path).exists():
        return ArchiveSource(
            spark.read.schema("file_id bigint, feed string, body string").parquet(
                archive_path
            )
        )
    return LandingSource(spark, data_dir)


def filter_by_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the rows that belong to one of ``feeds``."""
    return df.filter(col("feed").isin([feed.name for feed in feeds]))


def parse_texts(texts: DataFrame, feeds: Sequence[Feed]) -> Feeds:
    """Parse file contents into typed records per feed. Files are read and split in a single pass for all feeds."""
    records = delimited.split_texts(filter_by_feeds(texts, feeds))
    if len(feeds) > 1:
        records = written(records, "feed")
    return {
        feed: delimited.parse_feed_records(filter_by_feeds(records, [feed]), feed)
        for feed in feeds
    }

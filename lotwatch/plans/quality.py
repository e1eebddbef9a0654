"""Data quality reports listing issues to raise with the upstream feed providers."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.cluster import run_concurrently
from lotwatch.feeds import FEEDS, MONEY_COLUMNS, PERMITS, VIOLATIONS
from lotwatch.operators import quality
from lotwatch.operators.frames import union_all
from lotwatch.sources.store import open_store
from lotwatch.sources.tables import read_feed, read_feeds


def rejected_records(
    spark: SparkSession, data_dir: str, city: City = CITY, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records that cannot be assigned to a building, and list each with its rejection reason.

    Writes one table per feed to the store, with all raw columns and the ``reason``.
    """
    rejects = {
        feed.name: quality.find_rejected_rows(df, feed, city.box)
        for feed, df in read_feeds(spark, data_dir).items()
    }
    quarantine = open_store(spark, out_dir)
    run_concurrently(
        spark, lambda name: quarantine.replace(name, rejects[name]), rejects
    )
    quarantine.commit()
    return union_all(
        quarantine.read(feed.name).selectExpr(*feed.identity, "reason")
        for feed in FEEDS
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List amounts and coordinates that are present but unparseable, which cleaning converts to null."""
    violations = read_feed(spark, data_dir, VIOLATIONS)
    permits = read_feed(spark, data_dir, PERMITS)
    violation_errors = quality.find_unparseable_values(
        violations, VIOLATIONS, MONEY_COLUMNS, [VIOLATIONS.address, "mailing_address"]
    )
    return violation_errors.unionByName(
        quality.find_unparseable_values(permits, PERMITS, [], [PERMITS.address])
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct record ids, additional versions and exact duplicates per feed.

    The features count every row, so this shows how much duplicates inflate them.
    """
    return union_all(
        quality.count_duplicates(df, feed)
        for feed, df in read_feeds(spark, data_dir).items()
    )


def entry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows by the delay in weeks from event to entry; the delay is null for undated events.

    This shows how long to wait for late-arriving data before the features as of a cutoff are effectively complete.
    """
    return union_all(
        quality.count_entry_delays(df, feed)
        for feed, df in read_feeds(spark, data_dir).items()
    )

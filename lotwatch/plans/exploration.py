"""Exploratory analysis of the feeds: counts, frequency tables and a ranking."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.cluster import run_concurrently
from lotwatch.feeds import CALLS, CRIMES, MAILING_COLUMNS, PERMITS, VIOLATIONS, Feed
from lotwatch.functions.grid import CELL
from lotwatch.operators import reports
from lotwatch.operators.cleaning import clean, flag_clean_rows
from lotwatch.operators.frames import create_small_df, union_all
from lotwatch.operators.summaries import count_values
from lotwatch.plans.inputs import read_incidents, read_tickets
from lotwatch.sources.store import open_store
from lotwatch.sources.tables import read_feed, read_feeds

PREVIEW_ROWS = 5


def source_row_counts(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Count the rows of each feed before and after cleaning."""
    return reports.row_counts(
        {
            feed: flag_clean_rows(raw_df, feed, city.box)
            for feed, raw_df in read_feeds(spark, data_dir).items()
        }
    )


def mailing_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geotagged tickets by the owner's mailing state, by city and by ZIP code."""
    return reports.mailing_frequencies(
        _count_tickets_by(spark, data_dir, *MAILING_COLUMNS)
    )


def violation_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geotagged tickets by violation code, grouping missing codes under ``unknown``."""
    return reports.code_counts(_count_tickets_by(spark, data_dir, "violation_code"))


def fee_totals_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all six money columns of the geotagged tickets by violation code."""
    return reports.fee_totals(read_tickets(spark, data_dir))


def street_number_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean judgment for each street number with more than five parseable judgments."""
    return reports.mean_judgments(
        _count_tickets_by(spark, data_dir, "violation_street_number")
    )


def top_street_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 200 street numbers by mean judgment."""
    return reports.top_street_numbers(
        _count_tickets_by(spark, data_dir, "violation_street_number")
    )


def rating_histogram(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Count service calls in the bounding box by rating, excluding unrated calls."""
    calls = clean(read_feed(spark, data_dir, CALLS), CALLS, city.box)
    return reports.rating_histogram(count_values(calls, "rating"))


def violations_per_building(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Count tickets in the bounding box by building."""
    tickets = read_incidents(spark, data_dir, city, [VIOLATIONS])
    return reports.tickets_per_building(count_values(tickets, *CELL), city.grid)


def table_preview(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return up to five arbitrary cleaned rows from each of the violations, permits and crimes feeds."""

    def take_preview_rows(feed: Feed) -> list[dict]:
        cleaned = clean(read_feed(spark, data_dir, feed), feed, city.box).selectExpr(
            *feed.identity, "point_lat AS lat", "point_lng AS lng"
        )
        # take() stops scanning once it has enough rows; a limit inside a union would open every file.
        return [row.asDict() for row in cleaned.take(PREVIEW_ROWS)]

    previews = run_concurrently(spark, take_preview_rows, (VIOLATIONS, PERMITS, CRIMES))
    rows = [row for preview in previews for row in preview]
    return create_small_df(
        spark, rows, "feed string, record_id bigint, lat double, lng double"
    )


def exploration_report(
    spark: SparkSession, data_dir: str, city: City = CITY, out_dir: str | None = None
) -> DataFrame:
    """Clean each feed once, write all six reports, and return the row count of each.

    Every report has its own directory in the store. A rerun replaces them all atomically.
    """
    tables = reports.build_reports(read_feeds(spark, data_dir), city)
    store = open_store(spark, out_dir)
    run_concurrently(spark, lambda name: store.replace(name, tables[name]), tables)
    store.commit()
    return union_all(
        store.read(name).selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in tables
    )


def _count_tickets_by(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return reports.aggregate_tickets(read_tickets(spark, data_dir), *by)

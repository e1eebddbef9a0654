"""Intermediate steps between the raw feeds and the feature table, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, nullifzero

from lotwatch.city import CITY, City
from lotwatch.cluster import cached, checkpointed
from lotwatch.feeds import (
    CALLS,
    FEEDS,
    MAILING_COLUMNS,
    MONEY_COLUMNS,
    PERMITS,
    VIOLATIONS,
)
from lotwatch.functions import text
from lotwatch.functions.geo import POINT
from lotwatch.functions.grid import BUILDING
from lotwatch.operators.cleaning import (
    convert_values,
    extract_amounts,
    extract_point,
    with_coordinates,
)
from lotwatch.operators.features import FEATURES, IN_STUDY
from lotwatch.operators.frames import union_all
from lotwatch.operators.incidents import build_incident_points
from lotwatch.operators.reports import fill_missing_codes
from lotwatch.operators.sampling import SEED, sample_rows
from lotwatch.operators.snapping import (
    PLAIN_CENTRE,
    SHIFTED_CENTRE,
    with_candidate_centres,
)
from lotwatch.plans.inputs import (
    LABEL_FEEDS,
    read_buildings,
    read_incidents,
    read_tickets,
)
from lotwatch.sources.tables import read_feed, read_feed_with_row_key, read_feeds


def tickets_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the owner's mailing details and the free text from raw tickets so they can be shared."""
    return read_feed(spark, data_dir, VIOLATIONS).drop(
        "description", "mailing_address", *MAILING_COLUMNS
    )


def record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ID, event time and entry time in a schema common to all feeds."""
    return union_all(
        raw_df.selectExpr(
            *feed.identity, f"{feed.event_time} AS event_time", "recorded_at"
        )
        for feed, raw_df in read_feeds(spark, data_dir).items()
    )


def ticket_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of raw tickets for manual inspection."""
    return sample_rows(
        read_feed_with_row_key(spark, data_dir, VIOLATIONS), "row_key", fraction, seed
    ).drop("row_key")


def ticket_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation code used in reports for each geotagged ticket."""
    return fill_missing_codes(read_tickets(spark, data_dir)).select(
        "ticket_id", "violation_code"
    )


def ticket_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket's six currency columns as numbers."""
    return extract_amounts(
        read_feed(spark, data_dir, VIOLATIONS), MONEY_COLUMNS
    ).select("ticket_id", *MONEY_COLUMNS)


def ticket_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's judgment, the sum of its parseable ``charges``, and the ``unexplained`` difference."""
    charges_sql = " + ".join(
        f"coalesce({name}, 0)" for name in MONEY_COLUMNS if name != "judgment_amt"
    )
    totals = ticket_amounts(spark, data_dir).selectExpr(
        "ticket_id", "judgment_amt", f"{charges_sql} AS charges"
    )
    return totals.withColumn("unexplained", expr("judgment_amt - charges"))


def payment_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geotagged tickets, and those with a judgment above the overall mean, by payment status.

    This takes two passes, so the parsed amounts are cached between them.
    """
    with cached(
        read_tickets(spark, data_dir).select("payment_status", "judgment_amt")
    ) as tickets:
        mean = tickets.agg(avg("judgment_amt")).first()[0]
        above_mean = count_if(col("judgment_amt") > mean).alias("above_mean")
        return checkpointed(
            tickets.groupBy("payment_status").agg(
                count("*").alias("row_count"), above_mean
            )
        )


def call_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each service call's coordinates and rating as numbers."""
    calls = convert_values(
        with_coordinates(read_feed(spark, data_dir, CALLS), CALLS), CALLS
    )
    return calls.selectExpr("call_id", "point_lat AS lat", "point_lng AS lng", "rating")


def calls_with_any_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service calls with a non-null latitude, longitude or rating."""
    return call_numbers(spark, data_dir).dropna(
        how="all", subset=["lat", "lng", "rating"]
    )


def geotagged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation and permit site addresses that appear to contain coordinates."""
    return _read_site_addresses(spark, data_dir).filter(text.is_geotagged("address"))


def address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates from each violation and permit site address, without filtering by bounding box."""
    return extract_point(_read_site_addresses(spark, data_dir), "address").drop(
        "address"
    )


def points_in_box(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return records from all feeds that fall inside the bounding box, with their coordinates."""
    return build_incident_points(read_feeds(spark, data_dir), city.box).select(
        "feed", "record_id", *POINT
    )


def grid_candidates(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return the candidate centres on the plain and shifted grids for each record in the bounding box."""
    names = ("plain_lat", "plain_lng", "shifted_lat", "shifted_lng")
    centres = (
        city.grid.degrees(cell).alias(name)
        for cell, name in zip((*PLAIN_CENTRE, *SHIFTED_CENTRE), names)
    )
    candidates = with_candidate_centres(points_in_box(spark, data_dir, city), city.grid)
    return candidates.select("feed", "record_id", *POINT, *centres)


def snapped_points(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return the original point and snapped centre of each record in the bounding box."""
    records = read_incidents(spark, data_dir, city).withColumns(
        city.grid.building_columns()
    )
    return records.select("feed", "record_id", *POINT, "building_lat", "building_lng")


def study_buildings(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return buildings with a permit, a violation or both. Zero counts are replaced with null."""
    buildings = _nullify_zero_counts(read_buildings(spark, data_dir, city, LABEL_FEEDS))
    return buildings.select(*BUILDING, "demolition_count", "violations_count")


def building_labels(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return each study building's permit count and the label derived from it."""
    return read_buildings(spark, data_dir, city, LABEL_FEEDS).select(
        "building", "demolition_count", "label"
    )


def unfilled_features(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Return the features before nulls are filled, to distinguish missing values from true zeros."""
    buildings = read_buildings(spark, data_dir, city).filter(IN_STUDY)
    return _nullify_zero_counts(buildings).select(
        "building", *FEATURES, "demolition_count"
    )


def features_of_all_buildings(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Return zero-filled features for all buildings, including those that appear only in calls or crimes."""
    return read_buildings(spark, data_dir, city).select("building", *FEATURES).fillna(0)


def _read_site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir, (VIOLATIONS, PERMITS))
    return union_all(
        raw_df.selectExpr(*feed.identity, f"{feed.address} AS address")
        for feed, raw_df in feeds.items()
    )


def _nullify_zero_counts(buildings: DataFrame) -> DataFrame:
    return buildings.withColumns(
        {feed.count_column: nullifzero(feed.count_column) for feed in FEEDS}
    )

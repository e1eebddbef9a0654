"""Cleaning jobs for each feed. Duplicate rows and record IDs are preserved."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.feeds import CALLS, CRIMES, MONEY_COLUMNS, PERMITS
from lotwatch.functions.geo import MAILING_POINT
from lotwatch.operators.cleaning import clean
from lotwatch.plans.inputs import read_tickets
from lotwatch.sources.tables import read_feed


def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geotagged tickets with amounts and site and mailing coordinates, without a bounding box filter."""
    return read_tickets(spark, data_dir).selectExpr(
        "ticket_id",
        "violation_code",
        *MONEY_COLUMNS,
        "point_lat AS violation_lat",
        "point_lng AS violation_lng",
        *MAILING_POINT,
    )


def clean_permits(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return demolition permits whose location text parses to a point in the city's bounding box."""
    return clean(read_feed(spark, data_dir, PERMITS), PERMITS, city.box).selectExpr(
        "permit_id",
        "building_use",
        "contractor",
        "point_lat AS site_lat",
        "point_lng AS site_lng",
    )


def clean_calls(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return service calls in the city's bounding box, with an integer or null rating."""
    return clean(read_feed(spark, data_dir, CALLS), CALLS, city.box).selectExpr(
        "call_id", "issue_type", "point_lat AS lat", "point_lng AS lng", "rating"
    )


def clean_crimes(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return crimes in the city's bounding box. Rows with swapped axes or missing signs are dropped, not repaired."""
    crimes = clean(read_feed(spark, data_dir, CRIMES), CRIMES, city.box)
    return crimes.select("incident_id", "category", "lat", "lon")

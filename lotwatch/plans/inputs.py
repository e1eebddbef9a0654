"""Shared input stages that most jobs read from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import City
from lotwatch.feeds import FEEDS, PERMITS, VIOLATIONS, Feed
from lotwatch.functions.geo import GLOBE
from lotwatch.operators.cleaning import clean
from lotwatch.operators.features import (
    with_building_attributes,
    build_feature_table,
    aggregate_totals,
)
from lotwatch.operators.incidents import build_incidents
from lotwatch.sources.tables import read_feed, read_feeds

# These feeds determine which buildings are in the study and how they are labelled.
LABEL_FEEDS = (VIOLATIONS, PERMITS)


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the violations without filtering to the city's bounding box."""
    return clean(read_feed(spark, data_dir, VIOLATIONS), VIOLATIONS, GLOBE)


def read_incidents(
    spark: SparkSession, data_dir: str, city: City, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read the given feeds' records within the bounding box and assign each to a grid cell."""
    return build_incidents(read_feeds(spark, data_dir, feeds), city)


def read_buildings(
    spark: SparkSession, data_dir: str, city: City, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return every building in the given feeds with its grid cell, name, centre, totals, means and label."""
    return with_building_attributes(
        aggregate_totals(read_incidents(spark, data_dir, city, feeds)), city.grid
    )


def read_features(
    spark: SparkSession, data_dir: str, city: City, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Build the feature table from the given feeds. Aggregates for omitted feeds are 0."""
    return build_feature_table(
        aggregate_totals(read_incidents(spark, data_dir, city, feeds)), city.grid
    )

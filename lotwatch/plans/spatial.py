"""Spatial queries on buildings. Distances are Manhattan distances between centres, in degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lotwatch.city import CITY, City
from lotwatch.cluster import checkpointed
from lotwatch.feeds import CRIMES, FEEDS, PERMITS
from lotwatch.functions.grid import CELL
from lotwatch.operators.features import IN_STUDY
from lotwatch.operators.joins import skew_join
from lotwatch.operators.neighbourhoods import NEIGHBOURHOOD_COLUMNS, with_neighbourhood
from lotwatch.operators.proximity import (
    find_connected_areas,
    find_nearest_neighbour,
    sum_within_radius,
)
from lotwatch.plans.inputs import LABEL_FEEDS, read_buildings


def neighbourhood_counts(
    spark: SparkSession, data_dir: str, city: City = CITY, radius: str = "0.0005"
) -> DataFrame:
    """Count the other buildings, and their records, within ``radius`` of each study building."""
    buildings = read_buildings(spark, data_dir, city).select(
        *CELL, *(feed.count_column for feed in FEEDS)
    )
    counts = with_neighbourhood(
        buildings, "demolition_count > 0", city.grid.cells_within(radius)
    )
    return counts.filter(IN_STUDY).select(
        city.grid.name().alias("building"), *NEIGHBOURHOOD_COLUMNS
    )


def nearest_demolition(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Find each study building's nearest neighbour with a demolition permit, with no distance limit."""
    buildings = read_buildings(spark, data_dir, city, LABEL_FEEDS)
    demolished = read_buildings(spark, data_dir, city, [PERMITS])
    return find_nearest_neighbour(buildings, demolished, city).select(
        city.grid.name().alias("building"),
        col("target").alias("nearest_demolished"),
        city.grid.degrees("distance").alias("distance_degrees"),
    )


def demolition_clusters(
    spark: SparkSession, data_dir: str, city: City = CITY, radius: str = "0.0002"
) -> DataFrame:
    """Cluster buildings with permits into connected components, linking those within ``radius`` of each other."""
    demolished = read_buildings(spark, data_dir, city, [PERMITS]).selectExpr(
        *CELL, "building", "demolition_count", "true AS is_core"
    )
    areas = find_connected_areas(demolished, city.grid.cells_within(radius))
    members = checkpointed(
        areas.selectExpr("building", "area AS cluster_id", "demolition_count")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_buildings"),
        F.sum("demolition_count").alias("cluster_permits"),
    )
    joined = skew_join(
        members, cluster_sizes, ["cluster_id"], weight="cluster_buildings"
    )
    return joined.select(
        "building", "cluster_id", "cluster_buildings", "cluster_permits"
    )


def crime_hotspots(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    radius: str = "0.0003",
    min_crimes: int = 40,
) -> DataFrame:
    """Find hotspots of any shape by density-based clustering (DBSCAN) of buildings with a crime.

    A building is a core point if at least ``min_crimes`` crimes, including its own, fall within ``radius``.
    Connected core points form a hotspot, which also includes any other building within ``radius`` of one.
    """
    radius_cells = city.grid.cells_within(radius)
    buildings = read_buildings(spark, data_dir, city, [CRIMES]).select(
        *CELL, "crimes_count"
    )
    counts = sum_within_radius(buildings, ["crimes_count"], radius_cells).withColumn(
        "building", city.grid.name()
    )
    flagged = counts.selectExpr(
        *CELL,
        "building",
        "crimes_count",
        f"crimes_count_around >= {min_crimes} AS is_core",
    )
    return find_connected_areas(flagged, radius_cells).selectExpr(
        "building", "crimes_count", "is_core", "area AS hotspot"
    )

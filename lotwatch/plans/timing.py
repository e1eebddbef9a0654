"""Analysis of events before and after demolition permits, at day granularity. Undated records are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
)

from lotwatch.city import CITY, City
from lotwatch.cluster import checkpointed
from lotwatch.feeds import CRIMES, PERMITS, Feed
from lotwatch.functions.grid import CELL
from lotwatch.operators.proximity import count_before_and_after
from lotwatch.operators.survival import kaplan_meier
from lotwatch.plans.inputs import LABEL_FEEDS, read_incidents


def time_to_demolition(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days from a building's first ticket to its first permit.

    Buildings without a permit are censored on the latest date across both feeds. Buildings whose first
    permit precedes their first ticket are excluded.
    """
    per_building = _read_dated_incidents(spark, data_dir, city, LABEL_FEEDS).groupBy(
        *CELL
    )
    buildings = checkpointed(
        per_building.agg(
            expr("min(if(is_permit, NULL, day)) AS ticketed"),
            expr("min(if(is_permit, day, NULL)) AS permitted"),
            F.max("day").alias("latest"),
        )
    )
    end_day = coalesce("permitted", buildings.agg(F.max("latest")).scalar())
    durations = buildings.select(
        (end_day - col("ticketed")).alias("days"),
        isnotnull("permitted").alias("is_gone"),
    )
    return kaplan_meier(
        durations.filter("days >= 0"), "days", "is_gone"
    ).withColumnRenamed("events", "demolished")


def crime_after_demolition(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    radius: str = "0.0005",
    ring_radius: str = "0.001",
    days: int = 180,
) -> DataFrame:
    """Count crimes near each building within ``days`` days before and after its first permit.

    Crimes in the outer ring are the control. ``fully_observed`` is true if the crime feed covers both periods.
    """
    permits = (
        _read_dated_incidents(spark, data_dir, city, [PERMITS])
        .groupBy(*CELL)
        .agg(F.min("day").alias("day"))
    )
    crimes = checkpointed(
        _read_dated_incidents(spark, data_dir, city, [CRIMES])
        .groupBy(*CELL, "day")
        .count()
    )
    first_day, last_day = (
        crimes.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    counts = count_before_and_after(
        permits, crimes, *map(city.grid.cells_within, (radius, ring_radius)), days
    )
    return counts.select(
        city.grid.name().alias("building"),
        date_from_unix_date("day").alias("permit_date"),
        "near_before",
        "near_after",
        "ring_before",
        "ring_after",
        coalesce(
            col("day").between(first_day + days, last_day - days), lit(False)
        ).alias("fully_observed"),
    )


def _read_dated_incidents(
    spark: SparkSession, data_dir: str, city: City, feeds: Sequence[Feed]
) -> DataFrame:
    """Read incidents with ``day`` as days since 1970-01-01, dropping day 0, the feeds' sentinel for unknown dates."""
    incidents = read_incidents(spark, data_dir, city, feeds).withColumn(
        "day", expr("unix_date(date(event_time))")
    )
    return incidents.filter("day != 0").select(
        *CELL, "day", (col("feed") == PERMITS.name).alias("is_permit")
    )

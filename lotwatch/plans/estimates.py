"""Fast estimates with known error bounds, for feeds too large to count exactly on every load."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.feeds import FEEDS
from lotwatch.operators import sketches
from lotwatch.operators.frames import fill_missing_groups
from lotwatch.operators.reports import fill_missing_codes
from lotwatch.plans.inputs import read_incidents, read_tickets

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_buildings(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Estimate the distinct building count per feed, plus an ``all`` row across feeds."""
    estimates = sketches.estimate_distinct_buildings(
        read_incidents(spark, data_dir, city), total_name="all"
    )
    return fill_missing_groups(
        estimates, "feed", [*(feed.name for feed in FEEDS), "all"]
    ).fillna(0)


def approx_busy_buildings(
    spark: SparkSession, data_dir: str, city: City = CITY, share: float = 0.001
) -> DataFrame:
    """Find buildings with a disproportionate share of a feed's rows, such as a geocoder's fallback point."""
    heavy_hitters = sketches.find_heavy_hitters(
        read_incidents(spark, data_dir, city), share
    )
    return heavy_hitters.select(
        "feed", city.grid.name().alias("building"), "feed_rows", "approx_count"
    )


def approx_judgment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of judgments per violation code, since outliers skew the mean."""
    tickets = fill_missing_codes(read_tickets(spark, data_dir))
    estimates = sketches.estimate_quantiles(
        tickets, "violation_code", "judgment_amt", QUANTILES
    )
    return estimates.withColumnRenamed("value_count", "judgments")

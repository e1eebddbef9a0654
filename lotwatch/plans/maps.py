"""Jobs that build map marker layers for individual records and density tiles for all records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.feeds import CALLS, CRIMES, PERMITS, VIOLATIONS, Feed
from lotwatch.operators.incidents import build_incident_points
from lotwatch.operators.maps import Layer, build_markers, build_tile_pyramid
from lotwatch.operators.sampling import SEED, sample_rows
from lotwatch.sources.tables import read_feed_with_row_key, read_feeds

# Sampling fraction, marker radius and marker colour for each feed's layer.
LAYERS = {
    VIOLATIONS: Layer(share=0.008, radius="sqrt(fine / 3.1416) / 3", color="blue"),
    PERMITS: Layer(share=1, radius="7", color="black"),
    CALLS: Layer(share=0.05, radius="rating * 2.5", color="white"),
    CRIMES: Layer(share=0.02, radius="10", color="red"),
}
ZOOMS = (1, 2, 3)


def violation_layer(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Return blue markers for a 0.8% sample of violations, with area proportional to the fine."""
    return _layer(spark, data_dir, VIOLATIONS, city, seed)


def permit_layer(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return a black marker for every demolition permit."""
    return _layer(spark, data_dir, PERMITS, city, SEED)


def call_layer(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Return white markers for a 5% sample of service calls, with radius proportional to the rating."""
    return _layer(spark, data_dir, CALLS, city, seed)


def crime_layer(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Return red markers for a 2% sample of crimes."""
    return _layer(spark, data_dir, CRIMES, city, seed)


def density_tiles(
    spark: SparkSession, data_dir: str, city: City = CITY, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Aggregate record counts per feed and total fines into square tiles (0.1, 0.01 and 0.001 degrees by default)."""
    return build_tile_pyramid(
        build_incident_points(read_feeds(spark, data_dir), city.box), zooms
    )


def _layer(
    spark: SparkSession, data_dir: str, feed: Feed, city: City, seed: int
) -> DataFrame:
    # Sample first so that only the sampled rows are parsed.
    sample = sample_rows(
        read_feed_with_row_key(spark, data_dir, feed),
        "row_key",
        LAYERS[feed].share,
        seed,
    )
    return build_markers(build_incident_points({feed: sample}, city.box), LAYERS[feed])

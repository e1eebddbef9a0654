"""Jobs that assign records to buildings and compute per-building aggregates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lower,
    struct,
    trim,
    when,
)

from lotwatch.city import CITY, City
from lotwatch.feeds import CALLS, CRIMES, FEEDS, PERMITS, VIOLATIONS
from lotwatch.functions.geo import GLOBE, MAILING_POINT, POINT, haversine_metres
from lotwatch.functions.grid import BUILDING, CELL
from lotwatch.operators.cleaning import extract_point, with_coordinates, filter_to_box
from lotwatch.operators.features import (
    IN_FORECAST,
    IN_STUDY,
    build_feature_table,
    aggregate_totals,
    aggregate_totals_as_of,
)
from lotwatch.operators.frames import fill_missing_groups
from lotwatch.operators.geocoding import recover_cells
from lotwatch.operators.incidents import build_incident_points
from lotwatch.operators.snapping import snap, snap_at_widths
from lotwatch.operators.summaries import count_values
from lotwatch.plans.inputs import read_buildings, read_features, read_incidents
from lotwatch.sources.tables import read_feed, read_feeds

CUTOFF = datetime(2024, 1, 1)
SWEEP_WIDTHS = ("0.00005", "0.0001", "0.0002", "0.0005", "0.001")


def building_features(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Return the labelled feature table: one null-free row per building with a violation or a permit.

    The label is 1 for a building with a demolition permit. Dates are ignored, and a building without
    violations is included only because of its permit, so use :func:`features_as_of` for forecasting.
    """
    return read_features(spark, data_dir, city)


def features_as_of(
    spark: SparkSession, data_dir: str, city: City = CITY, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the point-in-time feature table as of ``cutoff``, labelled by permits issued on or after it."""
    return build_feature_table(
        aggregate_totals_as_of(read_incidents(spark, data_dir, city), cutoff).filter(
            IN_FORECAST
        ),
        city.grid,
    )


def building_keys(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Map each record in the bounding box to its building, the only join key between the feeds."""
    records = read_incidents(spark, data_dir, city)
    return records.withColumns(city.grid.building_columns()).select(
        "feed", "record_id", *BUILDING
    )


def nearest_centre_keys(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Return each record's building and its true nearest centre, to evaluate switching to ``floor`` rounding."""
    nearest_cols = ("nearest_y", "nearest_x")
    records = snap(
        read_incidents(spark, data_dir, city),
        replace(city.grid, rounding="floor"),
        into=nearest_cols,
    )
    return records.select(
        "feed",
        "record_id",
        city.grid.name().alias("building"),
        city.grid.name(nearest_cols).alias("nearest_building"),
    )


def building_fines(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Count violations per building, with the sum, mean, minimum and maximum of the parseable fines."""
    buildings = read_buildings(spark, data_dir, city, [VIOLATIONS])
    return buildings.select(
        *BUILDING, "violations_count", "fine_sum", "fine_avg", "fine_min", "fine_max"
    )


def building_calls(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Count service calls per building, with the mean, minimum and maximum of the parseable ratings."""
    buildings = read_buildings(spark, data_dir, city, [CALLS])
    return buildings.select(
        *BUILDING, "calls_count", "rating_avg", "rating_min", "rating_max"
    )


def building_permits(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Count demolition permits per building."""
    return read_buildings(spark, data_dir, city, [PERMITS]).select(
        *BUILDING, "demolition_count"
    )


def building_crimes(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Count crimes per building."""
    return read_buildings(spark, data_dir, city, [CRIMES]).select(
        *BUILDING, "crimes_count"
    )


def building_source_counts(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Count records per feed for every building in any feed, and flag buildings in the feature table."""
    count_cols = [feed.count_column for feed in FEEDS]
    return read_buildings(spark, data_dir, city).selectExpr(
        "building", *count_cols, f"({IN_STUDY}) AS in_study"
    )


def grid_width_sweep(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    widths: Sequence[str] = SWEEP_WIDTHS,
) -> DataFrame:
    """Count buildings, demolished buildings, and matched calls and crimes for each grid width.

    Too fine a grid splits one property across several buildings; too coarse a grid merges neighbours.
    """
    points = build_incident_points(read_feeds(spark, data_dir), city.box)
    buildings = aggregate_totals(
        snap_at_widths(points, widths, city.grid.rounding), by=("grid_width", *CELL)
    ).filter(IN_STUDY)
    summary = buildings.groupBy("grid_width").agg(
        count("*").alias("buildings"),
        expr("count_if(demolition_count > 0) AS demolished"),
        expr(
            "count_if(demolition_count > 0 AND violations_count > 0) AS demolished_with_violation"
        ),
        F.sum("calls_count").alias("matched_calls"),
        F.sum("crimes_count").alias("matched_crimes"),
    )
    return fill_missing_groups(summary, "grid_width", widths).fillna(0)


def scattered_addresses(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Find street addresses whose tickets map to multiple buildings, where the grid splits a property.

    ``stray_violations`` counts the tickets outside the address's most frequent building.
    """
    tickets = snap(
        filter_to_box(read_feed(spark, data_dir, VIOLATIONS), VIOLATIONS, city.box),
        city.grid,
    ).selectExpr(
        "violation_street_number AS street_number",
        "upper(trim(violation_street_name)) AS street_name",
        *CELL,
    )
    ticket_counts = count_values(
        tickets.filter("street_number > 0 AND street_name != ''"), *tickets.columns
    )
    addresses = ticket_counts.groupBy("street_number", "street_name").agg(
        count("*").alias("buildings"),
        F.sum("row_count").alias("violations_count"),
        expr("sum(row_count) - max(row_count) AS stray_violations"),
    )
    return addresses.filter("buildings > 1")


def recover_ticket_buildings(
    spark: SparkSession, data_dir: str, city: City = CITY, max_addresses: int = 20
) -> DataFrame:
    """Impute the building for tickets without usable coordinates, by majority vote within their street address.

    A building with more than ``max_addresses`` addresses is treated as an unusable geocoder fallback.
    ``status`` is ``located``, ``recovered``, ``ambiguous`` (no building has a majority) or ``unmatched``.
    """
    tickets = with_coordinates(read_feed(spark, data_dir, VIOLATIONS), VIOLATIONS)
    masked = tickets.withColumns(
        {axis: when(city.box.contains(*POINT), col(axis)) for axis in POINT}
    )
    street_number = col("violation_street_number")
    street_name = lower(trim("violation_street_name"))
    snapped = snap(masked, city.grid).select(
        "ticket_id",
        when(
            (street_number != 0) & (street_name != ""),
            struct(street_number, street_name.alias("street")),
        ).alias("address"),
        when(isnotnull(POINT[0]), struct(*CELL)).alias("cell"),
    )
    recovered = recover_cells(snapped, max_addresses).select("*", "cell.*")
    return recovered.select(
        "ticket_id", "at_fallback", "status", city.grid.name().alias("building")
    )


def owner_distance(
    spark: SparkSession, data_dir: str, city: City = CITY, absentee_metres: int = 1000
) -> DataFrame:
    """Summarise the distance from site to mailing address per building, as an indicator of absentee owners."""
    tickets = filter_to_box(
        read_feed(spark, data_dir, VIOLATIONS), VIOLATIONS, city.box
    )
    distance_metres = when(
        GLOBE.contains(*MAILING_POINT), haversine_metres(*POINT, *MAILING_POINT)
    )
    return (
        extract_point(snap(tickets, city.grid), "mailing_address", MAILING_POINT)
        .withColumn("metres", distance_metres)
        .groupBy(*CELL)
        .agg(
            city.grid.name().alias("building"),
            count("*").alias("violations_count"),
            count("metres").alias("measured_count"),
            expr(f"count_if(metres > {absentee_metres}) AS absentee_count"),
            avg("metres").alias("mean_metres"),
            F.max("metres").alias("max_metres"),
        )
        .drop(*CELL)
    )

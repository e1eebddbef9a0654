"""Jobs that keep stored tables up to date. Each is safe to interrupt at any point and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, year

from lotwatch.city import CITY, City
from lotwatch.feeds import FEEDS, VIOLATIONS, Feed
from lotwatch.functions.grid import CELL
from lotwatch.operators.features import IN_STUDY, aggregate_totals
from lotwatch.operators.incidents import build_incidents
from lotwatch.plans import upkeep
from lotwatch.plans.inputs import read_incidents
from lotwatch.sources.deliveries import Deliveries, LandingSource, open_deliveries
from lotwatch.sources.store import open_store
from lotwatch.sources.tables import resolve_feed_source, read_feed


def merge_ticket_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered violations into a stored table of current tickets, and return that table.

    The first run bootstraps the table from the violations feed; later runs read only new deliveries.
    """
    store = open_store(spark, out_dir)
    deliveries = open_deliveries(spark, data_dir)
    if "tickets" not in store:
        upkeep.merge_tickets(
            store, _read_baseline(spark, data_dir, VIOLATIONS, deliveries)
        )
        store.commit()

    new_records = upkeep.claim_new_records(store, deliveries, [VIOLATIONS])
    upkeep.merge_tickets(store, new_records[VIOLATIONS])
    store.commit()
    return store.read("tickets")


def refresh_building_features(
    spark: SparkSession, data_dir: str, city: City = CITY, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the stored feature table, applying each delivered file exactly once.

    Only the first run reads the four feeds, as the baseline. ``change_kind`` is ``new`` for a building
    missing from the baseline feature table, ``updated`` if a delivery affected it, and ``same`` otherwise.
    """
    store = open_store(spark, out_dir)
    deliveries = open_deliveries(spark, data_dir)
    store.require_settings(city)
    flags = ("in_baseline", "delivered")
    if "totals" not in store:
        baseline = aggregate_totals(
            build_incidents(
                {
                    feed: _read_baseline(spark, data_dir, feed, deliveries)
                    for feed in FEEDS
                },
                city,
            )
        )
        upkeep.add_totals(
            store,
            baseline.selectExpr(
                "*", f"({IN_STUDY}) AS in_baseline", "false AS delivered"
            ),
            flags,
        )
        store.commit()

    new_records = upkeep.claim_new_records(store, deliveries, FEEDS)
    delta = aggregate_totals(build_incidents(new_records, city))
    changed = upkeep.add_totals(
        store, delta.selectExpr("*", "false AS in_baseline", "true AS delivered"), flags
    )
    upkeep.derive_features(store, changed, city.grid, flags)
    store.commit()

    change_kind = expr(
        "CASE WHEN NOT in_baseline THEN 'new' WHEN delivered THEN 'updated' ELSE 'same' END"
    )
    return (
        store.read("features")
        .withColumn("change_kind", change_kind)
        .drop(*CELL, *flags)
    )


def publish_incidents(
    spark: SparkSession, data_dir: str, city: City = CITY, out_dir: str | None = None
) -> DataFrame:
    """Write incidents in the bounding box, partitioned by feed and year, to avoid reparsing, and return counts."""
    incidents = read_incidents(spark, data_dir, city).withColumnsRenamed(
        {"point_lat": "lat", "point_lng": "lng"}
    )
    records = incidents.withColumns(
        {"building": city.grid.name(), "event_year": year("event_time")}
    ).select("record_id", "event_time", "lat", "lng", "building", "feed", "event_year")
    store = open_store(spark, out_dir)
    store.replace("incidents", records, partition_by=["feed", "event_year"])
    store.commit()
    by_partition = store.read("incidents").groupBy("feed", "event_year")
    return by_partition.agg(
        count("*").alias("row_count"), count_distinct("building").alias("buildings")
    )


def _read_baseline(
    spark: SparkSession, data_dir: str, feed: Feed, deliveries: Deliveries
) -> DataFrame:
    """Read the feed's rows from before any delivery. Empty if its only source is its landing directory."""
    raw_df = read_feed(spark, data_dir, feed)
    landing_only = (
        isinstance(deliveries, LandingSource)
        and resolve_feed_source(spark, data_dir, feed) == feed.name
    )
    return raw_df.limit(0) if landing_only else raw_df

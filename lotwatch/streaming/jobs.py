"""Streaming jobs over the feeds. Results are independent of arrival order, batch boundaries and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotwatch.city import CITY, City
from lotwatch.cluster import written
from lotwatch.feeds import CALLS, CRIMES, FEEDS, VIOLATIONS
from lotwatch.functions.grid import CELL
from lotwatch.operators.features import aggregate_totals
from lotwatch.operators.incidents import build_incident_points, build_incidents
from lotwatch.operators.joins import lookup_salted
from lotwatch.operators.maps import TILE, with_tile
from lotwatch.operators.summaries import count_values
from lotwatch.plans import upkeep
from lotwatch.plans.inputs import LABEL_FEEDS, read_buildings
from lotwatch.sources.delimited import read_feed_files
from lotwatch.sources.deliveries import open_deliveries
from lotwatch.sources.store import Store
from lotwatch.sources.tables import create_stream_reader, stream_feeds
from lotwatch.streaming.sinks import DEFAULT_TRIGGER, Pace, Sink

# Each state store partition writes files in every micro-batch, and this small state does not need the default 200.
CRIME_MAP_PARTITIONS = 8


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest delivered files as they arrive, appending each record inside the bounding box with its building."""
    sink = Sink(spark, out_dir, pace, settings=city)
    landing_dir = open_deliveries(spark, data_dir).landing_folder(
        restore_to=f"{sink.folder}/landing"
    )
    # Braces make the path a glob, so a feed's directory does not have to exist when the stream starts.
    feed_streams = {
        feed: read_feed_files(
            create_stream_reader(spark, pace.files_per_batch),
            f"{landing_dir}/{{{feed.name}}}",
            feed,
        )
        for feed in FEEDS
    }
    records = build_incidents(feed_streams, city)
    return sink.append(
        records.select(
            "file_id", "feed", "record_id", city.grid.name().alias("building")
        ),
        "records",
    )


def stream_building_features(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update the labelled feature table from all four feeds."""

    def update_features(store: Store, batch_df: DataFrame) -> None:
        upkeep.derive_features(
            store, upkeep.add_totals(store, aggregate_totals(batch_df)), city.grid
        )

    records = build_incidents(
        stream_feeds(spark, data_dir, FEEDS, pace.files_per_batch), city
    )
    sink = Sink(spark, out_dir, pace, settings=city)
    return (
        sink.update(records.select("feed", *CELL, "fine", "rating"), update_features)
        .read("features")
        .drop(*CELL)
    )


def stream_enrich_calls(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each service call, enriched with its building's violations and permits as of the stream's start."""
    buildings = read_buildings(spark, data_dir, city, LABEL_FEEDS)
    history = written(
        buildings.selectExpr(
            *CELL, "violations_count", "fine_sum", "demolition_count > 0 AS has_permit"
        )
    )
    calls = build_incidents(
        stream_feeds(spark, data_dir, [CALLS], pace.files_per_batch), city
    )
    enriched_df = (
        lookup_salted(
            calls.selectExpr("record_id AS call_id", "rating", *CELL), history, CELL
        )
        .select(
            "call_id",
            city.grid.name().alias("building"),
            "rating",
            "violations_count",
            "fine_sum",
            "has_permit",
        )
        .fillna({"violations_count": 0, "fine_sum": 0.0, "has_permit": False})
    )
    return Sink(spark, out_dir, pace, settings=city).append(enriched_df, "calls")


def stream_crime_density(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    zoom: int = 2,
) -> DataFrame:
    """Maintain crime counts per week and map tile; a late record updates the week of its event time.

    The streaming state holds one count per week and tile, regardless of the number of crimes.
    """
    crimes = build_incident_points(
        stream_feeds(spark, data_dir, [CRIMES], pace.files_per_batch), city.box
    )
    dated_df = crimes.dropna(subset="event_time").withColumn(
        "week_start", expr("trunc(date(event_time), 'week')")
    )
    counts = count_values(
        with_tile(dated_df, zoom), "week_start", *TILE, name="crimes_count"
    )
    sink = Sink(spark, out_dir, pace, settings=(city.box, zoom))
    return sink.update(counts, upkeep.replace_weekly_counts, CRIME_MAP_PARTITIONS).read(
        "crime_map"
    )


def stream_repeat_violations(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    min_tickets: int = 3,
) -> DataFrame:
    """Sessionize each building's tickets with a 30-day gap and return episodes with at least ``min_tickets``.

    Open episodes are included, and a late ticket may merge two episodes.
    """
    violations = build_incidents(
        stream_feeds(spark, data_dir, [VIOLATIONS], pace.files_per_batch), city
    )
    sink = Sink(spark, out_dir, pace, settings=city)
    episodes = sink.update(
        violations.select(*CELL, "record_id", "event_time"), upkeep.add_sightings
    ).read("episodes")
    return episodes.filter(f"tickets >= {min_tickets}").select(
        city.grid.name().alias("building"),
        col("first_time").alias("first_issued_at"),
        col("last_time").alias("last_issued_at"),
        "tickets",
    )

"""Union the feeds into one narrow table of incidents in the bounding box, the source of all per-building data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotwatch.city import City
from lotwatch.feeds import CALLS, VIOLATIONS, Feed, Feeds
from lotwatch.functions import text
from lotwatch.functions.geo import POINT, Box
from lotwatch.operators.cleaning import filter_to_box
from lotwatch.operators.frames import union_all
from lotwatch.operators.snapping import snap


def build_incident_points(feeds: Feeds, box: Box) -> DataFrame:
    """Return one row per record inside the bounding box. Supports batch and streaming input.

    Columns: ``feed``, ``record_id``, ``recorded_at``, ``event_time``, ``point_lat``, ``point_lng``,
    ``fine`` (violations only), ``rating`` (calls only), and ``file_id`` if present in the feeds.
    Columns that a job does not use are pruned, so they are neither read nor parsed.
    """
    return union_all(
        _select_incident_columns(filter_to_box(raw_df, feed, box), feed)
        for feed, raw_df in feeds.items()
    )


def build_incidents(feeds: Feeds, city: City) -> DataFrame:
    """Return :func:`build_incident_points` snapped to buildings, identified by ``cell_y`` and ``cell_x``."""
    return snap(build_incident_points(feeds, city.box), city.grid)


def _select_incident_columns(df: DataFrame, feed: Feed) -> DataFrame:
    fine = (
        text.parse_amount("fine_amt")
        if feed is VIOLATIONS
        else expr("CAST(NULL AS DOUBLE)")
    )
    rating = (
        text.parse_truncated_int("rating")
        if feed is CALLS
        else expr("CAST(NULL AS INT)")
    )
    return df.withColumns({"fine": fine, "rating": rating}).selectExpr(
        *(["file_id"] if "file_id" in df.columns else []),
        *feed.identity,
        "recorded_at",
        f"{feed.event_time} AS event_time",
        *POINT,
        "fine",
        "rating",
    )

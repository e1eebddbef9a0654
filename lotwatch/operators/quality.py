"""Data quality checks that report what cleaning drops or sets to null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, to_json, when

from lotwatch.feeds import Feed
from lotwatch.functions import text
from lotwatch.functions.geo import POINT, Box
from lotwatch.operators.cleaning import with_coordinates
from lotwatch.operators.summaries import count_values


def find_rejected_rows(raw_df: DataFrame, feed: Feed, box: Box) -> DataFrame:
    """Return raw rows that map to no building, with a ``reason``: ``no_geotag``, ``no_point`` or ``outside_box``."""
    is_missing_point = expr(
        " OR ".join(f"{axis} IS NULL OR isnan({axis})" for axis in POINT)
    )
    reason = when(is_missing_point, "no_point").otherwise("outside_box")
    if feed.address:
        reason = when(text.is_geotagged(feed.address), reason).otherwise("no_geotag")
    rejected_df = with_coordinates(raw_df, feed).filter(
        ~box.contains(*POINT).eqNullSafe(True)
    )
    return rejected_df.withColumn("reason", reason).drop(*POINT)


def find_unparseable_values(
    raw_df: DataFrame,
    feed: Feed,
    amount_columns: Sequence[str],
    address_columns: Sequence[str],
) -> DataFrame:
    """Return one row per value containing an amount or coordinates that cannot be parsed."""
    unpivoted_df = raw_df.unpivot(
        feed.record_id, [*amount_columns, *address_columns], "column_name", "raw_text"
    )
    is_address = col("column_name").isin(*address_columns)
    is_unparseable = when(is_address, text.has_unparseable_point("raw_text")).otherwise(
        text.has_unparseable_amount("raw_text")
    )
    return unpivoted_df.filter(is_unparseable).selectExpr(
        *feed.identity, "column_name", "raw_text"
    )


def count_duplicates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row counting a feed's distinct records, additional versions and exact duplicates."""
    row_hash = sha2(
        to_json(
            struct(*feed.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        ),
        256,
    )
    versions = raw_df.groupBy(feed.record_id, row_hash).agg(
        count("*").alias("row_count")
    )
    records = versions.groupBy(feed.record_id).agg(
        count("*").alias("versions"), F.sum("row_count").alias("rows")
    )
    return records.selectExpr(
        f"'{feed.name}' AS feed",
        "count(*) AS records",
        "coalesce(sum(versions - 1), 0) AS further_versions",
        "coalesce(sum(rows - versions), 0) AS exact_copies",
    )


def count_entry_delays(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's rows by the delay, in whole weeks, between the event date and the recorded date."""
    weeks_late = (
        f"floor(datediff(date(recorded_at), date({feed.event_time})) / 7) AS weeks_late"
    )
    return count_values(
        raw_df.selectExpr(f"'{feed.name}' AS feed", weeks_late), "feed", "weeks_late"
    )

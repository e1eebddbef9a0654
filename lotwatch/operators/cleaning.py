"""Parse numeric values and coordinates from raw feed rows. Rows are not deduplicated or repaired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwatch.feeds import CALLS, MONEY_COLUMNS, VIOLATIONS, Feed
from lotwatch.functions import text
from lotwatch.functions.geo import MAILING_POINT, POINT, Axes, Box
from lotwatch.operators.frames import with_columns_no_pushdown


def extract_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse currency strings in ``columns`` into numeric amounts."""
    return df.withColumns({name: text.parse_amount(name) for name in columns})


def extract_point(
    df: DataFrame, address_col: str, output_cols: Axes = POINT
) -> DataFrame:
    """Add latitude and longitude columns parsed from an address."""
    return df.withColumns(dict(zip(output_cols, text.parse_point(address_col))))


def with_coordinates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's coordinates as ``point_lat`` and ``point_lng`` for downstream filtering."""
    if feed.address:
        return with_columns_no_pushdown(
            raw_df, dict(zip(POINT, text.parse_point(feed.address)))
        )
    if feed.columns[feed.coordinates[0]] == "string":
        return with_columns_no_pushdown(
            raw_df, dict(zip(POINT, map(text.number, feed.coordinates)))
        )
    # Numeric columns are free to evaluate twice, and filters on them are pushed down to the scan.
    return raw_df.withColumns(dict(zip(POINT, map(col, feed.coordinates))))


def convert_values(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed-specific columns: amounts and mailing coordinates for tickets, and the rating for calls."""
    if feed is VIOLATIONS:
        return extract_point(
            extract_amounts(df, MONEY_COLUMNS), "mailing_address", MAILING_POINT
        )
    if feed is CALLS:
        return df.withColumn("rating", text.parse_truncated_int("rating"))
    return df


def filter_to_box(raw_df: DataFrame, feed: Feed, bbox: Box) -> DataFrame:
    """Add coordinates to the raw rows and keep those inside the bounding box."""
    return with_coordinates(raw_df, feed).filter(bbox.contains(*POINT))


def flag_clean_rows(raw_df: DataFrame, feed: Feed, bbox: Box) -> DataFrame:
    """Parse every row and add an ``is_clean`` flag indicating whether it passes validation.

    Tickets only need a geotag, because the owner and fee reports also cover sites outside the city.
    All other records need coordinates inside the bounding box.
    """
    if feed is VIOLATIONS:
        df = extract_point(raw_df, feed.address)
        is_clean = text.is_geotagged(feed.address)
    else:
        df = with_coordinates(raw_df, feed)
        is_clean = bbox.contains(*POINT)
    return convert_values(df, feed).withColumn("is_clean", is_clean)


def clean(raw_df: DataFrame, feed: Feed, bbox: Box) -> DataFrame:
    """Return the rows that :func:`flag_clean_rows` marks as clean."""
    return flag_clean_rows(raw_df, feed, bbox).filter("is_clean").drop("is_clean")

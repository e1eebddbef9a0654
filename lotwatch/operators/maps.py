"""Build tables for map rendering: per-record markers and aggregated tiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lotwatch.feeds import FEEDS
from lotwatch.functions.geo import POINT, Axes, tile_index
from lotwatch.operators.features import combine_totals, aggregate_totals

TILE = ("tile_y", "tile_x")


@dataclass(frozen=True)
class Layer:
    """Display settings for a feed: the ``share`` of records shown, marker ``radius`` (SQL expression) and ``color``."""

    share: float
    radius: str
    color: str


def build_markers(incident_points: DataFrame, layer: Layer) -> DataFrame:
    """Return one marker per row: ``lat``, ``lng``, ``radius`` (0 if null) and ``color``."""
    styled_points = incident_points.withColumn("color", lit(layer.color))
    return styled_points.selectExpr(
        "point_lat AS lat",
        "point_lng AS lng",
        f"coalesce({layer.radius}, 0D) AS radius",
        "color",
    )


def with_tile(points: DataFrame, zoom: int, point_columns: Axes = POINT) -> DataFrame:
    """Add ``tile_y`` and ``tile_x`` indices for square tiles of ``10 ** -zoom`` degrees."""
    return points.withColumns(
        {
            tile_column: tile_index(axis, zoom)
            for tile_column, axis in zip(TILE, point_columns)
        }
    )


def build_tile_pyramid(incident_points: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Aggregate feed counts and total fines per tile. Lower zoom levels are rolled up from the highest."""
    max_zoom = max(zooms)
    zoom_spans = ", ".join(f"{zoom}, {10 ** (max_zoom - zoom)}" for zoom in zooms)
    tiles = (
        aggregate_totals(with_tile(incident_points, max_zoom), by=TILE)
        .selectExpr("*", f"explode(map({zoom_spans})) AS (zoom, span)")
        .withColumns({axis: expr(f"floor({axis} / span)") for axis in TILE})
    )
    count_columns = [feed.count_column for feed in FEEDS]
    return (
        combine_totals(tiles, by=("zoom", *TILE))
        .select("zoom", *TILE, *count_columns, "fine_sum")
        .fillna(0, "fine_sum")
    )

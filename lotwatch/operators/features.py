"""Aggregate incidents into one labelled feature row per building.

All feeds go through one aggregation instead of being aggregated separately and joined. This takes a
single shuffle, and partial aggregation reduces a skewed building to one row per task beforehand.
Totals store sums and counts rather than means, so later batches can be merged in incrementally.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from lotwatch.feeds import FEEDS, PERMITS
from lotwatch.functions.grid import CELL, Grid

# The model's input columns, in feature vector order.
FEATURES = (
    "building_lat",
    "building_lng",
    "violations_count",
    "fine_sum",
    "fine_avg",
    "fine_min",
    "fine_max",
    "calls_count",
    "rating_avg",
    "rating_min",
    "rating_max",
    "crimes_count",
)

# Calls and crimes are often geocoded to the street, so on their own they do not identify a building.
IN_STUDY = "violations_count > 0 OR demolition_count > 0"

# Buildings eligible for a forecast. Neither their features nor their inclusion leaks the label.
IN_FORECAST = "violations_count > 0 AND NOT earlier_permit"

# Maps each total to its aggregate expression over incidents and the function that merges partial results.
_TOTAL_AGGREGATIONS = {
    **{feed.count_column: (f"count_if(feed = '{feed.name}')", "sum") for feed in FEEDS},
    "fine_count": ("count(fine)", "sum"),
    "fine_sum": ("sum(fine)", "sum"),
    "fine_min": ("min(fine)", "min"),
    "fine_max": ("max(fine)", "max"),
    "rating_count": ("count(rating)", "sum"),
    "rating_sum": ("sum(rating)", "sum"),
    "rating_min": ("min(rating)", "min"),
    "rating_max": ("max(rating)", "max"),
}


def aggregate_totals(
    incidents: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = CELL
) -> DataFrame:
    """Compute per-feed counts, fine and rating totals, and ``extra_aggs`` per key (building by default)."""
    return incidents.groupBy(*by).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, (expr, _) in _TOTAL_AGGREGATIONS.items()
        ),
        *extra_aggs,
    )


def combine_totals(
    partial_totals: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = CELL
) -> DataFrame:
    """Merge partial results of :func:`aggregate_totals`, as if their incidents had been aggregated together."""
    merge_exprs = (
        F.expr(f"{merge_fn}({name}) AS {name}")
        for name, (_, merge_fn) in _TOTAL_AGGREGATIONS.items()
    )
    return partial_totals.groupBy(*by).agg(*merge_exprs, *extra_aggs)


def with_building_attributes(building_totals: DataFrame, grid: Grid) -> DataFrame:
    """Add each building's name, centre, averages and label. An average over no values is null."""
    return building_totals.withColumns(
        {
            **grid.building_columns(),
            "fine_avg": try_divide("fine_sum", "fine_count"),
            "rating_avg": try_divide("rating_sum", "rating_count"),
            "label": F.expr("if(demolition_count > 0, 1D, 0D)"),
        }
    )


def build_feature_table(
    building_totals: DataFrame, grid: Grid, *extra_cols: str
) -> DataFrame:
    """Return one feature row per building with a violation or a permit, filling null features with 0."""
    buildings = with_building_attributes(building_totals.filter(IN_STUDY), grid)
    return buildings.select(
        "building", *FEATURES[:2], "label", *FEATURES[2:], *extra_cols
    ).fillna(0, FEATURES[2:])


def aggregate_totals_as_of(incidents: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate incidents that both occurred and were recorded before ``cutoff``, plus permits of any date.

    ``earlier_permit`` indicates whether a permit was issued before the cutoff. Undated records are ignored.
    """
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'"
    is_permit = f"feed = '{PERMITS.name}'"
    is_before_cutoff = f"event_time < {cutoff_sql} AND recorded_at < {cutoff_sql}"
    filtered = incidents.filter(
        f"if({is_permit}, event_time IS NOT NULL, {is_before_cutoff})"
    )
    return aggregate_totals(
        filtered,
        F.expr(f"bool_or({is_permit} AND event_time < {cutoff_sql}) AS earlier_permit"),
    )

"""Neighbourhood features, aggregated from the records of nearby buildings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotwatch.operators.proximity import sum_within_radius

NEIGHBOURHOOD_COLUMNS = (
    "neighbours",
    "near_demolished",
    "near_violations",
    "near_calls",
    "near_crimes",
)


def with_neighbourhood(
    building_totals: DataFrame, is_demolished: str, radius: int
) -> DataFrame:
    """Add the ``NEIGHBOURHOOD_COLUMNS`` counts, summed over the other buildings within ``radius``.

    A building is a neighbour if it has a violation, a call or a crime, or meets the SQL condition ``is_demolished``.
    """
    measures = {
        "neighbours": expr(
            f"bigint({is_demolished} OR violations_count + calls_count + crimes_count > 0)"
        ),
        "near_demolished": expr(f"bigint({is_demolished})"),
        "near_violations": col("violations_count"),
        "near_calls": col("calls_count"),
        "near_crimes": col("crimes_count"),
    }
    radius_sums = sum_within_radius(
        building_totals.withColumns(measures), NEIGHBOURHOOD_COLUMNS, radius
    )
    return radius_sums.selectExpr(
        *building_totals.columns,
        *(f"{name}_around - {name} AS {name}" for name in NEIGHBOURHOOD_COLUMNS),
    )

"""Descriptive statistics over multiple numeric columns of a null-free table."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    stddev_samp,
)

from lotwatch.cluster import checkpointed
from lotwatch.operators.joins import skew_join
from lotwatch.operators.ordering import running_totals
from lotwatch.operators.summaries import count_values


def unpivot_features(df: DataFrame, features: Sequence[str], keep: str) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``value`` as a double and the ``keep`` column."""
    doubles = df.selectExpr(
        keep, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return doubles.unpivot(keep, list(features), "feature", "value")


def profile_features(df: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Compute the row count, zero count, mean, sample standard deviation, min and max per group and feature."""
    values = unpivot_features(df, features, by)
    return values.groupBy(by, "feature").agg(
        count("*").alias("row_count"),
        expr("count_if(value = 0) AS zero_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation for every pair of columns; null if either column is constant."""
    # Centred ranks have mean 0, so one row with the sums of their products gives every coefficient.
    # Each entry holds a pair of column names and the array indices of the sums for a*b, a*a and b*b.
    pairs = list(combinations_with_replacement(columns, 2))
    products = ", ".join(f"sum(`{a}` * `{b}`)" for a, b in pairs)
    entries = ", ".join(
        f"('{a}', '{b}', {pairs.index((a, b))}, {pairs.index((a, a))}, {pairs.index((b, b))})"
        for a, b in combinations(columns, 2)
    )
    denominator = "sqrt(products[aa] * products[bb])"
    return (
        _centred_ranks(df, columns)
        .selectExpr(f"array({products}) AS products")
        .selectExpr(
            "products", f"inline(array({entries})) AS (column_a, column_b, ab, aa, bb)"
        )
        .selectExpr(
            "column_a",
            "column_b",
            f"if({denominator} > 0, greatest(-1D, least(1D, products[ab] / {denominator})), NULL) AS correlation",
        )
    )


def _centred_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's rank within its column, minus the mean rank. Ties get their average rank.

    Only distinct values are ranked, which avoids sorting the many rows that share a value.
    """
    indexed = checkpointed(
        df.select(monotonically_increasing_id().alias("row"), *columns)
    )
    values = indexed.select(
        "row", posexplode(array(*columns)).alias("position", "value")
    )
    value_counts = count_values(values, "position", "value", name="tied")
    ranks = running_totals(
        value_counts, [asc("value")], {"last": "tied"}, by=["position"]
    )
    ranks = ranks.withColumn(
        "rank", expr(f"last - (tied + {indexed.count()}) / 2")
    ).drop("last")
    ranked = skew_join(
        values, checkpointed(ranks), ["position", "value"], weight="tied"
    )
    pivot_exprs = (
        expr(f"sum(if(position = {i}, rank, 0)) AS `{name}`")
        for i, name in enumerate(columns)
    )
    return ranked.groupBy("row").agg(*pivot_exprs)

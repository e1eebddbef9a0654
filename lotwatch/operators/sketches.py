"""Approximate aggregations using fixed-size sketches, which avoid shuffling one row per building."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from lotwatch.functions.grid import pack_cell_key, unpack_cell_key

# Every scan task builds a sketch. Pre-merging them into this many buckets keeps a single task from
# having to fetch them all.
MERGE_BUCKETS = 256

# 2 ** 15 registers give a standard error of 0.6%.
HLL_REGISTER_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_distinct_buildings(incidents: DataFrame, total_name: str) -> DataFrame:
    """Return exact row counts and approximate building counts per feed, plus a total labelled ``total_name``."""
    partial_sketches = _build_partial_sketches(
        incidents, f"hll_sketch_agg(key, {HLL_REGISTER_BITS})"
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_buildings")
    return (
        partial_sketches.rollup("feed")
        .agg(F.sum("row_count").alias("row_count"), estimate)
        .fillna(total_name, "feed")
    )


def find_heavy_hitters(incidents: DataFrame, share: float) -> DataFrame:
    """Return all cells with at least ``share`` of their feed's rows, and none with less than ``share / 2``.

    A frequent-items sketch of ``14 / share`` entries overcounts by at most a quarter of ``share``
    and never undercounts, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    max_items_tracked = int(14 / share)
    k = int(2 / share)
    partial_sketches = _build_partial_sketches(
        incidents, f"approx_top_k_accumulate(key, {max_items_tracked})"
    )
    return (
        partial_sketches.groupBy("feed")
        .agg(
            F.sum("row_count").alias("feed_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "feed",
            "feed_rows",
            f"inline(approx_top_k_estimate(sketch, {k})) AS (key, approx_count)",
        )
        .filter(f"approx_count >= {0.75 * share}D * feed_rows")
        .withColumns(unpack_cell_key("key"))
        .drop("key")
    )


def estimate_quantiles(
    df: DataFrame, by: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the approximate ``quantiles`` for each group with a non-null value."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        df.groupBy(by)
        .agg(count(value_col).alias("value_count"), estimates.alias("estimates"))
        .filter("value_count > 0")
        .selectExpr(
            by,
            "value_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def _build_partial_sketches(incidents: DataFrame, sketch_sql: str) -> DataFrame:
    keyed = incidents.select(
        "feed",
        pack_cell_key().alias("key"),
        expr(f"spark_partition_id() % {MERGE_BUCKETS} AS lot"),
    )
    return keyed.groupBy("feed", "lot").agg(
        count("*").alias("row_count"), expr(f"{sketch_sql} AS sketch")
    )

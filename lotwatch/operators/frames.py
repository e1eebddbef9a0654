"""Utilities for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so that later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into every
    comparison, which makes a bounding box filter on a parsed address five times slower. It does not push
    a filter below the generator that produces its input, so the columns are emitted by a one-row generator.
    """
    # Compute the values in a projection, since only projections get common subexpression elimination.
    computed_df = df.withColumn("_costly", struct(*columns.values())).drop(*columns)
    return computed_df.selectExpr(
        "*", f"inline(array(_costly)) AS ({', '.join(columns)})"
    ).drop("_costly")


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Missing keys become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table({name: [row.get(name) for row in rows] for name in struct_type.names}),
        struct_type,
    )


def fill_missing_groups(
    summary_df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Left join the summary onto the expected ``values`` of ``column``, giving missing groups a row of nulls."""
    expected_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
    return expected_df.join(summary_df, column, "left")

"""Frequency tables and rankings for exploratory analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, grouping_id, row_number

from lotwatch.cluster import checkpointed


def count_values(df: DataFrame, *by: str, name: str = "row_count") -> DataFrame:
    """Count rows per distinct value of the ``by`` columns, including nulls."""
    return df.groupBy(*by).agg(count("*").alias(name))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *agg_exprs: Column
) -> list[DataFrame]:
    """Compute ``df.groupBy(grouping_set).agg(*agg_exprs)`` for each grouping set in a single pass.

    Only the aggregates are checkpointed, which takes far less space than caching the input.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    aggregated = checkpointed(
        df.groupingSets(grouping_sets, *keys).agg(
            grouping_id().alias("_grouping"), *agg_exprs
        )
    )

    def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
        # The grouping ID has one bit per key, set if the key is not in the grouping set.
        bits = "".join("0" if key in grouping_set else "1" for key in keys)
        return aggregated.filter(f"_grouping = {int(bits, 2)}").drop(
            "_grouping", *(set(keys) - set(grouping_set))
        )

    return [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )

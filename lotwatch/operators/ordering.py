"""Global running totals and row numbers, computed without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lotwatch.cluster import checkpointed
from lotwatch.operators.frames import create_small_df


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_columns: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running totals. ``sum_columns`` maps each output name to the column to sum.

    Rows are range partitioned by ``order_by``. Each partition is summed independently and then offset
    by the totals of the preceding partitions, which take one row per partition. ``order_by`` should be
    unique within each group, and the ``by`` columns must not be null.
    """
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitions.
    partitioned_df = checkpointed(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partition_keys = [*by, "_range"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    offsets = offsets.withColumns(
        {name: F.sum(name).over(offset_window) for name in sum_columns}
    ).fillna(0, list(sum_columns))

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(column).over(running_window) + col(name)
        for name, column in sum_columns.items()
    }
    return (
        partitioned_df.join(offsets, partition_keys, "left")
        .withColumns(totals)
        .drop("_range")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1.

    Rows are shuffled once into sorted range partitions, which are numbered independently. A per-partition
    offset then closes the gaps, so only one row per partition is collected and broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        "_range": spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    indexed_df = checkpointed(partitioned_df.withColumns(id_exprs))
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [
        {"_range": partition_id, "_shift": start - min_id}
        for (partition_id, min_id, _), start in zip(partition_stats, start_numbers)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined_df.withColumn(output_column, col(output_column) + col("_shift")).drop(
        "_range", "_shift"
    )

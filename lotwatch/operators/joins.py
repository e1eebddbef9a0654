"""Join skewed data to lookup tables that have one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, lit, pmod, sequence

# Maximum number of rows that each join strategy will broadcast.
MAX_HOT_KEYS = 20_000
BROADCAST_ROWS = 2_000_000

# Number of tasks across which a salted join spreads the rows of one key.
NUM_SALTS = 16


def broadcast_if_small(
    table: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``broadcast_rows`` rows. Triggers a count."""
    return broadcast(table) if table.count() <= broadcast_rows else table


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``rows`` to ``table``, whose ``weight`` column holds each key's row count in ``rows``.

    The top ``hot_keys`` entries by weight are broadcast, so their rows are not shuffled. Each remaining
    key accounts for at most ``1 / hot_keys`` of the rows and goes through a shuffle join.
    Both inputs are read twice and should be checkpointed.
    """
    keys = list(keys)
    hot_keys_df = broadcast(table.orderBy(desc(weight), *keys).limit(hot_keys))
    return rows.join(hot_keys_df, keys).unionByName(
        rows.join(hot_keys_df, keys, "left_anti").join(table, keys, "left")
    )


def lookup_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``rows`` to a narrow ``table`` when the hot keys are unknown, as in a stream.

    The table is counted, and broadcast if it has at most ``broadcast_rows`` rows. Otherwise it is
    replicated once per salt, and each input row is salted with a hash of its columns.
    """
    if table.count() <= broadcast_rows:
        return rows.join(broadcast(table), list(keys), "left")
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(NUM_SALTS)))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], "left").drop("_salt")

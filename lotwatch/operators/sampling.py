"""Deterministic sampling based on a hash of each row's key.

Spark's seeded sampling depends on partitioning and row order, so a task that is recomputed
after a shuffle can put a row on both sides of a split. Hashing the key avoids this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 0


def uniform_by_key(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)


def sample_rows(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample keys with probability ``fraction``, keeping all rows of each sampled key."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}.")
    return df.filter(uniform_by_key(key, "sample", seed) < fraction)

"""Deduplicate amended and replayed records to their latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct


def get_latest_versions(
    versions: DataFrame, key_col: str, precedence_cols: Sequence[str]
) -> DataFrame:
    """Return ``precedence_cols`` of the latest version per non-null key, comparing those columns in order.

    Nulls sort lowest. Taking a max makes the result independent of arrival order and duplicates,
    and lets each task pre-aggregate its versions before the shuffle.
    """
    keyed = versions.filter(isnotnull(key_col))
    return (
        keyed.groupBy(key_col)
        .agg(F.max(struct(*precedence_cols)).alias("latest"))
        .select(key_col, "latest.*")
    )

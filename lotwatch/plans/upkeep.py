"""Incremental updates to a store's tables, shared by batch and streaming jobs.

Each function reads and rewrites only the rows whose keys are affected by the new records. None of them
commits, so a job can publish all its changes together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from lotwatch.feeds import Feed, Feeds
from lotwatch.functions.grid import CELL, Grid
from lotwatch.operators import episodes
from lotwatch.operators.features import combine_totals, build_feature_table
from lotwatch.operators.maps import TILE
from lotwatch.operators.versions import get_latest_versions
from lotwatch.sources.deliveries import Deliveries, filter_by_feeds, parse_texts
from lotwatch.sources.store import Store

# Sort key for ticket versions. The version with the highest key is the current one.
TICKET_PRECEDENCE = (
    "recorded_at",
    "judgment_amt",
    "fine_amt",
    "payment_status",
    "violation_address",
)

# Pushdown predicates use an IN list for up to this many values, and a min/max range beyond that.
MAX_IN_LIST_SIZE = 1000


def claim_new_records(
    store: Store, deliveries: Deliveries, feeds: Sequence[Feed]
) -> Feeds:
    """Return records from files not yet applied to the store, and register those files in ``applied_files``."""
    join_keys = ["feed", "file_id"]
    files = filter_by_feeds(deliveries.files(), feeds)
    is_first_run = "applied_files" not in store
    unapplied = (
        files
        if is_first_run
        else files.join(store.read("applied_files"), join_keys, "left_anti")
    )
    claimed = store.append("applied_files", unapplied)
    texts = (
        deliveries.texts()
        if is_first_run
        else deliveries.texts().filter(_build_pushdown_predicate(claimed, "file_id"))
    )
    return parse_texts(texts.join(claimed, join_keys, "left_semi"), feeds)


def merge_tickets(store: Store, versions: DataFrame) -> None:
    """Upsert raw violations into ``tickets``. An older version never replaces a newer one."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_versions(df, "ticket_id", TICKET_PRECEDENCE)

    _merge(store, "tickets", deduplicate(versions), ["ticket_id"], deduplicate)


def add_totals(
    store: Store, new_totals: DataFrame, flags: Sequence[str] = ()
) -> DataFrame:
    """Add ``new_totals`` to the stored per-building ``totals`` and return the updated rows.

    Totals are also kept for buildings outside the study, since a later ticket may add them to it.
    ``flags`` names extra boolean columns that are merged with OR, so they stay true once set.
    """
    flag_aggs = [bool_or(flag).alias(flag) for flag in flags]
    return _merge(
        store, "totals", new_totals, CELL, lambda df: combine_totals(df, *flag_aggs)
    )


def derive_features(
    store: Store, updated_totals: DataFrame, grid: Grid, flags: Sequence[str] = ()
) -> None:
    """Refresh ``features`` from ``updated_totals``, or build it from all ``totals`` if it does not exist."""
    totals = updated_totals if "features" in store else store.read("totals")
    store.upsert("features", build_feature_table(totals, grid, *CELL, *flags), CELL)


def add_sightings(store: Store, violations: DataFrame) -> None:
    """Merge violation incidents into the stored ``episodes``.

    Historical ``sightings`` rows are reprocessed only for tickets in the incoming batch.
    """
    existing = store.read("sightings") if "sightings" in store else None
    incoming = store.append(
        "sightings",
        episodes.get_ticket_periods(violations).sortWithinPartitions("record_id"),
    )
    if existing is None:
        deltas = episodes.count_period_tickets(incoming)
    else:
        deltas = episodes.compute_count_deltas(
            existing.filter(_build_pushdown_predicate(incoming, "record_id")), incoming
        )
    updated_tallies = _merge(store, "tallies", deltas, CELL, episodes.sum_tallies)
    store.upsert("episodes", episodes.build_episodes(updated_tallies), CELL)


def replace_weekly_counts(store: Store, counts: DataFrame) -> None:
    """Upsert ``crimes_count`` values into ``crime_map``, keyed by week and tile."""
    store.upsert("crime_map", counts, ["week_start", *TILE])


def _merge(
    store: Store,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Combine ``changes`` with the stored rows that match on ``keys``, then upsert and return the result."""
    if table in store:
        changes = store.stage(table, changes)
        existing = (
            store.read(table)
            .filter(_build_pushdown_predicate(changes, keys[0]))
            .join(changes, list(keys), "left_semi")
        )
        changes = combine(existing.unionByName(changes))
    return store.upsert(table, changes, keys)


def _build_pushdown_predicate(df: DataFrame, column: str) -> str:
    """Build a data-skipping predicate covering all non-null values of a numeric column. It may match others too."""
    values = [
        str(value) for (value,) in df.select(column).dropna().take(MAX_IN_LIST_SIZE + 1)
    ]
    if len(values) <= MAX_IN_LIST_SIZE:
        return f"{column} IN ({', '.join(values)})" if values else "false"
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return f"{column} BETWEEN {min_value} AND {max_value}"

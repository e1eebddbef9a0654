"""Sessionise each building's tickets into episodes, in which consecutive tickets are at most ``GAP_DAYS`` apart.

The data can be skewed: one building's episode may hold a large share of all tickets, so its rows are
never sorted or gathered in one partition. Instead, time is bucketed into periods of ``GAP_DAYS``. A
period cannot contain an episode boundary, so only its first and last timestamps matter. Tickets are
counted by period and by the previous period they appeared in, which is enough to derive the distinct
ticket count for any range of consecutive periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, negative

from lotwatch.functions.grid import CELL

GAP_DAYS = 30

TICKET_KEYS = (*CELL, "record_id")
_COUNT_KEYS = (*CELL, "period", "previous_period")


def get_ticket_periods(violations: DataFrame) -> DataFrame:
    """Aggregate dated incidents to one row per building, ticket and period."""
    dated = violations.filter("event_time IS NOT NULL").selectExpr(
        *TICKET_KEYS,
        f"floor(unix_date(date(event_time)) / {GAP_DAYS}) AS period",
        "event_time AS first_time",
        "event_time AS last_time",
    )
    return _aggregate_time_span(dated, (*TICKET_KEYS, "period"))


def count_period_tickets(ticket_periods: DataFrame) -> DataFrame:
    """Count ``tickets`` per building, period and previous period. The input may contain duplicates."""
    # Partitioning by ticket lets the deduplication and the window share a single shuffle.
    previous_period = lag("period").over(
        Window.partitionBy(*TICKET_KEYS).orderBy("period")
    )
    with_previous = _aggregate_time_span(
        ticket_periods.repartition(*TICKET_KEYS), (*TICKET_KEYS, "period")
    ).withColumn("previous_period", previous_period)
    return _aggregate_time_span(
        with_previous, _COUNT_KEYS, count("record_id").alias("tickets")
    )


def compute_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the count deltas from merging ``incoming`` ticket periods into the ``existing`` ones."""
    affected = existing.join(incoming, list(TICKET_KEYS), "left_semi")
    retractions = count_period_tickets(affected).withColumn(
        "tickets", negative("tickets")
    )
    return sum_tallies(
        retractions.unionByName(count_period_tickets(affected.unionByName(incoming)))
    )


def sum_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the ticket counts by building, period and previous period."""
    return _aggregate_time_span(tallies, _COUNT_KEYS, F.sum("tickets").alias("tickets"))


def build_episodes(tallies: DataFrame) -> DataFrame:
    """Return ``first_time``, ``last_time`` and the distinct ``tickets`` count per building and episode."""
    window = Window.partitionBy(*CELL).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_period = expr(
        f"if(first_time - latest_before <= INTERVAL {GAP_DAYS} DAYS, NULL, period)"
    )
    with_previous_end = tallies.withColumn("latest_before", previous_end)
    sessionised = with_previous_end.withColumn(
        "start", F.max(start_period).over(window)
    )
    # Exclude tickets already counted in an earlier period of the same episode.
    distinct_tickets = expr("sum(if(previous_period >= start, 0, tickets)) AS tickets")
    return _aggregate_time_span(sessionised, (*CELL, "start"), distinct_tickets).drop(
        "start"
    )


def _aggregate_time_span(
    df: DataFrame, by: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*by).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *extra_aggs,
    )

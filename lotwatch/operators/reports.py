"""Standard reports on the cleaned feeds.

Each report takes pre-aggregated row counts, grouped by the columns it reports on. It can therefore be
built on its own, or by :func:`build_reports`, which computes the aggregates for all reports in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, count, desc, when

from lotwatch.city import City
from lotwatch.cluster import checkpointed
from lotwatch.feeds import CALLS, MAILING_COLUMNS, VIOLATIONS, Feeds
from lotwatch.functions.geo import POINT
from lotwatch.functions.grid import CELL, Grid
from lotwatch.operators.cleaning import flag_clean_rows
from lotwatch.operators.frames import union_all
from lotwatch.operators.snapping import snap
from lotwatch.operators.summaries import count_values, aggregate_grouping_sets, top_k

# Default for missing violation codes, number of street numbers to rank, and minimum judgments to be ranked.
UNKNOWN_CODE = "unknown"
RANKED_STREET_NUMBERS = 200
MIN_JUDGMENTS = 6

FEE_TOTALS = {
    "fine_total": "fine_amt",
    "admin_fee_total": "admin_fee",
    "state_fee_total": "state_fee",
    "late_fee_total": "late_fee",
    "clean_up_total": "clean_up_cost",
    "judgment_total": "judgment_amt",
}


def build_reports(feeds: Feeds, city: City) -> dict[str, DataFrame]:
    """Build the six exploratory reports, keyed by name. Each feed is read and cleaned only once."""
    flagged_feeds = {
        feed: flag_clean_rows(raw_df, feed, city.box) for feed, raw_df in feeds.items()
    }
    in_box_point = {axis: when(city.box.contains(*POINT), col(axis)) for axis in POINT}
    violations = snap(flagged_feeds[VIOLATIONS].withColumns(in_box_point), city.grid)
    dimensions = [
        MAILING_COLUMNS,
        ("violation_code",),
        ("violation_street_number",),
        CELL,
    ]
    grouping_sets = [("is_clean", *columns) for columns in dimensions]
    by_mailing, by_code, by_number, by_cell = aggregate_grouping_sets(
        violations, grouping_sets, *_ticket_measures()
    )
    by_rating = checkpointed(count_values(flagged_feeds[CALLS], "is_clean", "rating"))
    return {
        "source_row_counts": row_counts(
            {**flagged_feeds, VIOLATIONS: by_code, CALLS: by_rating}
        ),
        "mailing_frequencies": mailing_frequencies(by_mailing.filter("is_clean")),
        "violation_code_counts": code_counts(by_code.filter("is_clean")),
        "top_street_numbers": top_street_numbers(by_number.filter("is_clean")),
        "rating_histogram": rating_histogram(by_rating.filter("is_clean")),
        "violations_per_building": tickets_per_building(
            by_cell.dropna(subset=CELL), city.grid
        ),
    }


def aggregate_tickets(tickets: DataFrame, *by: str) -> DataFrame:
    """Compute ``row_count``, the number of non-null ``judgments`` and ``mean_judgment`` per group."""
    return tickets.groupBy(*by).agg(*_ticket_measures())


def row_counts(flagged_feeds: Feeds) -> DataFrame:
    """Count total and ``is_clean`` rows per feed, including empty feeds. Accepts rows or pre-aggregated counts."""

    def count_feed_rows(feed_name: str, df: DataFrame) -> DataFrame:
        weight = "row_count" if "row_count" in df.columns else "1"
        return df.selectExpr(
            f"'{feed_name}' AS feed",
            f"sum({weight}) AS raw_rows",
            f"sum(if(is_clean, {weight}, 0)) AS clean_rows",
        )

    return union_all(
        count_feed_rows(feed.name, df) for feed, df in flagged_feeds.items()
    ).fillna(0)


def mailing_frequencies(by_mailing: DataFrame) -> DataFrame:
    """Count tickets per mailing state, per city and per ZIP code, without normalising the values."""
    unpivoted_df = by_mailing.unpivot(
        "row_count", list(MAILING_COLUMNS), "column_name", "column_value"
    )
    return _roll_up_counts(unpivoted_df, "column_name", "column_value")


def fill_missing_codes(tickets: DataFrame) -> DataFrame:
    """Replace null violation codes with ``UNKNOWN_CODE``, the placeholder that clerks also use."""
    return tickets.fillna(UNKNOWN_CODE, "violation_code")


def code_counts(by_code: DataFrame) -> DataFrame:
    """Count tickets per violation code."""
    return _roll_up_counts(fill_missing_codes(by_code), "violation_code")


def mean_judgments(by_number: DataFrame) -> DataFrame:
    """Return the mean judgment, across all streets, of each street number with at least ``MIN_JUDGMENTS`` judgments."""
    return by_number.filter(f"judgments >= {MIN_JUDGMENTS}").select(
        "violation_street_number", "mean_judgment"
    )


def top_street_numbers(by_number: DataFrame) -> DataFrame:
    """Return the top street numbers from :func:`mean_judgments`. Ties go to the lower number."""
    order_by = [desc("mean_judgment"), asc_nulls_first("violation_street_number")]
    return top_k(mean_judgments(by_number), order_by, RANKED_STREET_NUMBERS)


def rating_histogram(by_rating: DataFrame) -> DataFrame:
    """Return the call count per rating, excluding unrated calls."""
    return by_rating.dropna(subset="rating").select("rating", "row_count")


def tickets_per_building(by_cell: DataFrame, grid: Grid) -> DataFrame:
    """Return the ticket count per building."""
    return by_cell.select(
        grid.name().alias("building"), col("row_count").alias("violations_count")
    )


def fee_totals(tickets: DataFrame) -> DataFrame:
    """Count tickets and sum each monetary column per violation code. Takes unaggregated tickets."""
    sum_exprs = (F.sum(column).alias(name) for name, column in FEE_TOTALS.items())
    return (
        fill_missing_codes(tickets)
        .groupBy("violation_code")
        .agg(count("*").alias("row_count"), *sum_exprs)
        .fillna(0)
    )


def _ticket_measures() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count("judgment_amt").alias("judgments"),
        avg("judgment_amt").alias("mean_judgment"),
    ]


def _roll_up_counts(counts_df: DataFrame, *by: str) -> DataFrame:
    return counts_df.groupBy(*by).agg(F.sum("row_count").alias("row_count"))

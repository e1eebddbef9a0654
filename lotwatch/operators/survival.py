"""Survival curves from right-censored durations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, count, count_if, desc, expr

from lotwatch.cluster import checkpointed
from lotwatch.operators.ordering import running_totals


def kaplan_meier(subjects: DataFrame, duration_col: str, event_col: str) -> DataFrame:
    """Return the ``at_risk``, ``events`` and ``censored`` counts and the ``survival`` estimate per duration."""
    count_exprs = count_if(event_col).alias("events"), count("*").alias("leaving")
    event_counts = checkpointed(subjects.groupBy(duration_col).agg(*count_exprs))
    risk_table = running_totals(
        event_counts, [desc(duration_col)], {"at_risk": "leaving"}
    )
    # Compute the cumulative product as a sum of logs. Only the last factor can be 0, whose log is undefined.
    factors = risk_table.withColumn(
        "log_factor", expr("if(events = at_risk, 0, log1p(-events / at_risk))")
    )
    return running_totals(
        factors, [asc(duration_col)], {"log_survival": "log_factor"}
    ).selectExpr(
        duration_col,
        "at_risk",
        "events",
        "leaving - events AS censored",
        "if(events = at_risk, 0, exp(log_survival)) AS survival",
    )

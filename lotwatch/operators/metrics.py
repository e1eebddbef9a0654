"""Exact binary classification metrics, computed for any number of models or folds at once.

Input rows need a ``label`` of 0 or 1. Rows are aggregated by score before sorting,
so a score shared by most rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, try_divide

from lotwatch.operators.ordering import running_totals

# Confusion matrix cells, mapped to their (label, prediction) pairs.
OUTCOMES = {
    "true_neg": (0, 0),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_pos": (1, 1),
}


def roc_auc(
    scored_df: DataFrame, score_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc``, the probability that a positive outscores a negative.

    Ties count as 0.5. ``auc`` is null unless both labels are present.
    """
    # Negatives at a threshold rank below the positives above it and tie with the positives at it.
    u_statistic = "sum(new_neg * (true_pos - new_pos / 2))"
    grouped_counts = _count_by_threshold(scored_df, score_column, by).groupBy(*by)
    return grouped_counts.agg(
        expr("coalesce(sum(new_pos), 0) AS positives"),
        expr("coalesce(sum(new_neg), 0) AS negatives"),
        expr(f"try_divide({u_statistic}, double(sum(new_pos)) * sum(new_neg)) AS auc"),
    )


def roc_curve(scored_df: DataFrame, score_column: str) -> DataFrame:
    """Compute true and false positives, their rates and precision, using each score as an inclusive threshold."""
    threshold_counts = _count_by_threshold(scored_df, score_column, ())
    positives, negatives = (
        threshold_counts.agg(F.sum(column)).scalar()
        for column in ("new_pos", "new_neg")
    )
    return threshold_counts.select(
        "threshold",
        "true_pos",
        "false_pos",
        try_divide("true_pos", positives).alias("true_pos_rate"),
        try_divide("false_pos", negatives).alias("false_pos_rate"),
        expr("true_pos / (true_pos + false_pos) AS flag_precision"),
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the four ``OUTCOMES`` of ``label`` versus ``prediction``, with one column per outcome."""
    count_exprs = [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return predictions.groupBy(*by).agg(*count_exprs)


def confusion_matrix(predictions: DataFrame, count_column: str) -> DataFrame:
    """Return the confusion matrix as four rows of ``label``, ``prediction`` and a count, including zero counts."""
    stack_args = ", ".join(
        f"{label}D, {prediction}D, {outcome}"
        for outcome, (label, prediction) in OUTCOMES.items()
    )
    return confusion_counts(predictions).selectExpr(
        f"stack(4, {stack_args}) AS (label, prediction, `{count_column}`)"
    )


def calibration_curve(scored_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the mean ``probability`` and observed positive rate per equal-width bin, numbered from 0."""
    bin_index = expr(
        f"int(least(floor(probability * {num_bins}), {num_bins - 1})) AS band"
    )
    return scored_df.groupBy(bin_index).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("positive_share"),
    )


def _count_by_threshold(
    scored_df: DataFrame, score_column: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows at each score (``new_pos``, ``new_neg``) and at or above it (``true_pos``, ``false_pos``)."""
    score_counts = scored_df.groupBy(*by, col(score_column).alias("threshold")).agg(
        expr("count_if(label = 1) AS new_pos"), expr("count_if(label = 0) AS new_neg")
    )
    return running_totals(
        score_counts,
        [desc("threshold")],
        {"true_pos": "new_pos", "false_pos": "new_neg"},
        by,
    )

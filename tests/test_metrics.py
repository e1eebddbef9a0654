"""Tests for running totals, metrics and lookup joins on data spread across many partitions."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import asc, desc

from lotwatch.operators import metrics
from lotwatch.operators.frames import create_small_df
from lotwatch.operators.joins import lookup_salted, skew_join
from lotwatch.operators.ordering import with_row_number, running_totals
from lotwatch.operators.statistics import rank_correlations
from tests.support import pairwise_auc, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_scores_df(spark, score_label_pairs):
    rows = [{"score": score, "label": label} for score, label in score_label_pairs]
    return create_small_df(spark, rows, "score double, label double")


def test_running_totals_reset_per_group_and_span_partitions(spark):
    df = spark.range(1000).selectExpr("id", "least(id % 5, 2) AS team")
    totals_df = running_totals(df, [desc("id")], {"so_far": "id"}, by=["team"])
    ids_by_team = [
        [n for n in reversed(range(1000)) if min(n % 5, 2) == team] for team in range(3)
    ]
    assert collect_sorted_rows(totals_df, "id", "so_far") == sorted(
        pair for ids in ids_by_team for pair in zip(ids, accumulate(ids))
    )


def test_row_numbers_are_consecutive_with_many_ties(spark):
    df = spark.range(1000).selectExpr("id", "int(id >= 990) AS score")
    numbered_df = with_row_number(df, [desc("score"), asc("id")], "place")
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate([*range(990, 1000), *range(990)], 1)
    )


def test_metrics_match_hand_computed_values(spark):
    scores_df = make_scores_df(
        spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 0), (0.1, 0)]
    )
    assert collect_sorted_rows(metrics.roc_auc(scores_df, "score")) == [(2, 3, 5.5 / 6)]
    assert collect_sorted_rows(metrics.roc_curve(scores_df, "score"))[2:] == [
        (0.8, 2, 1, 1, 1 / 3, 2 / 3),
        (0.9, 1, 0, 0.5, 0, 1),
    ]
    predictions_df = scores_df.selectExpr("label", "double(score > 0.5) AS prediction")
    assert collect_sorted_rows(metrics.confusion_matrix(predictions_df, "n")) == [
        (0, 0, 2),
        (0, 1, 1),
        (1, 0, 0),
        (1, 1, 2),
    ]


def test_auc_is_exact_with_skewed_high_cardinality_scores(spark):
    rng = random.Random(2)
    pairs = [
        (rng.choice([0.0, rng.random() + label / 3]), label)
        for label in rng.choices([0, 1], k=3000)
    ]
    assert metrics.roc_auc(
        make_scores_df(spark, pairs), "score"
    ).first().auc == pytest.approx(pairwise_auc(pairs), abs=1e-12)


def test_auc_is_null_for_single_class(spark):
    assert collect_sorted_rows(
        metrics.roc_auc(make_scores_df(spark, [(0.2, 1), (0.4, 1)]), "score")
    ) == [(2, 0, None)]


def test_rank_correlations_match_pandas_spearman(spark):
    df = spark.range(9000).selectExpr(
        "id * id AS rising",
        "-id AS falling",
        "greatest(hash(id) % 4, 0) AS tied",
        "id + hash(id) % 999 AS noisy",
        "7 AS constant",
    )
    expected = pd.DataFrame(df.collect(), columns=df.columns).corr(method="spearman")
    actual = collect_sorted_rows(rank_correlations(df, df.columns))
    assert len(actual) == 10
    for col_a, col_b, correlation in actual:
        assert correlation == (
            None
            if col_b == "constant"
            else pytest.approx(expected[col_a][col_b], abs=1e-12)
        )


def test_skew_and_salted_joins_match_left_join(spark):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 40 END AS key"
    )
    lookup_df = df.where("key < 30").groupBy("key").count()
    columns = ("id", "key", "count")
    expected = collect_sorted_rows(df.join(lookup_df, "key", "left"), *columns)
    assert (
        collect_sorted_rows(
            skew_join(df, lookup_df, ["key"], "count", hot_keys=4), *columns
        )
        == expected
    )
    assert (
        collect_sorted_rows(lookup_salted(df, lookup_df, ["key"]), *columns) == expected
    )
    assert (
        collect_sorted_rows(
            lookup_salted(df, lookup_df, ["key"], broadcast_rows=10), *columns
        )
        == expected
    )

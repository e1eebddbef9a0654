"""Tests for classifier performance on held-out buildings and the consistency of evaluation reports."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from lotwatch.operators import models
from lotwatch.operators.features import FEATURES
from lotwatch.operators.neighbourhoods import NEIGHBOURHOOD_COLUMNS
from lotwatch.operators.validation import FOLDS, HOLDOUT, Experiment
from lotwatch.plans import (
    buildings_sql,
    files_sql,
    maintenance_sql,
    modelling,
    modelling_sql,
)
from lotwatch.sources.deliveries import open_deliveries
from lotwatch.sources.store import Store
from tests.support import (
    BUILDING_A,
    A,
    B,
    add_records,
    make_call,
    make_crime,
    is_within_binomial_tolerance,
    pairwise_auc,
    make_permit,
    collect_sorted_rows,
    run_sql,
    make_ticket,
)


@pytest.fixture(scope="module")
def examples(sample_dir):
    _, rows = run_sql(sample_dir, modelling_sql.TRAINING_SET)
    return {building: (features, label) for building, features, label in rows}


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    return collect_sorted_rows(
        modelling.train_test_split(spark, sample_dir).filter("side = 'test'"),
        "id",
        "label",
    )


@pytest.fixture(scope="module")
def study(spark, sample_dir):
    return {
        row.model: row
        for row in modelling.demolition_study(spark, sample_dir).collect()
    }


def make_town_records(num_buildings, is_demolished):
    """Return tickets and permits for a row of buildings where a high fine perfectly predicts demolition."""
    sites = [(42.26 + 0.001 * n, -83.1) for n in range(num_buildings)]
    tickets = [
        make_ticket(n, site, "$900" if is_demolished(n) else "$50")
        for n, site in enumerate(sites)
    ]
    return tickets + [
        make_permit(n, site) for n, site in enumerate(sites) if is_demolished(n)
    ]


def log_loss(log_odds, labels):
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)


def best_log_loss(features, labels):
    """Return the log loss of a logistic regression fitted to convergence with Newton's method."""
    design = np.column_stack(
        [np.ones(len(labels)), (features - features.mean(0)) / features.std(0)]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        step = (
            np.linalg.pinv(design.T * (probs * (1 - probs)) @ design)
            @ design.T
            @ (labels - probs)
        )
        weights = min(
            (weights + step / 2**k for k in range(20)),
            key=lambda w: log_loss(design @ w, labels),
        )
    return log_loss(design @ weights, labels)


def test_split_is_complete_proportional_and_saved_with_features(
    spark, sample_dir, examples, held_out, tmp_path
):
    split_rows = collect_sorted_rows(
        modelling.train_test_split(spark, sample_dir, out_dir=str(tmp_path))
    )
    assert [row[:2] for row in split_rows if row[2] == "test"] == held_out
    for label in (0, 1):
        counts = Counter(
            split for _, row_label, split in split_rows if row_label == label
        )
        assert is_within_binomial_tolerance(
            counts["test"], counts["test"] + counts["train"], 0.2
        )
    stored_rows = collect_sorted_rows(
        Store(spark, str(tmp_path)).read("examples"), "id", "features", "label"
    )
    assert stored_rows == [
        (building, *example) for building, example in examples.items()
    ]


@pytest.mark.parametrize(
    ("name", "job", "least_auc"),
    [
        ("logistic", modelling.logistic_holdout_scores, 0.58),
        ("forest", modelling.forest_holdout_scores, 0.65),
    ],
)
def test_study_report_matches_holdout_scores(
    spark, sample_dir, examples, held_out, study, name, job, least_auc
):
    scores = job(spark, sample_dir).collect()
    report = study[name]
    assert sorted((row.id, row.label) for row in scores) == held_out
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scores
    )

    assert (report.buildings, report.demolished) == (
        len(examples),
        sum(label for _, label in examples.values()),
    )
    assert (report.train_rows, report.test_rows) == (
        len(examples) - len(held_out),
        len(held_out),
    )
    assert report.auc == pytest.approx(
        pairwise_auc([(row.probability, row.label) for row in scores]), abs=1e-9
    )
    assert report.auc >= least_auc
    confusion_counts = Counter((row.label, row.prediction) for row in scores)
    assert report[-4:] == (
        confusion_counts[0, 0],
        confusion_counts[0, 1],
        confusion_counts[1, 0],
        confusion_counts[1, 1],
    )


def test_study_meets_higher_auc_thresholds_on_large_dataset(spark, large_dir, tmp_path):
    modelling.demolition_study(spark, large_dir, out_dir=str(tmp_path))
    forest_report, logistic_report = collect_sorted_rows(
        Store(spark, str(tmp_path)).read("report"),
        "model",
        "auc",
        "cross_validated_auc",
    )
    assert min(forest_report[1:]) >= 0.78
    assert min(logistic_report[1:]) >= 0.72


def test_study_runs_on_delimited_files(spark, sample_dir):
    _, buildings = run_sql(sample_dir, files_sql.BUILDING_FEATURES_FROM_FILES)
    report_df = modelling.demolition_study(
        spark, open_deliveries(spark, sample_dir).landing_folder()
    )
    assert collect_sorted_rows(report_df, "model", "buildings") == [
        ("forest", len(buildings)),
        ("logistic", len(buildings)),
    ]


def test_logistic_scores_are_log_odds_and_linear_in_features(
    spark, sample_dir, examples
):
    scores = (
        modelling.holdout_scores(spark, sample_dir)
        .filter("model = 'logistic'")
        .collect()
    )
    design = np.array([[1, *examples[row.id][0]] for row in scores])
    raw_scores = np.array([row.raw_score for row in scores])
    assert design @ np.linalg.lstsq(design, raw_scores)[0] == pytest.approx(
        raw_scores, abs=1e-6
    )
    assert [row.probability for row in scores] == pytest.approx(
        1 / (1 + np.exp(-raw_scores))
    )


def test_demolition_remains_positive_class_when_in_majority(spark, tmp_path):
    scores_df = modelling.holdout_scores(
        spark, add_records(tmp_path, make_town_records(150, lambda n: n % 4 > 0))
    )
    assert set(collect_sorted_rows(scores_df, "label", "prediction")) == {
        (0, 0),
        (1, 1),
    }


def test_training_excludes_scored_fold_and_holdout(spark, monkeypatch):
    df = spark.range(120).selectExpr(
        "string(id) AS id", "double(id % 7 < 3) AS label", "int(id % 6) - 1 AS fold"
    )
    experiment = Experiment(df.withColumn("features", array_to_vector(array("label"))))
    original_fit = LogisticRegression._fit
    recorded_folds = []

    def spy_fit(classifier, train_df):
        train_folds = {fold for (fold,) in train_df.select("fold").collect()}
        model = original_fit(classifier, train_df)
        original_transform = model.transform
        model.transform = lambda test_df: recorded_folds.append(
            (test_df.first().fold, train_folds)
        ) or original_transform(test_df)
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", spy_fit)
    assert (
        experiment.scores({"logistic": models.logistic()}, [*FOLDS, HOLDOUT]).count()
        == 120
    )
    assert dict(recorded_folds) == {
        fold: set(FOLDS) - {fold} for fold in [*FOLDS, HOLDOUT]
    }


def test_cross_validation_splits_training_set_into_folds(
    spark, sample_dir, examples, held_out
):
    rows = modelling.cross_validation(spark, sample_dir).collect()
    for model_name, min_auc in (("logistic", 0.65), ("forest", 0.72)):
        folds = [row for row in rows if row.model == model_name]
        assert [row.fold for row in folds] == [0, 1, 2, 3, 4]
        assert sum(row.fold_rows for row in folds) == len(examples) - len(held_out)
        assert all(
            is_within_binomial_tolerance(row.fold_rows, row.buildings, 0.16)
            for row in folds
        )
        assert folds[0].mean_auc == pytest.approx(np.mean([row.auc for row in folds]))
        assert folds[0].mean_auc >= min_auc


def test_single_class_folds_have_null_auc(spark, tmp_path):
    rows = modelling.cross_validation(
        spark, add_records(tmp_path, make_town_records(12, lambda n: n < 2))
    ).collect()
    aucs = [row.auc for row in rows if row.model == "forest" and row.auc is not None]
    assert len(rows) == 10 and 1 <= len(aucs) <= 2
    assert rows[-1].mean_auc == pytest.approx(np.mean(aucs))


def test_only_best_candidate_is_evaluated_on_holdout(spark, sample_dir):
    rows = modelling.model_selection(spark, sample_dir).collect()
    best = max(rows, key=lambda row: row.mean_auc)
    assert [row.candidate for row in rows] == [
        "logistic",
        "logistic_ridge",
        "forest",
        "forest_deep",
    ]
    assert (
        [row for row in rows if row.chosen]
        == [row for row in rows if row.holdout_auc is not None]
        == [best]
    )
    assert (
        min(row.mean_auc for row in rows) >= 0.65
        and best.mean_auc >= 0.72
        and best.holdout_auc >= 0.62
    )


def test_spatial_cross_validation_assigns_each_tile_to_one_fold(
    spark, sample_dir, examples
):
    rows = modelling.spatial_cross_validation(spark, sample_dir).collect()
    assert sorted(row.id for row in rows) == list(examples)
    for row in rows:
        assert [row.tile_y, row.tile_x] == [
            math.floor(Decimal(coord) * 100) for coord in row.id[2:-2].split(",")
        ]
    tiles = {(row.tile_y, row.tile_x, row.fold) for row in rows}
    assert len(tiles) == len({tile[:2] for tile in tiles})
    tiles_per_fold = [sum(tile[2] == fold for tile in tiles) for fold in range(5)]
    assert max(tiles_per_fold) - min(tiles_per_fold) <= 1
    assert pairwise_auc([(row.probability, row.label) for row in rows]) >= 0.72


def test_forecast_predicts_future_permits(spark, large_dir):
    _, expected_labels = run_sql(
        large_dir, f"SELECT building, label FROM ({buildings_sql.FEATURES_AS_OF})"
    )
    rows = collect_sorted_rows(modelling.demolition_forecast(spark, large_dir))
    assert {row[:2] for row in rows} <= set(expected_labels)
    assert is_within_binomial_tolerance(len(rows), len(expected_labels), 0.2)
    assert (
        pairwise_auc([(probability, label) for _, label, probability in rows]) >= 0.68
    )


def test_calibration_aggregates_forecast_by_probability_bin(spark, sample_dir):
    forecast = np.array(
        collect_sorted_rows(
            modelling.demolition_forecast(spark, sample_dir), "probability", "label"
        )
    )
    bin_ids = np.minimum(np.floor(forecast[:, 0] * 10), 9)
    expected = [
        (bin_id, np.sum(bin_ids == bin_id), *forecast[bin_ids == bin_id].mean(axis=0))
        for bin_id in np.unique(bin_ids)
    ]
    assert np.array(
        collect_sorted_rows(modelling.forecast_calibration(spark, sample_dir))
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "large_dir"])
def test_logistic_loss_is_closer_to_optimum_than_to_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, features, labels = map(
        np.array, zip(*run_sql(data_dir, modelling_sql.TRAINING_SET)[1])
    )
    coefficients = dict(modelling.logistic_model(spark, data_dir).collect())
    loss = log_loss(
        coefficients["intercept"]
        + features @ [coefficients[name] for name in FEATURES],
        labels,
    )
    baseline_loss = log_loss(math.log(labels.mean() / (1 - labels.mean())), labels)
    assert loss <= (baseline_loss + best_log_loss(features, labels)) / 2


def test_models_identify_predictive_feature(spark, tmp_path):
    data_dir = add_records(tmp_path, make_town_records(100, lambda n: n % 3 == 0))
    coefficients = dict(modelling.logistic_model(spark, data_dir).collect())
    assert (
        coefficients["fine_avg"]
        > 0
        == coefficients["building_lng"]
        == coefficients["violations_count"]
        == coefficients["calls_count"]
    )

    forest_rows = modelling.forest_model(spark, data_dir).collect()
    importances = {
        row.name: row.importance for row in forest_rows if row.kind == "feature"
    }
    trees = [row for row in forest_rows if row.kind == "tree"]
    assert list(importances) == list(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert (
        sum(
            importance
            for name, importance in importances.items()
            if name.startswith("fine")
        )
        > 0.8
    )
    assert len(trees) == 10 and all(
        tree.depth <= 5 and "Predict" in tree.rules for tree in trees
    )


def test_saved_forest_ranks_all_standing_buildings(
    spark, sample_dir, examples, tmp_path
):
    model_dir = str(tmp_path / "forest")
    rows = collect_sorted_rows(
        modelling.risk_ranking(spark, sample_dir, model_dir=model_dir)
    )
    assert [row[:2] for row in rows] == [
        (building, label) for building, (_, label) in examples.items()
    ]
    standing_rows = sorted(
        (row for row in rows if row[1] == 0), key=lambda row: (-row[2], row[0])
    )
    assert [row[3] for row in standing_rows] == list(range(1, len(standing_rows) + 1))
    assert {row[3] for row in rows if row[1] == 1} == {None}
    assert (
        pairwise_auc([(probability, label) for _, label, probability, _ in rows])
        >= 0.78
    )
    assert (
        collect_sorted_rows(
            modelling.rank_with_saved_model(spark, sample_dir, model_dir)
        )
        == rows
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.demolition_study,
        modelling.logistic_model,
        modelling.demolition_forecast,
    ],
)
def test_rejects_single_class_training_data(spark, tmp_path, job):
    with pytest.raises(ValueError, match="with and without a permit"):
        job(spark, add_records(tmp_path, make_town_records(20, lambda n: False)))


def test_spatial_cross_validation_rejects_single_tile(spark, tmp_path):
    with pytest.raises(ValueError, match="one tile"):
        modelling.spatial_cross_validation(
            spark, add_records(tmp_path, [make_ticket(1, A), make_permit(1, B)])
        )


def test_neighbourhood_study_scores_forecast_buildings_with_spatial_folds(
    spark, large_dir
):
    rows = modelling.neighbourhood_study(spark, large_dir).collect()
    _, expected_labels = run_sql(
        large_dir, f"SELECT building, label FROM ({buildings_sql.FEATURES_AS_OF})"
    )
    assert sorted((row.building, row.label) for row in rows) == expected_labels
    fold_by_tile = {(row.tile_y, row.tile_x): row.fold for row in rows}
    assert all(row.fold == fold_by_tile[row.tile_y, row.tile_x] for row in rows)
    assert any(row.own_probability != row.near_probability for row in rows)
    for model_name in ("own", "near"):
        (auc,) = {row[f"{model_name}_auc"] for row in rows}
        assert auc == pytest.approx(
            pairwise_auc(
                [(row[f"{model_name}_probability"], row.label) for row in rows]
            )
        )
        assert auc >= 0.72


def test_neighbourhood_features_use_only_records_known_at_cutoff(spark, tmp_path):
    after_cutoff = datetime(2024, 6, 1)
    sites = [(42.26 + 0.005 * n, -83.2) for n in range(20)]
    records = [make_ticket(1, site) for site in sites] + [
        make_permit(1, site, at=after_cutoff) for site in sites[::2]
    ]
    nearby_sites = [(A[0] + cell_offset / 10_000, A[1]) for cell_offset in range(1, 5)]
    records += [
        make_ticket(2, A),
        make_crime(1, A),
        make_permit(2, B),
        make_call(1, nearby_sites[0]),
        make_crime(2, nearby_sites[0]),
    ]
    records += [
        make_permit(3, nearby_sites[1], at=after_cutoff),
        make_crime(3, nearby_sites[2], recorded_at=after_cutoff),
        make_ticket(3, nearby_sites[3], at=None),
    ]
    result_df = modelling.neighbourhood_study(
        spark, add_records(tmp_path, records)
    ).filter(col("building") == BUILDING_A)
    assert collect_sorted_rows(result_df, *NEIGHBOURHOOD_COLUMNS) == [(2, 1, 0, 1, 1)]


def test_reloaded_models_reproduce_study_and_score_deliveries(
    spark, sample_dir, held_out, study, tmp_path
):
    scores = modelling.score_deliveries(
        spark, sample_dir, model_dir=str(tmp_path)
    ).collect()
    holdout_scores, delivered_scores = (
        [row for row in scores if row.batch == batch]
        for batch in ("holdout", "delivered")
    )
    assert sorted((row.building, row.label) for row in holdout_scores) == held_out
    for model_name in ("logistic", "forest"):
        auc = pairwise_auc(
            [(row[f"{model_name}_probability"], row.label) for row in holdout_scores]
        )
        assert auc == pytest.approx(study[model_name].auc)
    reloaded_scores = collect_sorted_rows(
        modelling.score_with_saved_models(spark, sample_dir, str(tmp_path))
    )
    assert {tuple(row)[1:] for row in holdout_scores} < set(reloaded_scores)

    changed_rows_sql = f"FROM ({maintenance_sql.REFRESHED_BUILDING_FEATURES}) WHERE change_kind != 'same'"
    _, changed_rows = run_sql(
        sample_dir, f"SELECT building, label, {', '.join(FEATURES)} {changed_rows_sql}"
    )
    logistic = models.ModelPair.load(spark, str(tmp_path)).logistic
    log_odds = {
        row[:2]: logistic.intercept + logistic.coefficients.dot(row[2:])
        for row in changed_rows
    }
    assert {
        (row.building, row.label): row.logistic_score for row in delivered_scores
    } == pytest.approx(log_odds)

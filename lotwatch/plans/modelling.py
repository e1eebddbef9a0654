"""Jobs that train, evaluate and apply the classifiers that predict which buildings get a demolition permit."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, expr, lit, when

from lotwatch.city import CITY, City
from lotwatch.cluster import checkpointed, new_work_dir
from lotwatch.operators import metrics, models, validation
from lotwatch.operators.features import (
    IN_FORECAST,
    build_feature_table,
    aggregate_totals_as_of,
)
from lotwatch.operators.frames import create_small_df, union_all
from lotwatch.operators.maps import TILE, with_tile
from lotwatch.operators.models import ModelPair
from lotwatch.operators.neighbourhoods import NEIGHBOURHOOD_COLUMNS, with_neighbourhood
from lotwatch.operators.ordering import with_row_number
from lotwatch.operators.sampling import SEED
from lotwatch.operators.validation import FOLDS, HOLDOUT, Experiment, ExperimentResults
from lotwatch.plans.buildings import CUTOFF, features_as_of
from lotwatch.plans.inputs import read_features, read_incidents
from lotwatch.plans.maintenance import refresh_building_features
from lotwatch.sources.store import open_store

_log = logging.getLogger(__name__)

_CENTRE_COLUMNS = ("building_lat", "building_lng")
_REPORT_SCHEMA = (
    "model string, buildings bigint, demolished bigint, train_rows bigint, test_rows bigint, auc double, "
    "true_neg bigint, false_pos bigint, false_neg bigint, true_pos bigint, cross_validated_auc double"
)


def demolition_study(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the study end to end on the raw feeds and return each classifier's holdout AUC and confusion matrix.

    The feeds may be tables or delimited files. Both classifiers use the same feature table and split.
    Each is cross-validated on the training set, then refitted on all of it. The stored ``report``
    also includes the cross-validated AUC. Both evaluated models are saved if a new ``model_dir`` is given.
    """
    experiment = _random_experiment(spark, data_dir, city, seed)
    report, _ = _run_study(experiment, _standard_classifiers(seed), out_dir, model_dir)
    return report.drop("cross_validated_auc")


def logistic_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the study with only the logistic regression, store its ``report`` and return the holdout scores."""
    experiment = _random_experiment(spark, data_dir, city, seed)
    _, scores = _run_study(experiment, {"logistic": models.logistic()}, out_dir)
    return scores.select("id", "label", "raw_score", "probability", "prediction")


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the study with only the random forest, store its ``report`` and return the holdout scores."""
    experiment = _random_experiment(spark, data_dir, city, seed)
    _, scores = _run_study(experiment, {"forest": models.forest(seed=seed)}, out_dir)
    return scores.select("id", "label", "probability", "prediction")


def holdout_scores(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Fit both classifiers once and return their holdout scores for comparison."""
    scores = _random_experiment(spark, data_dir, city, seed).scores(
        _standard_classifiers(seed), [HOLDOUT]
    )
    return scores.select(
        "model", "id", "label", "raw_score", "probability", "prediction"
    )


def training_set(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return each building's id, label and array of twelve unscaled features."""
    return _read_examples(spark, data_dir, city).withColumn(
        "features", vector_to_array("features")
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the buildings 80/20, store both sets with their features, and return the split assignments.

    A building's assignment depends only on its id and the seed, so it is stable as the data grows.
    """
    split = when(validation.is_held_out(seed), "test").otherwise("train")
    store = open_store(spark, out_dir)
    store.replace(
        "examples",
        training_set(spark, data_dir, city).withColumn("side", split),
        partition_by=["side"],
    )
    store.commit()
    return store.read("examples").select("id", "label", "side")


def cross_validation(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Return both classifiers' per-fold AUC, using the same five folds of the training set."""
    classifiers = _standard_classifiers(seed)
    experiment = _random_experiment(spark, data_dir, city, seed)
    results = ExperimentResults(experiment.scores(classifiers, FOLDS))
    rows = [
        {
            "model": name,
            "fold": fold,
            "buildings": experiment.count(),
            "fold_rows": experiment.count([fold]),
            "auc": results.of(name, fold).auc,
            "mean_auc": results.mean_auc(name),
        }
        for name in classifiers
        for fold in FOLDS
    ]
    schema = "model string, fold int, buildings bigint, fold_rows bigint, auc double, mean_auc double"
    return create_small_df(spark, rows, schema)


def model_selection(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Select the best of four candidates by cross-validation and evaluate only that one on the holdout set."""
    candidates = {
        "logistic": models.logistic(),
        "logistic_ridge": models.logistic(ridge=0.1),
        "forest": models.forest(seed=seed),
        "forest_deep": models.forest(depth=8, seed=seed),
    }
    experiment = _random_experiment(spark, data_dir, city, seed)
    cv_results = ExperimentResults(experiment.scores(candidates, FOLDS))
    best_name = max(candidates, key=lambda name: cv_results.mean_auc(name) or 0.0)
    holdout_results = ExperimentResults(
        experiment.scores({best_name: candidates[best_name]}, [HOLDOUT])
    )
    rows = [
        {
            "candidate": name,
            "mean_auc": cv_results.mean_auc(name),
            "chosen": name == best_name,
            "holdout_auc": holdout_results.of(name, HOLDOUT).auc,
        }
        for name in candidates
    ]
    return create_small_df(
        spark,
        rows,
        "candidate string, mean_auc double, chosen boolean, holdout_auc double",
    )


def spatial_cross_validation(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    zoom: int = 2,
) -> DataFrame:
    """Return out-of-fold random forest scores for every building, with folds grouped by map tile.

    Random folds leak neighbours across training and validation, inflating the metrics of a model that uses location.
    """
    tiled = with_tile(read_features(spark, data_dir, city), zoom, _CENTRE_COLUMNS)
    scores = _tiled_experiment(models.examples(tiled, *TILE), seed).scores(
        {"forest": models.forest(seed=seed)}, FOLDS
    )
    return scores.select("id", "label", *TILE, "fold", "probability")


def neighbourhood_study(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    cutoff: datetime = CUTOFF,
    radius: str = "0.0005",
    zoom: int = 2,
) -> DataFrame:
    """Evaluate whether neighbourhood features as of a cutoff improve the demolition forecast.

    Two random forests with the same hyperparameters score every building out of fold, with folds grouped
    by map tile: ``own`` uses the building's features, and ``near`` adds its neighbourhood counts.
    Every row includes both overall AUCs.
    """
    totals = aggregate_totals_as_of(read_incidents(spark, data_dir, city), cutoff)
    enriched = with_neighbourhood(
        totals, "earlier_permit", city.grid.cells_within(radius)
    ).filter(IN_FORECAST)
    tiled = with_tile(
        build_feature_table(enriched, city.grid, *NEIGHBOURHOOD_COLUMNS),
        zoom,
        _CENTRE_COLUMNS,
    )
    examples = models.with_extended_features(
        models.examples(tiled, *TILE, *NEIGHBOURHOOD_COLUMNS),
        NEIGHBOURHOOD_COLUMNS,
        "near_features",
    )
    experiment = _tiled_experiment(examples, seed)
    for fold in FOLDS:
        models.require_both_labels(
            {
                label
                for label in (0.0, 1.0)
                if experiment.count(set(FOLDS) - {fold}, [label])
            }
        )

    forests = {
        "own": models.forest(seed=seed),
        "near": models.forest(seed=seed).setFeaturesCol("near_features"),
    }
    scores = experiment.scores(forests, FOLDS)
    auc_by_model = dict(
        metrics.roc_auc(scores, "probability", ["model"])
        .select("model", "auc")
        .collect()
    )
    return scores.groupBy(
        col("id").alias("building"), "label", *TILE, "fold", *NEIGHBOURHOOD_COLUMNS
    ).agg(
        *(
            expr(f"max(if(model = '{name}', probability, NULL)) AS {name}_probability")
            for name in forests
        ),
        *(lit(auc_by_model[name]).alias(f"{name}_auc") for name in forests),
    )


def demolition_forecast(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each holdout building's probability of a later permit, using only data available at the cutoff."""
    examples = models.examples(features_as_of(spark, data_dir, city, cutoff))
    experiment = Experiment(validation.with_random_folds(examples, seed))
    scores = experiment.scores({"forest": models.forest(seed=seed)}, [HOLDOUT])
    return scores.selectExpr("id AS building", "label", "probability")


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    cutoff: datetime = CUTOFF,
    bands: int = 10,
) -> DataFrame:
    """Compute the forecast's calibration curve, to check its probabilities are reliable for demolition budgeting.

    Each row is a probability bin (ten by default), with the fraction of its buildings that got a permit.
    """
    calibration = metrics.calibration_curve(
        demolition_forecast(spark, data_dir, city, seed, cutoff), bands
    )
    return calibration.withColumnsRenamed(
        {"row_count": "buildings", "positive_share": "demolished_share"}
    )


def logistic_model(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Fit the logistic regression on all buildings and return its coefficients on the original feature scale."""
    model = models.fit(
        models.logistic(),
        models.materialise_examples(_read_examples(spark, data_dir, city)),
    )
    rows = [
        {"term": term, "coefficient": value}
        for term, value in models.coefficients(model).items()
    ]
    return create_small_df(spark, rows, "term string, coefficient double")


def forest_model(
    spark: SparkSession, data_dir: str, city: City = CITY, seed: int = SEED
) -> DataFrame:
    """Fit the random forest on all buildings and return one row per feature importance and one per tree."""
    model = models.fit(
        models.forest(seed=seed),
        models.materialise_examples(_read_examples(spark, data_dir, city)),
    )
    schema = "kind string, name string, importance double, depth int, nodes int, rules string"
    return create_small_df(spark, models.describe_forest(model), schema)


def risk_ranking(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the random forest, save it to the new directory ``model_dir``, and rank buildings with the reloaded model.

    ``place`` ranks the buildings without a permit by descending risk; it is null for the rest.
    """
    examples = models.materialise_examples(_read_examples(spark, data_dir, city))
    model_dir = model_dir or new_work_dir(spark, "forest")
    models.fit(models.forest(seed=seed), examples).save(model_dir)
    return _rank_buildings(examples, model_dir)


def rank_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, city: City = CITY
) -> DataFrame:
    """Rank the buildings in any data directory with a random forest saved by :func:`risk_ranking`."""
    return _rank_buildings(_read_examples(spark, data_dir, city), model_dir)


def score_deliveries(
    spark: SparkSession,
    data_dir: str,
    city: City = CITY,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the study, save and reload both models, and score the buildings affected by deliveries.

    The models are trained on the four feed tables only. The ``holdout`` batch contains the holdout set, on which
    the reloaded models must reproduce the study's scores. The ``delivered`` batch contains the affected buildings.
    """
    experiment = _random_experiment(spark, data_dir, city, seed)
    model_dir = model_dir or new_work_dir(spark, "models")
    _, expected = _run_study(
        experiment, _standard_classifiers(seed), out_dir, model_dir
    )
    saved_models = ModelPair.load(spark, model_dir)
    rescored = checkpointed(
        saved_models.score(experiment.examples.filter(f"fold = {HOLDOUT}"))
    )
    unpivot = "stack(2, 'logistic', logistic_probability, 'forest', forest_probability)"
    if (
        not expected.select("id", "model", "probability")
        .exceptAll(rescored.selectExpr("building", unpivot))
        .isEmpty()
    ):
        raise RuntimeError(
            f"The models in {model_dir} do not repeat the scores of the study."
        )

    changed_buildings = refresh_building_features(
        spark, data_dir, city, out_dir
    ).filter("change_kind != 'same'")
    batches = {
        "holdout": rescored,
        "delivered": saved_models.score(models.examples(changed_buildings)),
    }
    return union_all(
        scores.selectExpr(f"'{batch}' AS batch", "*")
        for batch, scores in batches.items()
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str, city: City = CITY
) -> DataFrame:
    """Score the buildings in any data directory with the two models saved by a study, without refitting."""
    return ModelPair.load(spark, model_dir).score(_read_examples(spark, data_dir, city))


def _rank_buildings(examples: DataFrame, model_dir: str) -> DataFrame:
    model = RandomForestClassificationModel.load(model_dir)
    scores = checkpointed(
        models.extract_scores(model.transform(examples)).select(
            "id", "label", "probability"
        )
    )
    ranked = with_row_number(
        scores.filter("label = 0"), [desc("probability"), asc("id")], "place"
    )
    return ranked.unionByName(scores.filter("label = 1"), allowMissingColumns=True)


def _standard_classifiers(seed: int) -> dict[str, models.Classifier]:
    return {"logistic": models.logistic(), "forest": models.forest(seed=seed)}


def _read_examples(spark: SparkSession, data_dir: str, city: City) -> DataFrame:
    return models.examples(read_features(spark, data_dir, city))


def _random_experiment(
    spark: SparkSession, data_dir: str, city: City, seed: int
) -> Experiment:
    return Experiment(
        validation.with_random_folds(_read_examples(spark, data_dir, city), seed)
    )


def _tiled_experiment(examples: DataFrame, seed: int) -> Experiment:
    experiment = Experiment(
        validation.with_grouped_folds(checkpointed(examples), TILE, seed)
    )
    if any(experiment.count([fold]) == experiment.count() for fold in FOLDS):
        raise ValueError("All buildings lie in one tile; choose a higher zoom.")
    return experiment


def _run_study(
    experiment: Experiment,
    classifiers: Mapping[str, models.Classifier],
    out_dir: str | None,
    model_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate, refit and evaluate the classifiers. Return the report and the holdout scores."""
    spark = experiment.examples.sparkSession
    scores = experiment.scores(classifiers, [*FOLDS, HOLDOUT])
    results = ExperimentResults(scores)
    rows = [
        {
            "model": name,
            "buildings": experiment.count(),
            "demolished": experiment.count(labels=[1.0]),
            "train_rows": experiment.count(FOLDS),
            "test_rows": experiment.count([HOLDOUT]),
            **asdict(results.of(name, HOLDOUT)),
            "cross_validated_auc": results.mean_auc(name),
        }
        for name in classifiers
    ]
    _log.info("Study results: %s", rows)
    report = create_small_df(spark, rows, _REPORT_SCHEMA)
    store = open_store(spark, out_dir)
    store.replace("report", report)
    store.commit()
    if model_dir:
        ModelPair(
            **{name: experiment.fitted[name, HOLDOUT] for name in classifiers}
        ).save(spark, model_dir)
    return report, scores.filter(f"fold = {HOLDOUT}")

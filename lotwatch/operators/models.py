"""Demolition classifiers: feature assembly, configuration, training, scoring and inspection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotwatch.cluster import checkpointed, run_concurrently
from lotwatch.operators.features import FEATURES
from lotwatch.operators.sampling import SEED

Classifier = LogisticRegression | RandomForestClassifier
Model = LogisticRegressionModel | RandomForestClassificationModel

# Declaring two classes saves one pass per fit and keeps label 1 at index 1 regardless of class frequency.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def logistic(ridge: float = 0.0) -> LogisticRegression:
    """Create a logistic regression with standardised features, an intercept and up to ten iterations."""
    return LogisticRegression(family="binomial", maxIter=10, regParam=ridge)


def forest(depth: int = 5, seed: int = SEED) -> RandomForestClassifier:
    """Create a ten-tree random forest that uses bootstrap sampling and Gini impurity."""
    return RandomForestClassifier(numTrees=10, maxDepth=depth, seed=seed)


def examples(feature_table: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each building's ``id``, assembled ``features`` vector, ``label`` and any ``extra_columns``."""
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(feature_table)
    return assembled_df.selectExpr(
        "building AS id", "features", "label", *extra_columns
    ).withMetadata("label", _BINARY_LABEL_METADATA)


def with_extended_features(
    examples: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a second feature vector containing the base features followed by ``columns``."""
    return VectorAssembler(
        inputCols=["features", *columns], outputCol=output_column
    ).transform(examples)


def materialise_examples(examples: DataFrame) -> DataFrame:
    """Checkpoint examples for iterative training.

    A random forest samples by row position, so each partition is sorted first to keep training deterministic.
    """
    return checkpointed(examples.sortWithinPartitions("id"))


def require_both_labels(labels: set[float]) -> None:
    """Raise ``ValueError`` unless the labels are 0 and 1. Spark would fit a meaningless model on a single class."""
    if labels != {0.0, 1.0}:
        raise ValueError(
            f"Training needs buildings with and without a permit, but has only labels {sorted(labels)}."
        )


def fit(classifier: Classifier, examples: DataFrame) -> Model:
    """Fit a classifier on all of ``examples``, which should come from :func:`materialise_examples`."""
    require_both_labels(
        {label for (label,) in examples.select("label").distinct().collect()}
    )
    return classifier.fit(examples)


def extract_scores(transformed_df: DataFrame) -> DataFrame:
    """Replace a model's vector columns with the ``raw_score`` and ``probability`` of label 1 and a ``prediction``.

    The raw score is the log-odds for logistic regression and the sum over all trees for a random forest.
    """
    score_exprs = {
        "raw_score": vector_to_array("rawPrediction")[1],
        "probability": vector_to_array("probability")[1],
    }
    predictions = transformed_df.withColumns(score_exprs).withColumn(
        "prediction", expr("double(probability > 0.5)")
    )
    return predictions.drop("features", "rawPrediction")


@dataclass(frozen=True)
class ModelPair:
    """A study's two fitted models, saved in the ``logistic`` and ``forest`` subfolders of one folder."""

    logistic: LogisticRegressionModel
    forest: RandomForestClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelPair":
        """Load the models written by :meth:`save`."""
        return cls(
            *run_concurrently(
                spark,
                lambda field: field.type.load(f"{path}/{field.name}"),
                fields(cls),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both models. Fails if they already exist under ``path``."""
        run_concurrently(
            spark, lambda name: getattr(self, name).save(f"{path}/{name}"), vars(self)
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Return the label, the regression's log-odds and each model's probability of label 1 per ``building``."""
        forest_scores = self.forest.transform(examples).select(
            "id",
            "features",
            "label",
            vector_to_array("probability")[1].alias("forest_probability"),
        )
        return extract_scores(self.logistic.transform(forest_scores)).selectExpr(
            "id AS building",
            "label",
            "raw_score AS logistic_score",
            "probability AS logistic_probability",
            "forest_probability",
        )


def index_labels(df: DataFrame) -> DataFrame:
    """Add ``indexed_label``, which indexes labels by descending frequency, breaking ties by label."""
    df = checkpointed(df)
    if df.isEmpty():
        return df.withColumn("indexed_label", col("label"))
    return (
        StringIndexer(inputCol="label", outputCol="indexed_label").fit(df).transform(df)
    )


def coefficients(model: LogisticRegressionModel) -> dict[str, float]:
    """Return the intercept and each feature's coefficient, in log-odds per unscaled unit."""
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def describe_forest(model: RandomForestClassificationModel) -> list[dict]:
    """Return one row per feature with its importance, and one per tree with its size and decision rules."""
    importances = model.featureImportances.toArray().tolist()
    feature_rows = [
        {"kind": "feature", "name": name, "importance": importance}
        for name, importance in zip(FEATURES, importances)
    ]
    tree_rows = [
        {
            "kind": "tree",
            "name": f"tree_{index}",
            "depth": tree.depth,
            "nodes": tree.numNodes,
            "rules": _format_tree_rules(tree),
        }
        for index, tree in enumerate(model.trees)
    ]
    return feature_rows + tree_rows


def _format_tree_rules(tree: DecisionTreeClassificationModel) -> str:
    """Format the tree as nested conditions, replacing feature indices with names."""
    _header, _, rules = tree.toDebugString.partition("\n")
    return re.sub(r"feature (\d+)", lambda match: FEATURES[int(match[1])], rules)

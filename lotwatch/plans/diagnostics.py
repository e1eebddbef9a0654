"""Label and feature diagnostics to run before training, and baselines for model comparison."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.city import CITY, City
from lotwatch.operators import metrics, statistics
from lotwatch.operators.features import FEATURES
from lotwatch.operators.frames import fill_missing_groups
from lotwatch.operators.models import index_labels
from lotwatch.operators.summaries import count_values
from lotwatch.plans.inputs import LABEL_FEEDS, read_features


def class_balance(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Count buildings with and without a demolition permit."""
    return count_values(
        read_features(spark, data_dir, city, LABEL_FEEDS), "label", name="buildings"
    )


def label_index(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Return each building's label and its frequency-ordered index, where 0 is the majority class."""
    return index_labels(
        read_features(spark, data_dir, city, LABEL_FEEDS).select("building", "label")
    )


def roc_auc(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Compute the exact ROC AUC of the mean fine as a predictor of demolition."""
    return metrics.roc_auc(
        read_features(spark, data_dir, city, LABEL_FEEDS), "fine_avg"
    )


def roc_curve(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Compute the true positive rate, false positive rate and precision at each violation count threshold."""
    return metrics.roc_curve(
        read_features(spark, data_dir, city, LABEL_FEEDS), "violations_count"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, city: City = CITY, mean_fine: float = 300.0
) -> DataFrame:
    """Compute the confusion matrix for predicting demolition when the mean fine exceeds ``mean_fine``."""
    buildings = read_features(spark, data_dir, city, LABEL_FEEDS)
    predictions = buildings.selectExpr(
        "label", f"double(fine_avg > {mean_fine}D) AS prediction"
    )
    return metrics.confusion_matrix(predictions, "buildings")


def feature_auc(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Compute each feature's univariate ROC AUC. An AUC below 0.5 means lower values predict demolition."""
    values = statistics.unpivot_features(
        read_features(spark, data_dir, city), FEATURES, keep="label"
    )
    return fill_missing_groups(
        metrics.roc_auc(values, "value", by=["feature"]), "feature", FEATURES
    ).select("feature", "auc")


def feature_profile(spark: SparkSession, data_dir: str, city: City = CITY) -> DataFrame:
    """Summarise the distribution of each feature by demolition label."""
    profile = statistics.profile_features(
        read_features(spark, data_dir, city), FEATURES, by="label"
    )
    return profile.withColumnRenamed("row_count", "buildings")


def feature_correlations(
    spark: SparkSession, data_dir: str, city: City = CITY
) -> DataFrame:
    """Compute pairwise Spearman correlations of the features and the label. Ranking makes them robust to outliers."""
    return statistics.rank_correlations(
        read_features(spark, data_dir, city), [*FEATURES, "label"]
    )

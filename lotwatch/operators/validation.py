"""Cross-validation and holdout evaluation of classifiers.

Every building has a ``fold``. A fold is scored by a model fitted on the other folds, and the
holdout set is a fold that is never used for training. All fits in an experiment run
concurrently, and their scores are evaluated in one pass.

Spark's ``CrossValidator`` is unsuitable: it fits folds sequentially, discards per-fold metrics
and scores, and includes single-class folds in the average.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when, xxhash64

from lotwatch.cluster import cached, checkpointed, run_concurrently
from lotwatch.operators import metrics, models
from lotwatch.operators.frames import union_all
from lotwatch.operators.ordering import with_row_number
from lotwatch.operators.sampling import SEED, uniform_by_key

# The fraction of buildings held out for testing, their fold number, and the cross-validation folds.
HOLDOUT_SHARE = 0.2
HOLDOUT = -1
FOLDS = range(5)


def is_held_out(seed: int = SEED) -> Column:
    """Return a predicate that samples ``HOLDOUT_SHARE`` of the buildings, deterministically by ``id``."""
    return uniform_by_key("id", "split", seed) < HOLDOUT_SHARE


def with_random_folds(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Mark the holdout set and randomly assign the remaining buildings to ``FOLDS``."""
    fold = (uniform_by_key("id", "fold", seed) * len(FOLDS)).cast("int")
    return examples.withColumn("fold", when(is_held_out(seed), HOLDOUT).otherwise(fold))


def with_grouped_folds(
    examples: DataFrame, group_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Assign groups to ``FOLDS`` round-robin in random order, so that no group is split across folds."""
    groups = with_row_number(
        examples.select(*group_cols).distinct(),
        [xxhash64(lit(seed), *group_cols), *group_cols],
        "turn",
    )
    return examples.join(
        groups.selectExpr(*group_cols, f"int((turn - 1) % {len(FOLDS)}) AS fold"),
        list(group_cols),
        "left",
    )


@dataclass(frozen=True)
class FoldResult:
    """A model's metrics on one fold. ``auc`` is ``None`` unless the fold has both labels."""

    auc: float | None = None
    true_neg: int = 0
    false_pos: int = 0
    false_neg: int = 0
    true_pos: int = 0


class ExperimentResults:
    """The results of an experiment, by model and fold."""

    def __init__(self, scores: DataFrame) -> None:
        group_cols = ["model", "fold"]
        fold_metrics = metrics.roc_auc(scores, "raw_score", group_cols).join(
            metrics.confusion_counts(scores, group_cols), group_cols
        )
        rows = fold_metrics.select(*group_cols, "auc", *metrics.OUTCOMES).collect()
        self._results = {
            (model, fold): FoldResult(*values) for model, fold, *values in rows
        }

    def of(self, model: str, fold: int) -> FoldResult:
        """Return the model's result on a fold, or an empty result if the fold was not scored."""
        return self._results.get((model, fold), FoldResult())

    def mean_auc(self, model: str) -> float | None:
        """Return the model's mean AUC across ``FOLDS``, skipping folds without an AUC."""
        aucs = [auc for fold in FOLDS if (auc := self.of(model, fold).auc) is not None]
        return fmean(aucs) if aucs else None


class Experiment:
    """Examples with a ``fold`` column, materialised once and shared by all models under evaluation.

    ``fitted`` holds the fitted models, keyed by model name and scored fold.
    """

    def __init__(self, examples: DataFrame) -> None:
        self.examples = models.materialise_examples(examples)
        self.fitted: dict[tuple[str, int], models.Model] = {}
        self._census = self.examples.groupBy("fold", "label").count().collect()
        models.require_both_labels(
            {label for fold, label, _ in self._census if fold != HOLDOUT}
        )

    def count(
        self,
        folds: Collection[int] = (*FOLDS, HOLDOUT),
        labels: Collection[float] = (0.0, 1.0),
    ) -> int:
        """Count the buildings in ``folds`` whose label is in ``labels``."""
        return sum(
            count
            for fold, label, count in self._census
            if fold in folds and label in labels
        )

    def scores(
        self, classifiers: Mapping[str, models.Classifier], folds: Iterable[int]
    ) -> DataFrame:
        """Score each of ``folds`` with each classifier, fitted on the rest of ``FOLDS``.

        The ``model`` column identifies the classifier. Folds whose training set would be empty are skipped.
        """
        usable_folds = [fold for fold in folds if self.count(set(FOLDS) - {fold})]

        def fit_and_predict(task: tuple[str, int]) -> DataFrame:
            name, fold = task
            model = (
                classifiers[name]
                .copy()
                .fit(self.examples.filter(f"fold NOT IN ({fold}, {HOLDOUT})"))
            )
            self.fitted[name, fold] = model
            return model.transform(self.examples.filter(f"fold = {fold}")).withColumn(
                "model", lit(name)
            )

        with cached(self.examples):
            predictions = run_concurrently(
                self.examples.sparkSession,
                fit_and_predict,
                product(classifiers, usable_folds),
            )
            return checkpointed(models.extract_scores(union_all(predictions)))

"""Train the three candidate models and publish the best one."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from starmart.errors import EmptyInputError
from starmart.learning.boosting import fit_boosted_trees
from starmart.learning.counting import score_by_bin_combination
from starmart.learning.encoding import has_valid_numeric_features
from starmart.learning.forest import fit_forest
from starmart.learning.metrics import METRICS, evaluate
from starmart.learning.models import Model, TrainingSet
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.features import (
    FEATURES,
    NUMERIC_FEATURES,
    held_out_rows,
    prepare_features,
    train_rows,
)
from starmart.repurchase.labels import LABEL
from starmart.session import run_concurrently
from starmart.storage.partitioned import PartitionedTable
from starmart.warehouse.slice import SLICE_KEY

log = logging.getLogger(__name__)


def training_set(examples: DataFrame) -> TrainingSet:
    """Build a training set from feature store examples."""
    return TrainingSet(examples, FEATURES, LABEL, SLICE_KEY)


def fit_logistic_regression(training: TrainingSet) -> Model:
    """Fit an L2-regularized logistic regression with balanced class weights.

    The objective is the summed weighted log loss plus half the squared coefficients. Spark averages
    the loss over the weights, which sum to the row count, so the penalty is divided by it too.
    """
    classifier = LogisticRegression(
        maxIter=1000,
        regParam=1 / max(training.size, 1),
        standardization=False,
        weightCol="weight",
    )
    return training.fit(classifier)


def fit_random_forest(
    training: TrainingSet, trees: int = 150, max_depth: int = 12
) -> Model:
    """Fit a class-balanced random forest. See `starmart.repurchase.tuning` to tune `max_depth`."""
    return fit_forest(training, trees, max_depth)


def fit_gradient_boosting(training: TrainingSet, trees: int = 150) -> Model:
    """Fit shallow gradient-boosted trees on log loss, without class weights.

    With 128 bins, every installment number gets its own split threshold, however rare it is.
    """
    return fit_boosted_trees(training, trees, depth=3, rate=0.1, bins=128)


# Order matters: it breaks ties between models with equal scores.
CANDIDATES = {
    "logistic_regression": fit_logistic_regression,
    "random_forest": fit_random_forest,
    "gradient_boosting": fit_gradient_boosting,
}


def train_models(
    store: PartitionedTable,
    registry: ModelRegistry,
    names: Sequence[str] = tuple(CANDIDATES),
) -> list[dict]:
    """Fit the named models concurrently on one encoded training set, then save and evaluate each.

    Tuned hyperparameters in the registry override a model's defaults. Returns each model's name
    with its counts and metrics on the test set.
    """
    test_df = held_out_rows(store)
    with training_set(train_rows(store)) as training:
        invalid_test_count = test_df.filter(
            ~has_valid_numeric_features(NUMERIC_FEATURES)
        ).count()
        log.info(
            "left out for null numbers: %d train and %d test rows",
            training.left_out,
            invalid_test_count,
        )

        def train_and_evaluate(name: str) -> dict:
            model = CANDIDATES[name](training, **registry.settings(name))
            registry.save(name, model)
            result = (
                evaluate(score_by_bin_combination(model, test_df), LABEL)
                .first()
                .asDict()
            )
            log.info("%s: %s", name, {metric: result[metric] for metric in METRICS})
            return {"model_name": name, **result}

        return run_concurrently(store.folder.spark, train_and_evaluate, names)


def select_best(metrics: Sequence[Mapping], registry: ModelRegistry) -> str:
    """Publish the metrics and the name of the first model with the highest ROC AUC."""
    if not metrics:
        raise EmptyInputError("no model delivered metrics")
    best_name = max(metrics, key=lambda result: result["roc_auc"] or 0.0)["model_name"]
    registry.publish_selection(best_name, metrics)
    log.info("best model: %s", best_name)
    return best_name


def train_and_select(
    slice_df: DataFrame, store: PartitionedTable, registry: ModelRegistry
) -> str:
    """Run the full training pipeline on the published slice and return the best model's name."""
    prepare_features(slice_df, store)
    return select_best(train_models(store, registry), registry)

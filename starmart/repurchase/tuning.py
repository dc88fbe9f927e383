"""Tune the random forest's depth with k-fold cross-validation grouped by customer.

A customer's installments are near-duplicates. Splitting them across folds would leak data and
favor the depth that overfits most.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc_nulls_last, lit, pmod, xxhash64

from starmart.learning import SEED
from starmart.learning.counting import score_by_bin_combination
from starmart.learning.encoding import has_valid_numeric_features
from starmart.learning.metrics import evaluate
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.features import NUMERIC_FEATURES
from starmart.repurchase.labels import LABEL
from starmart.repurchase.training import fit_random_forest, training_set
from starmart.schema import literal_df
from starmart.session import run_concurrently

_TRIAL_COLUMNS = {
    "max_depth": "int",
    "fold": "int",
    "fit_rows": "bigint",
    "held_out_rows": "bigint",
    "roc_auc": "double",
}


def customer_fold(folds: int) -> Column:
    """Return a row's 1-based fold number, determined only by a hash of its customer key."""
    return pmod(xxhash64(lit(SEED), "id_dim_cliente"), lit(folds)) + 1


def cross_validate_depths(
    train_df: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    folds: int = 3,
    trees: int = 30,
) -> DataFrame:
    """Return the ROC AUC for each depth and held-out fold.

    The smallest depth with the highest mean is flagged as best. The encoding and class weights are
    fitted once per fold and reused across depths.
    """
    spark = train_df.sparkSession
    valid_df = train_df.filter(has_valid_numeric_features(NUMERIC_FEATURES))

    def evaluate_fold(fold: int) -> list[tuple]:
        held_out_df = valid_df.filter(customer_fold(folds) == fold)
        held_out_count = held_out_df.count()
        with training_set(valid_df.filter(customer_fold(folds) != fold)) as training:

            def evaluate_depth(depth: int) -> float | None:
                if not (training.size and held_out_count):
                    return None
                scored = score_by_bin_combination(
                    fit_random_forest(training, trees, depth), held_out_df
                )
                return evaluate(scored, LABEL).first().roc_auc

            results = zip(depths, run_concurrently(spark, evaluate_depth, depths))
        return [
            (depth, fold, training.size, held_out_count, auc) for depth, auc in results
        ]

    fold_results = run_concurrently(spark, evaluate_fold, range(1, folds + 1))
    trials = literal_df(
        spark, _TRIAL_COLUMNS, [trial for fold in fold_results for trial in fold]
    )
    mean_auc = avg("roc_auc").over(Window.partitionBy("max_depth"))
    rank = F.rank().over(Window.orderBy(desc_nulls_last("mean_roc_auc"), "max_depth"))
    return trials.withColumn("mean_roc_auc", mean_auc).withColumn("is_best", rank == 1)


def tune_forest(train_df: DataFrame, registry: ModelRegistry, **cv_kwargs) -> DataFrame:
    """Run `cross_validate_depths` and save the best depth for the next training job."""
    trials = cross_validate_depths(train_df, **cv_kwargs)
    best_trial = trials.filter("is_best").first()
    registry.save_settings("random_forest", {"max_depth": best_trial.max_depth})
    return trials

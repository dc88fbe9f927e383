"""Repurchase job entry points that read a directory of source tables.

Each job builds the slice, feature store or models it needs in fresh scratch storage. To persist
and reuse them, use `starmart.plans.jobs`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.learning.counting import score_by_bin_combination
from starmart.learning.encoding import fit_encoding
from starmart.learning.registry import ModelRegistry
from starmart.operators.stack import union_with_label
from starmart.repurchase import (
    backtest,
    diagnostics,
    explain,
    features,
    scoring,
    training,
    tuning,
)
from starmart.repurchase.labels import (
    LABEL,
    LABEL_COLUMNS,
    SALE_ORDER,
    SLICE_ORDER,
    class_balance,
    label_rows,
)
from starmart.sources.extract import parquet_source
from starmart.sources.tables import PEDIDO_PREVISAO
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import materialize, scratch_folder
from starmart.warehouse.derived import derived_star
from starmart.warehouse.slice import (
    SALE_KEY,
    SLICE_KEY,
    sale_totals,
    slice_rows,
    slice_table,
)

DEFAULT_MODEL = "logistic_regression"


def label_recompra_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the next purchase date, days until that purchase and label for each slice row."""
    labelled = label_rows(_model_slice(spark, source_dir), SLICE_ORDER)
    return labelled.select(*SLICE_KEY, "numero_parcela", *LABEL_COLUMNS)


def label_recompra_90d_by_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the label at sale grain, so later installments do not count as repurchases."""
    sales = materialize(sale_totals(derived_star(spark, source_dir)).select(*SALE_KEY))
    return label_rows(sales, SALE_ORDER)


def target_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute class balance at slice-row and sale grain, with and without last purchases."""
    rows = materialize(slice_rows(derived_star(spark, source_dir)).select(*SALE_KEY))
    return union_with_label(
        {"row": class_balance(rows), "sale": class_balance(rows.distinct())}, "grain"
    )


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute train and test row counts per class, and balanced class weights for training."""
    return features.class_weights(slice_rows(derived_star(spark, source_dir)))


def prepare_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label and split the published slice, and return the resulting feature store rows."""
    return _prepared(spark, _published_slice(spark, source_dir)).read()


def train_logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the logistic regression model, then score the train and test rows."""
    return _train_and_score(spark, source_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the random forest model, then score the train and test rows."""
    return _train_and_score(spark, source_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the gradient boosting model, then score the train and test rows."""
    return _train_and_score(spark, source_dir, "gradient_boosting")


def train_and_select_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the training job and return the three models' stored metrics, flagging the best model."""
    registry = _train_and_select_best(spark, _published_slice(spark, source_dir))
    return registry.metrics().withColumn(
        "is_best", col("model_name") == registry.best_name()
    )


def model_comparison_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard comparison table from a training run's metrics and best-model marker."""
    return explain.comparison_table(
        _train_and_select_best(spark, _model_slice(spark, source_dir))
    )


def score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each prediction request once with the best model."""
    registry = _train_and_select_best(spark, _model_slice(spark, source_dir))
    return scoring.score_requests(_requests(spark, source_dir), registry)


def score_customers(
    spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL
) -> DataFrame:
    """Predict each customer's repurchase probability from their latest purchase."""
    rows = _model_slice(spark, source_dir)
    _, registry = _train_scratch_models(spark, rows, [name])
    return scoring.score_customers(
        rows, registry, name, scratch_folder(spark, "scores")
    ).read()


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the features of the two saved tree models by importance."""
    return explain.feature_importance(
        build_trained_registry(spark, source_dir, explain.TREE_MODELS)
    )


def model_threshold_table(
    spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL
) -> DataFrame:
    """Evaluate a saved model on the test set at each decision threshold."""
    store, registry = _train_scratch_models(
        spark, _model_slice(spark, source_dir), [name]
    )
    return explain.thresholds(store, registry, name)


def logistic_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit logistic regression on all examples and return its coefficients."""
    return explain.logistic_coefficients(materialize(_examples(spark, source_dir)))


def tune_repurchase_model(
    spark: SparkSession, source_dir: str, trees: int = 30
) -> DataFrame:
    """Return the random forest's cross-validated ROC AUC at three depths; save the best depth."""
    store = _prepared(spark, _model_slice(spark, source_dir))
    registry = ModelRegistry(scratch_folder(spark, "models"))
    return tuning.tune_forest(features.train_rows(store), registry, trees=trees)


def backtest_repurchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each test year's sales with a model trained only on data from before that year."""
    return backtest.backtest(derived_star(spark, source_dir))


def encode_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode prediction requests as model input, using an encoding fitted on all examples."""
    encoding = fit_encoding(_examples(spark, source_dir), features.FEATURES)
    return scoring.encode_requests(_requests(spark, source_dir), encoding)


def request_category_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare category frequencies in training data and requests, flagging unseen values."""
    return diagnostics.request_skew(
        _examples(spark, source_dir), _requests(spark, source_dir)
    )


def request_numeric_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure drift in each numeric feature between the training data and the requests."""
    return diagnostics.request_drift(
        _examples(spark, source_dir), _requests(spark, source_dir)
    )


def baseline_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the five metrics for a frequency-based baseline that trained models should beat."""
    return diagnostics.baseline_metrics(_examples(spark, source_dir))


def feature_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric feature."""
    return diagnostics.feature_roc_auc(_examples(spark, source_dir))


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric feature per class."""
    return diagnostics.feature_quantiles(_examples(spark, source_dir))


def build_trained_registry(
    spark: SparkSession, source_dir: str, names: Sequence[str]
) -> ModelRegistry:
    """Train the named models on the source data and return their scratch registry."""
    return _train_scratch_models(spark, _model_slice(spark, source_dir), names)[1]


def _model_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the slice's key and feature columns, since labelling scans them twice."""
    rows = slice_rows(derived_star(spark, source_dir))
    return materialize(rows.select(*SLICE_KEY, *features.FEATURES))


def _published_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    table = slice_table(scratch_folder(spark, "slice"))
    table.replace(slice_rows(derived_star(spark, source_dir)))
    return table.read()


def _examples(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.build_examples(_model_slice(spark, source_dir))


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return parquet_source(spark, source_dir).current(PEDIDO_PREVISAO)


def _prepared(spark: SparkSession, rows: DataFrame) -> PartitionedTable:
    store = features.feature_store(scratch_folder(spark, "features"))
    features.prepare_features(rows, store)
    return store


def _train_scratch_models(
    spark: SparkSession, rows: DataFrame, names: Sequence[str]
) -> tuple[PartitionedTable, ModelRegistry]:
    store = _prepared(spark, rows)
    registry = ModelRegistry(scratch_folder(spark, "models"))
    training.train_models(store, registry, names)
    return store, registry


def _train_and_select_best(spark: SparkSession, rows: DataFrame) -> ModelRegistry:
    store = features.feature_store(scratch_folder(spark, "features"))
    registry = ModelRegistry(scratch_folder(spark, "models"))
    training.train_and_select(rows, store, registry)
    return registry


def _train_and_score(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store, registry = _train_scratch_models(
        spark, _model_slice(spark, source_dir), [name]
    )
    scored = score_by_bin_combination(registry.load(name), store.read()).filter(
        "scored"
    )
    return scored.select(*SLICE_KEY, LABEL, "split", "probability", "prediction")

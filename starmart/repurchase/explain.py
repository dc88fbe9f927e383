"""Model comparison and explainability: metrics, feature importance, thresholds and coefficients."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    format_number,
    greatest,
    initcap,
    lit,
    log1p,
    row_number,
    translate,
)

from starmart.learning.metrics import METRICS, threshold_table
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.features import held_out_rows
from starmart.repurchase.labels import LABEL
from starmart.repurchase.training import fit_logistic_regression, training_set
from starmart.schema import literal_df, empty_df
from starmart.session import run_concurrently
from starmart.storage.partitioned import PartitionedTable

TREE_MODELS = ("random_forest", "gradient_boosting")

_IMPORTANCE_COLUMNS = {
    "model_name": "string",
    "feature": "string",
    "source_column": "string",
    "importance": "double",
}
_COEFFICIENT_COLUMNS = {
    "feature": "string",
    "coefficient": "double",
    "objective": "double",
}


def comparison_table(registry: ModelRegistry) -> DataFrame:
    """Format the stored metrics for a dashboard, with one row per model and metric."""
    value = col("metric_value")
    return (
        registry.metrics()
        .unpivot("model_name", list(METRICS), "metric", "metric_value")
        .select(
            "model_name",
            "metric",
            initcap(translate("model_name", "_", " ")).alias("display_name"),
            value,
            format_number(value, 4).alias("value_text"),
            value.eqNullSafe(F.max(value).over(Window.partitionBy("metric"))).alias(
                "is_max"
            ),
            (col("model_name") == registry.best_name()).alias("is_best_model"),
        )
    )


def feature_importance(registry: ModelRegistry) -> DataFrame:
    """Rank the features of each saved tree model by impurity-based importance."""
    spark = registry.folder.spark
    models = run_concurrently(spark, registry.load, TREE_MODELS)
    importance_rows = [
        (name, feature, column, float(importance))
        for name, model in zip(TREE_MODELS, models)
        for (feature, column), importance in zip(
            model.encoding.inputs(),
            model.classifier.featureImportances.toArray(),
            strict=True,
        )
    ]
    rank_window = Window.partitionBy("model_name").orderBy(
        desc("importance"), "feature"
    )
    importances = literal_df(spark, _IMPORTANCE_COLUMNS, importance_rows)
    return importances.withColumn("importance_rank", row_number().over(rank_window))


def thresholds(
    store: PartitionedTable, registry: ModelRegistry, name: str
) -> DataFrame:
    """Evaluate a saved model on the test set at each candidate decision threshold for a campaign."""
    table = threshold_table(registry.load(name).score(held_out_rows(store)), LABEL)
    return table.select(
        "threshold_pct", lit(name).alias("model_name"), *table.columns[1:]
    )


def logistic_coefficients(examples: DataFrame) -> DataFrame:
    """Fit logistic regression on all examples and return coefficients on the original scale.

    `objective` is the weighted log loss plus the L2 penalty at those coefficients. Returns an
    empty DataFrame if there are fewer than two classes.
    """
    spark = examples.sparkSession
    with training_set(examples) as training:
        if len(training.class_sizes) < 2:
            return empty_df(spark, _COEFFICIENT_COLUMNS)
        model = fit_logistic_regression(training).classifier
        negative_margin = vector_to_array(col("rawPrediction"))[1] * (
            1 - 2 * col("label")
        )
        # Numerically stable softplus: computes ln(1 + e^x) without overflow.
        loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
        (total_loss,) = (
            model.transform(training.rows).agg(F.sum(col("weight") * loss)).first()
        )

    weights = model.coefficients.toArray().tolist()
    objective = total_loss + sum(weight**2 for weight in weights) / 2
    feature_names = [name for name, _ in training.encoding.inputs()]
    terms = [*zip(feature_names, weights, strict=True), ("intercept", model.intercept)]
    return literal_df(
        spark, _COEFFICIENT_COLUMNS, [(*term, objective) for term in terms]
    )

"""Predict which receivables will not be paid by their due date."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from starmart.functions.dates import date_from_key
from starmart.functions.numbers import clamped_log1p
from starmart.learning.metrics import evaluate
from starmart.learning.models import TrainingSet
from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.star import Star

log = logging.getLogger(__name__)

# Default scoring period. The model is trained on receivables due before it.
FIRST_DUE_DAY = date(2025, 1, 1)
LAST_DUE_DAY = date(2025, 11, 30)

FEATURES = (
    "late_before",
    "punctual_before",
    "amount",
    "installment",
    "is_first_installment",
    "tipo_cliente",
    "method",
)


def add_title_features(
    receivables: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Add the `FEATURES` columns to receivables that have a `due` date and a `late` label.

    To prevent label leakage from the current row or the scoring period, a customer's payment
    history includes only receivables due before both the current one and `cutoff`.
    """
    is_before_cutoff = col("due") < lit(cutoff)
    customer_window = Window.partitionBy("id_dim_cliente").orderBy("due")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    payment_history = (
        receivables.groupBy("id_dim_cliente", "due")
        .agg(
            count_if(is_before_cutoff & (col("late") == 1)).alias("late_titles"),
            count_if(is_before_cutoff & (col("late") == 0)).alias("punctual_titles"),
        )
        .withColumn(
            "late_before", clamped_log1p(F.sum("late_titles").over(preceding_window))
        )
        .withColumn(
            "punctual_before",
            clamped_log1p(F.sum("punctual_titles").over(preceding_window)),
        )
        .join(
            customers.select("id_dim_cliente", "tipo_cliente"), "id_dim_cliente", "left"
        )
    )
    return skew_join(
        receivables, payment_history, ["id_dim_cliente", "due"], "left"
    ).withColumns(
        {
            "amount": clamped_log1p(coalesce("valor_original", "valor_parcela")),
            "installment": clamped_log1p("numero_parcela"),
            "is_first_installment": col("numero_parcela").eqNullSafe(1).cast("int"),
            "method": col("id_dim_forma_pagamento").cast("string"),
        }
    )


def predict_late_payments(
    star: Star, first: date = FIRST_DUE_DAY, last: date = LAST_DUE_DAY
) -> DataFrame:
    """Return the `late` label and predicted probability for receivables due `first` to `last`."""
    is_on_time = col("id_dim_tempo_recebimento") <= col("id_dim_tempo_vencimento")
    receivables = materialize(
        star.read(model.FATO_CONTAS_RECEBER)
        .select(
            "id_dim_conta_receber",
            "id_dim_cliente",
            "id_dim_forma_pagamento",
            "valor_original",
            "valor_parcela",
            "numero_parcela",
            date_from_key("id_dim_tempo_vencimento").alias("due"),
            when(is_on_time, 0).otherwise(1).alias("late"),
        )
        .filter(col("due") <= lit(last))
    )
    output_cols = ["id_dim_conta_receber", "id_dim_cliente", "late"]
    features_df = add_title_features(receivables, star.read(model.DIM_CLIENTE), first)
    examples = materialize(features_df.select(*output_cols, "due", *FEATURES))

    is_train = col("due") < lit(first)
    with TrainingSet(
        examples.filter(is_train), FEATURES, "late", output_cols[:1]
    ) as training:
        scored_df = training.predict(
            LogisticRegression(regParam=0.001), examples.filter(~is_train)
        )
    log.info("late payments: ROC AUC %s", evaluate(scored_df, "late").first().roc_auc)
    return scored_df.select(*output_cols, "probability")

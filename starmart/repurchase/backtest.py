"""Walk-forward backtest of repurchase prediction at sale grain, using point-in-time features.

The feature store's random split can leak installments of one sale into both train and test. Here
each year is scored by a model trained only on labels that had matured before that year began.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from starmart.functions.numbers import clamped_log1p
from starmart.learning.metrics import evaluate
from starmart.learning.models import TrainingSet
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.reports import REPORT_DAY
from starmart.repurchase.labels import (
    HORIZON_DAYS,
    LABEL,
    PURCHASE_DAY,
    SALE_ORDER,
    label_rows,
)
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.slice import SALE_KEY, sale_totals
from starmart.warehouse.star import Star

log = logging.getLogger(__name__)

TEST_YEARS = (2023, 2024, 2025)

FEATURES = (
    "amount",
    "units",
    "is_first_day",
    "days_since_previous",
    "days_since_first",
    "earlier_sales",
    "sales_last_quarter",
    "sales_last_year",
    "tipo_cliente",
)


def sale_features(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `FEATURES`, derived from the sale, the customer's type and their sales on prior days."""
    customer_window = Window.partitionBy("id_dim_cliente").orderBy("day_number")
    prior_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    history_exprs = {
        "days_since_previous": col("day_number")
        - F.max("day_number").over(prior_window),
        "days_since_first": col("day_number") - F.min("day_number").over(prior_window),
        "earlier_sales": F.sum("count").over(prior_window),
        "sales_last_quarter": F.sum("count").over(
            customer_window.rangeBetween(-90, -1)
        ),
        "sales_last_year": F.sum("count").over(customer_window.rangeBetween(-365, -1)),
    }
    daily_features = (
        sales.groupBy(*PURCHASE_DAY)
        .count()
        .withColumn("day_number", unix_date("data_venda"))
        .select(
            *PURCHASE_DAY,
            *(clamped_log1p(expr).alias(name) for name, expr in history_exprs.items())
        )
        .withColumn("is_first_day", (col("earlier_sales") == 0).cast("int"))
        .join(
            customers.select("id_dim_cliente", "tipo_cliente"), "id_dim_cliente", "left"
        )
    )
    return skew_join(sales, daily_features, PURCHASE_DAY, "left").withColumns(
        {
            "amount": clamped_log1p("valor_total_venda"),
            "units": clamped_log1p("quantidade_total_itens"),
        }
    )


def backtest(
    star: Star, years: Sequence[int] = TEST_YEARS, observed_until: date = REPORT_DAY
) -> DataFrame:
    """Return each test year's sales with their label and the probability from that year's model.

    Excludes sales whose 90-day label horizon extends past `observed_until`.
    """
    sales = materialize(sale_totals(star))
    examples = materialize(
        sale_features(label_rows(sales, SALE_ORDER), star.read(model.DIM_CLIENTE))
        .filter(col("data_venda") <= lit(observed_until - timedelta(HORIZON_DAYS)))
        .select(*SALE_KEY, *FEATURES, LABEL)
    )
    by_year = run_concurrently(
        sales.sparkSession, lambda year: _predict_year(examples, year), years
    )
    predictions = union_with_label(dict(zip(years, by_year)), "test_year").select(
        *SALE_KEY, "test_year", "train_rows", LABEL, "probability"
    )
    for result in sorted(evaluate(predictions, LABEL, groups=["test_year"]).collect()):
        log.info("test year %d: ROC AUC %s", result.test_year, result.roc_auc)
    return predictions


def _predict_year(examples: DataFrame, year: int) -> DataFrame:
    has_mature_label = col("data_venda") < lit(
        date(year, 1, 1) - timedelta(HORIZON_DAYS)
    )
    test_examples = examples.filter(F.year("data_venda") == year)
    with TrainingSet(
        examples.filter(has_mature_label), FEATURES, LABEL, SALE_KEY
    ) as training:
        predictions = training.predict(
            LogisticRegression(regParam=0.001), test_examples
        )
    return predictions.withColumn("train_rows", lit(training.size).cast("bigint"))

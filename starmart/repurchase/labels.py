"""Compute the repurchase label: whether the customer's next purchase occurs within 90 days.

Labels can be computed per slice row or per sale. At slice-row grain, which the models train on, a
later installment of the same sale counts as a repurchase after 0 days. At sale grain it does not.

To avoid sorting all of a customer's rows in one task, only their distinct purchase dates are
sorted, and that count is bounded by the date range. This is sufficient because every row except
the last of its day has its next purchase on the same day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from starmart.functions.numbers import ratio, total
from starmart.operators.joins import skew_join

HORIZON_DAYS = 90

NEXT_PURCHASE = "proxima_compra"
GAP = "dias_para_proxima_compra"
LABEL = "target_recompra_90d"
LABEL_COLUMNS = {NEXT_PURCHASE: "date", GAP: "int", LABEL: "int"}

PURCHASE_DAY = ["id_dim_cliente", "data_venda"]

# Sort keys for rows with the same customer and day: ascending, nulls last.
SLICE_ORDER = ("numero_nf", "numero_parcela", "id_dim_vendedor", "id_dim_conta_receber")
SALE_ORDER = ("numero_nf", "id_dim_vendedor")


def label_days(purchase_days: DataFrame) -> DataFrame:
    """Add the label columns to a DataFrame with one row per customer and day."""
    customer_window = Window.partitionBy("id_dim_cliente").orderBy("data_venda")
    return _with_label(purchase_days, lead("data_venda").over(customer_window))


def label_rows(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the label columns; `order_cols` must uniquely order rows within a customer and day.

    A customer's last row gets a null next purchase and label 0. `df` is scanned twice.
    """
    sort_key = struct(
        *(expr for name in order_cols for expr in (isnull(name), col(name)))
    )
    days = label_days(df.groupBy(*PURCHASE_DAY).agg(F.max(sort_key).alias("_last")))
    days = days.select(*PURCHASE_DAY, "_last", col(NEXT_PURCHASE).alias("_next_day"))
    is_last_of_day = sort_key == col("_last")
    next_purchase = when(is_last_of_day, col("_next_day")).otherwise(col("data_venda"))
    labelled = _with_label(skew_join(df, days, PURCHASE_DAY, "left"), next_purchase)
    return labelled.drop("_last", "_next_day")


def class_balance(df: DataFrame) -> DataFrame:
    """Compute the row count and share per label for the 'all' and 'model' scopes.

    The 'model' scope excludes each customer's last row. Row order within a day does not affect the
    counts, so they are derived from daily aggregates without labelling individual rows.
    """
    totals = label_days(df.groupBy(*PURCHASE_DAY).count()).agg(
        total(col("count") - 1 + col(LABEL)).alias("repurchased"),
        count_if(col(GAP) > HORIZON_DAYS).alias("lapsed"),
        count_if(isnull(GAP)).alias("last"),
    )
    positives = col("repurchased")
    negatives = {"all": col("lapsed") + col("last"), "model": col("lapsed")}
    class_structs = [
        struct(
            lit(scope).alias("scope"),
            lit(label).alias(LABEL),
            row_count.alias("row_count"),
            ratio(row_count, negatives[scope] + positives).alias("share"),
        )
        for scope in negatives
        for label, row_count in enumerate([negatives[scope], positives])
    ]
    return totals.select(inline(array(*class_structs)))


def _with_label(df: DataFrame, next_purchase: Column) -> DataFrame:
    return (
        df.withColumn(NEXT_PURCHASE, next_purchase)
        .withColumn(GAP, datediff(NEXT_PURCHASE, "data_venda"))
        .withColumn(LABEL, when(col(GAP) <= HORIZON_DAYS, 1).otherwise(0))
    )

"""Customer activity, RFM, cohort retention and survival reports.

Windows partitioned by customer run on one row per day or month. This bounds partition size by the
calendar and limits skew from the walk-in customer, who may account for a large share of all sales.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lead,
    lit,
    product,
    trunc,
    when,
)

from starmart.functions.dates import date_from_key, month_index
from starmart.functions.numbers import money_total, ratio
from starmart.operators.ordering import running_totals
from starmart.reports import REPORT_DAY
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.slice import sale_totals
from starmart.warehouse.star import Star

RFM_SCORES = 5


def customer_activity(star: Star, day: date = REPORT_DAY) -> DataFrame:
    """Return each customer's days since the last sale, sale count and total spend as of `day`."""
    return (
        sale_totals(star)
        .filter(col("data_venda") <= lit(day))
        .groupBy("id_dim_cliente")
        .agg(
            datediff(lit(day), F.max("data_venda")).alias("recency_days"),
            count("*").alias("frequency"),
            money_total("valor_total_venda").alias("monetary"),
        )
    )


def rfm_scores(star: Star, day: date = REPORT_DAY) -> DataFrame:
    """Return `customer_activity` with an exact quintile score from 1 to 5 for each measure.

    A score is based on the share of customers who rank strictly lower, so ties get the same score.
    Only each score's lower bound, at most fifteen values in all, is collected to the driver.
    """
    customers = materialize(customer_activity(star, day))
    ranking_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    value_counts = (
        customers.withColumns(ranking_exprs)
        .unpivot([], list(ranking_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    thresholds = (
        running_totals(value_counts, ["merit"], "count", groups=["measure"])
        .groupBy(
            "measure",
            expr(f"1 + ({RFM_SCORES} * sum_before) div sum_all").alias("score"),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    score_exprs = dict.fromkeys(ranking_exprs, lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        score_exprs[measure] = when(
            ranking_exprs[measure] >= lower_bound, score
        ).otherwise(score_exprs[measure])
    return customers.withColumns(score_exprs)


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month."""
    month = trunc(date_from_key("id_dim_tempo_venda"), "month")
    active_months = (
        star.sale_amounts()
        .groupBy("id_dim_cliente", month.alias("month"))
        .agg(F.sum("valor_venda_real").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_dim_cliente"))
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = (
        active_months.groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            money_total("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def survival_curve(star: Star, day: date = REPORT_DAY) -> DataFrame:
    """Return the Kaplan-Meier probability of no repurchase by customer type and days elapsed.

    The interval after a customer's last purchase is right-censored at `day`. Dropping censored
    intervals, as the training set does, overestimates customer loyalty.
    """
    customer_window = Window.partitionBy("id_dim_cliente").orderBy("bought")
    purchase_intervals = (
        star.sale_amounts()
        .select("id_dim_cliente", "id_dim_tempo_venda")
        .distinct()
        .withColumn("bought", date_from_key("id_dim_tempo_venda"))
        .filter(col("bought") <= lit(day))
        .withColumn("bought_again", lead("bought").over(customer_window))
        .withColumn("wait_days", datediff(coalesce("bought_again", lit(day)), "bought"))
    )
    duration_counts = (
        purchase_intervals.join(star.read(model.DIM_CLIENTE), "id_dim_cliente")
        .groupBy("tipo_cliente", "wait_days")
        .agg(count("*").alias("ended"), count("bought_again").alias("repurchases"))
    )
    type_window = Window.partitionBy("tipo_cliente")
    at_risk = F.sum("ended").over(type_window.orderBy(desc("wait_days")))
    survival = product(1 - ratio("repurchases", "at_risk")).over(
        type_window.orderBy("wait_days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "tipo_cliente",
        "wait_days",
        "at_risk",
        "repurchases",
        (col("ended") - col("repurchases")).alias("censored"),
        survival.alias("survival"),
    )

"""Forecast a year of monthly revenue per product category from historical sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    element_at,
    explode,
    greatest,
    lit,
    regr_intercept,
    when,
)

from starmart.functions.numbers import money_total, zero_if_null, ratio_or_zero
from starmart.reports import REPORT_DAY
from starmart.reports.sales import category_sales
from starmart.storage.scratch import materialize
from starmart.warehouse.star import Star

MONTHS = list(range(1, 13))


def forecast_categories(
    star: Star, year: int = REPORT_DAY.year, history_years: int = 4
) -> DataFrame:
    """Return forecast, actual and prior-year revenue per category for each month of `year`.

    The forecast is the expected annual total times the category's and the month's shares of revenue
    in the preceding `history_years`. Trend and seasonality are estimated across all categories
    because monthly revenue for a single category is too noisy. Sales from `year` onward do not
    affect the forecast. Every category sold before `year` is listed, even if it has only older sales.
    """
    # After this aggregation, there is one row per calendar month and category lookup name.
    monthly = materialize(
        category_sales(star)
        .filter(col("ano") <= year)
        .groupBy("categoria", "ano", "mes")
        .agg(money_total("valor_venda_real").alias("revenue"))
    )
    history = monthly.filter(col("ano") < year)
    is_recent = col("ano") >= year - history_years
    expected_total, monthly_shares = _forecast_total_and_shares(
        history.filter(is_recent), year
    )

    forecasts = (
        history.groupBy("categoria")
        .agg(greatest(_sum_revenue_if(is_recent), lit(0)).alias("weight"))
        .withColumn(
            "share", ratio_or_zero("weight", F.sum("weight").over(Window.partitionBy()))
        )
        .withColumn("mes", explode(lit(MONTHS)))
        .withColumn("season", element_at(lit(monthly_shares), col("mes")))
    )
    actuals = monthly.groupBy("categoria", "mes").agg(
        _sum_revenue_if(col("ano") == year).alias("actual"),
        _sum_revenue_if(col("ano") == year - 1).alias("last_year"),
    )
    return forecasts.join(actuals, ["categoria", "mes"], "left").select(
        "categoria",
        "mes",
        zero_if_null("actual").alias("actual"),
        zero_if_null("last_year").alias("last_year"),
        (expected_total * col("share") * col("season")).alias("forecast"),
    )


def _forecast_total_and_shares(
    history: DataFrame, year: int
) -> tuple[float, list[float]]:
    """Return the linear trend forecast for `year` and each month's share of annual revenue.

    Only years with sales in all twelve months are used, unless there are none. A partial first year
    or a few mistyped dates would otherwise look like steep growth.
    """
    yearly = history.groupBy("ano").agg(
        F.sum("revenue").cast("double").alias("total"),
        count_distinct("mes").alias("months"),
        array(*(_sum_revenue_if(col("mes") == month) for month in MONTHS)).alias(
            "by_month"
        ),
    )
    max_months = F.max("months").over(Window.partitionBy())
    train_df = yearly.withColumn("fullest", max_months).filter(
        "months = 12 OR fullest < 12"
    )
    trend = coalesce(regr_intercept("total", col("ano") - year), avg("total"))
    estimates = [trend, *(F.sum(element_at("by_month", month)) for month in MONTHS)]
    total, *by_month = train_df.agg(
        *(greatest(value, lit(0.0)) for value in estimates)
    ).first()
    return total, [
        revenue / sum(by_month) if any(by_month) else 0.0 for revenue in by_month
    ]


def _sum_revenue_if(condition: Column) -> Column:
    return money_total(when(condition, col("revenue")))

"""Report entry points that read a directory of source tables and use the default periods."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import customers, finance, sales, sketches
from starmart.sources.extract import parquet_source
from starmart.storage.scratch import scratch_folder
from starmart.warehouse.derived import derived_star


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by month, quarter, year and overall, per category and across categories."""
    return sales.rollup(derived_star(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    return sales.top_products(derived_star(spark, source_dir))


def seller_monthly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sellers by monthly revenue, including previous-month and year-to-date revenue."""
    return sales.seller_ranking(derived_star(spark, source_dir))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative share of revenue."""
    return sales.abc_classes(derived_star(spark, source_dir))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's open receivables as of the report date, by aging bucket."""
    return finance.receivables_aging(derived_star(spark, source_dir))


def daily_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return receivables, payables and the running balance for every calendar day."""
    return finance.daily_cash_flow(derived_star(spark, source_dir))


def open_titles_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of open and overdue titles at each month end."""
    return finance.open_titles_by_month(parquet_source(spark, source_dir))


def payment_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute payment delay statistics by year, customer type and payment method."""
    return finance.payment_delays(derived_star(spark, source_dir))


def sales_to_overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales to customers who had overdue receivables on the sale date."""
    return finance.sales_to_overdue_customers(derived_star(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(derived_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(derived_star(spark, source_dir))


def repurchase_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the survival curve of time to repurchase for each customer type."""
    return customers.survival_curve(derived_star(spark, source_dir))


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and period from stored monthly sketches."""
    folder = scratch_folder(spark, "buyer-summaries")
    summaries = sketches.store_buyer_summaries(derived_star(spark, source_dir), folder)
    return sketches.distinct_buyers(summaries.read())


def approx_active_customers_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct active customers for each day over a rolling 90-day window."""
    return sketches.active_customers(derived_star(spark, source_dir))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot product, customer and seller keys in the raw sales tables."""
    return sketches.hot_keys(parquet_source(spark, source_dir))

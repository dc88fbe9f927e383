"""Run the insight jobs directly on a directory of source tables, using default parameters."""

from pyspark.sql import DataFrame, SparkSession

from starmart.insights import (
    anomalies,
    baskets,
    forecast,
    identity,
    late_payment,
    recommend,
    segments,
)
from starmart.reports.customers import customer_activity
from starmart.sources.extract import parquet_source
from starmart.sources.tables import CONTA_PAGAR
from starmart.warehouse.derived import derived_star


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer records that ever shared a tax number as merge candidates."""
    return identity.identity_groups(parquet_source(spark, source_dir))


def similar_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exact and fuzzy name matches that suggest duplicate customer records."""
    return identity.similar_names(derived_star(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all sets of products frequently bought on the same invoice."""
    return baskets.frequent_product_sets(derived_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        customer_activity(derived_star(spark, source_dir))
    )


def late_payment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability of late payment for recent receivables."""
    return late_payment.predict_late_payments(derived_star(spark, source_dir))


def forecast_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual monthly revenue per category for the reporting year."""
    return forecast.forecast_categories(derived_star(spark, source_dir))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the top ten products for each customer's next purchase."""
    return recommend.recommend(derived_star(spark, source_dir))


def recommendation_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hit rates on held-out purchases for the recommender and a best-seller baseline."""
    return recommend.hit_rates(derived_star(spark, source_dir))


def unusual_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag payables with anomalous amounts, dates or terms for review before payment."""
    return anomalies.detect_payable_anomalies(
        parquet_source(spark, source_dir).rows(CONTA_PAGAR)
    )

"""Recommend products for each customer's next purchase.

The probability that a customer's next line item is a given product is a weighted blend of three
signals: purchase history, popularity within the categories they buy from, and overall popularity.
The weights are fitted by predicting each customer's latest purchase from their earlier ones, so
recommendations are personalized only as far as the data supports and fall back to best sellers.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
)

from starmart.functions.numbers import zero_if_null, ratio, ratio_or_zero, total
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.operators.versions import latest
from starmart.schema import literal_array
from starmart.storage.scratch import materialize
from starmart.warehouse.star import Star

log = logging.getLogger(__name__)

CUSTOMER = "id_dim_cliente"
PRODUCT = "id_dim_produto"
DAY = "id_dim_tempo_venda"

ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


@dataclass(frozen=True)
class BlendWeights:
    """Weights for purchase history and category affinity; overall popularity gets the remainder."""

    own: float
    category: float

    @property
    def overall(self) -> float:
        return 1 - self.own - self.category

    def terms(self) -> dict[str, Column]:
        """Return each signal's weighted score term, using the `PurchaseFrequencies` columns."""
        category_affinity = ratio_or_zero("in_category", "in_all")
        return {
            "bought_before": self.own * ratio_or_zero("count", "in_all"),
            "favourite_category": self.category
            * category_affinity
            * col("share_of_category"),
            "best_seller": self.overall * col("popularity"),
        }

    def score(self) -> Column:
        return sum(self.terms().values())

    def reason(self) -> Column:
        """Return the name of the term that contributes most to the score."""
        named_terms = [
            struct(term.alias("part"), lit(name).alias("name"))
            for name, term in self.terms().items()
        ]
        return greatest(*named_terms)["name"]


BEST_SELLERS = BlendWeights(0.0, 0.0)
_WEIGHTS = (0.01, 0.1, 0.25, 0.45, 0.7, 0.9)
CANDIDATE_BLENDS = [
    BlendWeights(own, category)
    for own in _WEIGHTS
    for category in _WEIGHTS
    if own + category < 1
]


class PurchaseFrequencies:
    """Product purchase frequencies per customer, per category and overall."""

    def __init__(self, purchases: DataFrame):
        self.size = purchases.count()
        purchases = _repartition_by_size(purchases, self.size, CUSTOMER, PRODUCT)
        self.own = materialize(
            purchases.groupBy(CUSTOMER, "categoria", PRODUCT).count()
        )
        product_counts = self.own.groupBy("categoria", PRODUCT).agg(
            F.sum("count").alias("sold")
        )
        # The window partitions below hold only one row per category, globally or per customer.
        category_counts = (
            product_counts.groupBy("categoria")
            .agg(F.sum("sold").alias("category_sold"))
            .withColumn("all_sold", F.sum("category_sold").over(Window.partitionBy()))
        )
        self.products = materialize(
            skew_join(product_counts, category_counts, "categoria").select(
                "categoria",
                PRODUCT,
                ratio("sold", "category_sold").alias("share_of_category"),
                ratio("sold", "all_sold").alias("popularity"),
            )
        )
        self.tastes = materialize(
            _repartition_by_size(self.own, self.size, CUSTOMER, "categoria")
            .groupBy(CUSTOMER, "categoria")
            .agg(F.sum("count").alias("in_category"))
            .withColumn(
                "in_all", F.sum("in_category").over(Window.partitionBy(CUSTOMER))
            )
        )

    def describe(self, purchase_counts: DataFrame) -> DataFrame:
        """Join scoring features onto rows with the `own` schema, dropping products with no sales."""
        enriched_df = skew_join(
            purchase_counts, self.products.drop("categoria"), PRODUCT
        )
        return skew_join(enriched_df, self.tastes, [CUSTOMER, "categoria"], "left")

    def offers(self, blend: BlendWeights, top: int) -> DataFrame:
        """Return each customer's `top` products, with the same result as scoring every product.

        Among products a customer has not bought, a category's best sellers outscore the rest, and
        in categories they have not bought from, only popularity counts. It is therefore enough to
        score their past purchases, their categories' best sellers and the overall best sellers.
        The popularity term of the last overall best seller is a lower bound on the top scores.
        """
        sort_cols = [desc("popularity"), PRODUCT]
        category_rank = row_number().over(
            Window.partitionBy("categoria").orderBy(*sort_cols)
        )
        category_top = self.products.withColumn("place", category_rank).filter(
            col("place") <= top
        )
        overall_top = self.products.orderBy(*sort_cols).take(top)
        best_sellers = inline(literal_array(dict(self.products.dtypes), overall_top))
        candidates = {
            "own": self.describe(self.own),
            "category": skew_join(self.tastes, category_top, "categoria"),
            "overall": self.tastes.select(CUSTOMER)
            .distinct()
            .select(CUSTOMER, best_sellers),
        }
        min_score = blend.overall * min(
            (row.popularity for row in overall_top), default=0.0
        )
        scored_df = (
            union_with_label(candidates, "found_in")
            .withColumns({"score": blend.score(), "reason": blend.reason()})
            .filter(col("score") >= min_score)
            .select(CUSTOMER, PRODUCT, "categoria", "score", "reason")
        )
        # Repartition because Spark would size tasks by the input rows, which candidates far outnumber.
        scored_df = _repartition_by_size(
            scored_df, self.size + top * self.tastes.count(), CUSTOMER, PRODUCT
        )
        # Deduplicate by highest score, which comes from the candidate source with the most features.
        rank_window = Window.partitionBy(CUSTOMER).orderBy(desc("score"), PRODUCT)
        return (
            latest(scored_df, [CUSTOMER, PRODUCT], "score")
            .withColumn("offer_rank", row_number().over(rank_window))
            .filter(col("offer_rank") <= top)
            .select(CUSTOMER, "offer_rank", *scored_df.columns[1:])
        )


def extract_purchases(star: Star) -> DataFrame:
    """Materialize distinct purchases by customer, day and product, excluding returns."""
    sales = star.sales_with_category().filter(zero_if_null("quantidade") >= 0)
    with _sized_shuffle_partitions(sales.sparkSession, star.most_sales()):
        return materialize(sales.select(CUSTOMER, DAY, "categoria", PRODUCT).distinct())


def hold_out_latest(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into (train, holdout), holding out each repeat customer's latest day."""
    last_days = (
        purchases.groupBy(CUSTOMER)
        .agg(F.min(DAY).alias("first_day"), F.max(DAY).alias(DAY))
        .filter(col("first_day") < col(DAY))
    )
    return (
        skew_join(purchases, last_days, [CUSTOMER, DAY], "left_anti"),
        skew_join(purchases, last_days, [CUSTOMER, DAY], "left_semi"),
    )


def fit_blend_weights(purchases: DataFrame) -> BlendWeights:
    """Select the weights that maximize holdout log-likelihood, using a single-pass grid search."""
    train_df, holdout_df = hold_out_latest(purchases)
    freqs = PurchaseFrequencies(materialize(train_df))
    features = freqs.describe(
        holdout_df.join(freqs.own, [CUSTOMER, "categoria", PRODUCT], "left")
    )
    log_likelihoods = features.agg(
        *(total(F.log(blend.score())) for blend in CANDIDATE_BLENDS)
    ).first()
    best_blend = CANDIDATE_BLENDS[log_likelihoods.index(max(log_likelihoods))]
    log.info("learnt %s", best_blend)
    return best_blend


def recommend(star: Star, top: int = 10) -> DataFrame:
    """Recommend `top` products per customer with purchases, including the score and main reason."""
    purchases = extract_purchases(star)
    with _sized_shuffle_partitions(purchases.sparkSession, purchases.count()):
        return materialize(
            PurchaseFrequencies(purchases).offers(fit_blend_weights(purchases), top)
        )


def hit_rates(star: Star, top: int = 10) -> DataFrame:
    """Evaluate recommendations on held-out purchases against a best-seller baseline.

    `hit_rate` is the fraction of customers whose latest purchase includes a recommended product,
    and `recall` is the fraction of products in those purchases that were recommended.
    """
    purchases = extract_purchases(star)
    with _sized_shuffle_partitions(purchases.sparkSession, purchases.count()):
        return materialize(_compute_hit_rates(purchases, top))


def _compute_hit_rates(purchases: DataFrame, top: int) -> DataFrame:
    train_df, holdout_df = map(materialize, hold_out_latest(purchases))
    freqs = PurchaseFrequencies(train_df)
    results = {}
    for method, blend in {
        "blend": fit_blend_weights(train_df),
        "best_sellers": BEST_SELLERS,
    }.items():
        per_customer = (
            holdout_df.join(freqs.offers(blend, top), [CUSTOMER, PRODUCT], "left")
            .groupBy(CUSTOMER)
            .agg(count("*").alias("products"), count("offer_rank").alias("hits"))
        )
        results[method] = per_customer.agg(
            count("*").alias("customers"),
            ratio(count_if(col("hits") > 0), count("*")).alias("hit_rate"),
            ratio(F.sum("hits"), F.sum("products")).alias("recall"),
        )
    return union_with_label(results, "method")


def _repartition_by_size(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the estimated row count `size`."""
    return rows.repartition(_partition_count(rows.sparkSession, size), *key)


@contextmanager
def _sized_shuffle_partitions(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily configure enough shuffle partitions to process `size` rows.

    Spark sizes partitions by compressed bytes, but narrow id rows need ten times that to sort or
    hash. Unlike `_repartition_by_size` before a join, this still lets Spark split skewed partitions.
    The settings are session-wide, so concurrent jobs may get more partitions, but never fewer.
    """
    num_partitions = _partition_count(spark, size)
    overrides = {}
    if num_partitions > spark.sparkContext.defaultParallelism:
        overrides[_COALESCE_PARTITIONS_CONF] = "false"
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)):
        overrides[_SHUFFLE_PARTITIONS_CONF] = str(num_partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _partition_count(spark: SparkSession, size: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK))

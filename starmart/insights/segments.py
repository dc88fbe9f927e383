"""Customer segmentation: k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, stddev_pop, struct, when

from starmart.functions.numbers import clamped_log1p
from starmart.learning import SEED
from starmart.learning.models import partition_count
from starmart.session import run_concurrently
from starmart.storage.scratch import cached, materialize

MEASURES = {
    "z_recency": "recency_days",
    "z_frequency": "frequency",
    "z_monetary": "monetary",
}


def standardize(activity_df: DataFrame) -> DataFrame:
    """Return each customer's RFM z-scores, computed on a log scale so outliers don't dominate."""
    log_cols = {name: clamped_log1p(measure) for name, measure in MEASURES.items()}
    # Floating-point error can give a constant column a nonzero stddev; avoid dividing by it.
    stddevs = {
        name: when(F.min(col) < F.max(col), stddev_pop(col))
        for name, col in log_cols.items()
    }
    stats_df = activity_df.agg(
        *(struct(avg(log_cols[name]), stddevs[name]) for name in MEASURES)
    )
    z_scores = [
        ((col - mean) / stddev if stddev else lit(0.0)).alias(name)
        for (name, col), (mean, stddev) in zip(log_cols.items(), stats_df.first())
    ]
    return activity_df.select("id_dim_cliente", *z_scores)


def segment_customers(activity_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the output of `standardize` with a `segment` column, numbered by ascending spend."""
    activity_df = materialize(activity_df)
    scaled_df = standardize(activity_df)
    num_customers = activity_df.count()
    if not num_customers:
        return scaled_df.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*MEASURES))
    # Deduplicate and sort the points so the seeded initialization gives reproducible segments.
    weighted_df = (
        scaled_df.groupBy(*MEASURES)
        .agg(count("*").alias("customers"), F.min("id_dim_cliente").alias("first_id"))
        .repartition(partition_count(num_customers), "first_id")
        .sortWithinPartitions("first_id")
        .select(feature_vector.alias("features"), "customers")
    )
    with cached(weighted_df):
        model = _fit_best_kmeans(weighted_df, num_segments)

    sort_keys = [tuple(reversed(center)) for center in model.clusterCenters()]
    segment_ids = lit([sorted(sort_keys).index(key) for key in sort_keys])
    clustered_df = model.transform(scaled_df.withColumn("features", feature_vector))
    return clustered_df.select(
        *scaled_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_best_kmeans(weighted_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit both init modes and return the model with the fewest empty clusters, then lowest cost.

    k-means|| spreads its initial centers out, while random initialization never picks too few.
    """

    def fit(init_mode: str) -> KMeansModel:
        params = {
            "k": num_segments,
            "initMode": init_mode,
            "maxIter": 200,
            "tol": 1e-3,
            "seed": SEED,
        }
        # The block solver fails if initialization finds fewer than k centers.
        return KMeans(weightCol="customers", solver="row", **params).fit(weighted_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_nonempty, model.summary.trainingCost

    return min(
        run_concurrently(weighted_df.sparkSession, fit, ["k-means||", "random"]),
        key=selection_key,
    )

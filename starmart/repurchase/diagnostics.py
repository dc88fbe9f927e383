"""Pre-training diagnostics: baseline metrics, feature statistics and training-serving skew."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from starmart.functions.numbers import is_finite, ratio_or_zero
from starmart.learning.metrics import evaluate
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.repurchase.features import NUMERIC_FEATURES, TEXT_FEATURES
from starmart.repurchase.labels import LABEL
from starmart.schema import literal_df
from starmart.storage.scratch import materialize

# The baseline is fitted on sales before this date and evaluated on the rest.
BASELINE_CUTOFF = date(2024, 1, 1)
BASELINE_FEATURES = ("numero_parcela", *TEXT_FEATURES)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def baseline_metrics(examples: DataFrame, cutoff: date = BASELINE_CUTOFF) -> DataFrame:
    """Evaluate a frequency-based baseline that trained models should outperform.

    A row's score is the repurchase rate of pre-cutoff rows with the same `BASELINE_FEATURES`,
    falling back to the base rate. Scores above the base rate are predicted positive.
    """
    # A struct join key is null-safe: null fields compare as equal.
    keyed = examples.withColumn("profile", struct(*BASELINE_FEATURES))
    is_train = col("data_venda") < lit(cutoff)
    train_counts = materialize(
        keyed.filter(is_train)
        .groupBy("profile")
        .agg(F.sum(LABEL).alias("repurchased"), count("*").alias("seen"))
    )
    (base_rate,) = train_counts.agg(
        ratio_or_zero(F.sum("repurchased"), F.sum("seen"))
    ).first()
    score = coalesce(col("repurchased") / col("seen"), lit(base_rate))
    test_examples = skew_join(keyed.filter(~is_train), train_counts, "profile", "left")
    return evaluate(
        test_examples.withColumn("score", score), LABEL, "score", threshold=base_rate
    )


def feature_roc_auc(examples: DataFrame) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC; below 0.5 means an inverse association."""
    values = examples.unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value")
    feature_names = literal_df(
        examples.sparkSession,
        {"feature": "string"},
        [[name] for name in NUMERIC_FEATURES],
    )
    padded_values = values.unionByName(feature_names, allowMissingColumns=True)
    return evaluate(padded_values, LABEL, "value", groups=["feature"]).select(
        "feature",
        (col("tp") + col("fn")).alias("positives"),
        (col("tn") + col("fp")).alias("negatives"),
        "roc_auc",
    )


def feature_quantiles(
    examples: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per numeric feature and class, with relative rank error <= 1/10,000."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        examples.withColumns(
            {name: col(name).cast("double") for name in NUMERIC_FEATURES}
        )
        .unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", LABEL)
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, accuracy=10_000).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "feature", LABEL, "value_count", inline(arrays_zip("percentile", "estimate"))
    )
    return exploded.select("feature", LABEL, "percentile", "value_count", "estimate")


def request_skew(examples: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare category frequencies in training data and raw requests, flagging unseen values."""
    datasets = {"store": examples, "request": requests}
    counts = (
        union_with_label(
            {side: df.select(*TEXT_FEATURES) for side, df in datasets.items()}, "side"
        )
        .unpivot("side", list(TEXT_FEATURES), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            *(count_if(col("side") == side).alias(f"{side}_rows") for side in datasets)
        )
    )
    # Request values are free text with unbounded cardinality, so use a join instead of a window.
    totals = counts.groupBy("feature").agg(
        *(F.sum(f"{side}_rows").alias(side) for side in datasets)
    )
    return skew_join(counts, totals, "feature").select(
        *counts.columns,
        *(
            ratio_or_zero(f"{side}_rows", side).alias(f"{side}_share")
            for side in datasets
        ),
        (col("store_rows") == 0).alias("unseen"),
    )


def request_drift(examples: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure drift in each numeric feature between the training data and the requests.

    `stability_index` is the population stability index over power-of-two bins: below 1, below 2,
    below 4 and so on. Under 0.1 is commonly read as stable, and over 0.25 as a reason to retrain.
    Additive smoothing adds 0.5 to both counts in every non-empty bin to avoid zero proportions.
    """
    datasets = {"store": examples, "request": requests}
    numeric_cols = [col(name).cast("double") for name in NUMERIC_FEATURES]
    # Use the bit length of the integer part; unlike a logarithm, it is exact at bin edges.
    bit_length = length(F.bin(least("value", lit(2.0**62)).cast("bigint")))
    bin_counts = (
        union_with_label(
            {side: df.select(*numeric_cols) for side, df in datasets.items()}, "side"
        )
        .unpivot("side", list(NUMERIC_FEATURES), "feature", "value")
        .filter(is_finite("value"))
        .groupBy("feature", when(col("value") >= 1, bit_length).otherwise(0))
        .agg(*(count_if(col("side") == side).alias(side) for side in datasets))
    )
    smoothed = [col(side) + 0.5 for side in datasets]
    expected, actual = (
        n / F.sum(n).over(Window.partitionBy("feature")) for n in smoothed
    )
    return (
        bin_counts.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"{side}_values") for side in datasets),
            F.sum("shift").alias("stability_index"),
        )
    )

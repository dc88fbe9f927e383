"""Exact evaluation metrics for a binary classifier, with class 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from starmart.functions.numbers import zero_if_null, ratio, ratio_or_zero, total
from starmart.operators.ordering import running_totals

COUNTS = ("tp", "fp", "tn", "fn")
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def evaluate(
    df: DataFrame,
    label_col: str,
    score_col: str = "probability",
    threshold: float = 0.5,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute `COUNTS` and `METRICS` per group, predicting 1 for scores above `threshold`.

    Rows with a null score are ignored. A zero denominator gives 0, except that ROC AUC is null
    unless both classes are present. ROC AUC is the fraction of correctly ranked positive-negative
    pairs, with ties counting half. It is computed per distinct score, without binning the scores
    or enumerating the pairs.
    """
    has_score = col(score_col).isNotNull()
    score_counts_df = df.groupBy(*groups, score_col).agg(
        count_if(has_score & (col(label_col) == 1)).alias("positives"),
        count_if(has_score & (col(label_col) == 0)).alias("negatives"),
    )
    predicted_positive = col(score_col) > threshold
    # Twice the number of correctly ranked pairs; this overflows a bigint beyond a few billion rows.
    doubled_concordant_pairs = col("positives").cast("decimal(19,0)") * (
        2 * col("sum_before") + col("negatives")
    )
    confusion_df = (
        running_totals(score_counts_df, [score_col], "negatives", groups)
        .groupBy(*groups)
        .agg(
            _sum_if(predicted_positive, "positives").alias("tp"),
            _sum_if(predicted_positive, "negatives").alias("fp"),
            _sum_if(~predicted_positive, "negatives").alias("tn"),
            _sum_if(~predicted_positive, "positives").alias("fn"),
            F.sum(doubled_concordant_pairs).alias("doubled_wins"),
        )
    )
    tp, fp, tn, fn = map(col, COUNTS)
    return confusion_df.select(
        *groups,
        *COUNTS,
        ratio_or_zero(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        ratio("doubled_wins", 2.0 * (tp + fn) * (tn + fp)).alias("roc_auc"),
    )


def threshold_table(df: DataFrame, label_col: str) -> DataFrame:
    """Compute confusion counts and metrics for `probability` >= 0%, 1%, ... 100%."""
    probability = col("probability")
    rounded_pct = F.round(probability * 100).cast("int")
    # Compare against the threshold itself so 0.29 is not treated as 28.999... percent.
    floor_pct = when(probability >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    thresholds_df = df.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    histogram_df = (
        df.filter(probability.isNotNull())
        .select(floor_pct.alias("threshold_pct"), label_col)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    # Unpartitioned windows are safe here: they cover only the 101 threshold rows.
    cumulative_window = Window.orderBy(desc("threshold_pct"))
    below_threshold_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    confusion_df = histogram_df.select(
        "threshold_pct",
        F.sum("positives").over(cumulative_window).alias("tp"),
        F.sum("negatives").over(cumulative_window).alias("fp"),
        zero_if_null(F.sum("positives").over(below_threshold_window)).alias("fn"),
        zero_if_null(F.sum("negatives").over(below_threshold_window)).alias("tn"),
    )
    tp, fp, tn, fn = map(col, COUNTS)
    precision = ratio_or_zero(tp, tp + fp)
    return confusion_df.withColumns(
        {
            "precision": precision,
            "recall": ratio_or_zero(tp, tp + fn),
            "false_positive_rate": ratio_or_zero(fp, fp + tn),
            "lift": ratio_or_zero(precision, ratio(tp + fn, tp + fp + tn + fn)),
        }
    )


def _sum_if(condition: Column, count_col: str) -> Column:
    return total(when(condition, col(count_col)))

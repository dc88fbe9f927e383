"""An exact, deterministic stratified split."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)


def holdout_size(rows: Column, fraction: Fraction) -> Column:
    """Return the number of rows to hold out from a stratum of size `rows`, rounded up."""
    return ceil(rows * fraction.numerator / fraction.denominator)


def mark_holdout(
    rows: DataFrame,
    stratum_col: str,
    key: Sequence[str],
    fraction: Fraction,
    seed: int,
    bucket_bits: int = 16,
) -> DataFrame:
    """Add `held_out`, true for exactly `fraction` of each non-null stratum's rows, rounded up.

    The rows with the smallest seeded hashes of their unique `key` are held out, so the split is
    independent of input order and partitioning. No stratum is fully sorted: counts per hash bucket
    identify the bucket containing the cutoff, and only that bucket (one row in 65,536 by default)
    is ranked. `rows` is read three times but never shuffled. One row per stratum is broadcast, so
    the number of strata must be small.
    """
    key_hash = xxhash64(lit(seed), *key)
    hashed = rows.withColumns(
        {
            "_place": struct(key_hash.alias("_draw"), *key),
            "_bucket": shiftright(key_hash, 64 - bucket_bits),
        }
    )

    stratum_window = Window.partitionBy(stratum_col)
    target_count = holdout_size(F.sum("count").over(stratum_window), fraction)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    cutoff_buckets = (
        hashed.groupBy(stratum_col, "_bucket")
        .count()
        .withColumn("_still_wanted", target_count - preceding_count)
        .filter(col("_still_wanted").between(1, col("count")))
    )

    cutoffs = (
        hashed.join(broadcast(cutoff_buckets), [stratum_col, "_bucket"])
        .withColumn("_rank", row_number().over(stratum_window.orderBy("_place")))
        .filter(col("_rank") == col("_still_wanted"))
        .select(stratum_col, col("_place").alias("_cut"))
    )
    with_cutoff = hashed.join(broadcast(cutoffs), stratum_col)
    return with_cutoff.select(
        *rows.columns, (col("_place") <= col("_cut")).alias("held_out")
    )

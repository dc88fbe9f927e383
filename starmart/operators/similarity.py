"""Find all pairs of strings at edit distance 1 without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from starmart.operators.joins import skew_join


def one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of rows, as structs `a` and `b`, whose `text_col` values are one edit apart.

    An edit inserts, deletes or substitutes one code point. `a` has the text that sorts first, and
    both rows match on the `within` columns. Rows must be unique on those columns plus `text_col`.

    Two distinct strings are one edit apart if and only if they share a prefix and suffix around at
    most one code point. Joining on a hash of the prefix and suffix therefore finds every pair, with
    no false positives except hash collisions: common words generate no extra candidates. `df` is
    read several times.
    """
    with_id = df.select(
        xxhash64(*within, text_col).alias("id"),
        struct(*df.columns).alias("row"),
        *within,
        text_col,
    )
    # Even `cut` values split between two code points; odd values delete one.
    splits = with_id.withColumn("cut", explode(sequence(lit(0), 2 * length(text_col))))
    prefix = left(text_col, shiftright("cut", 1))
    suffix = substr(text_col, shiftright(col("cut") + 1, 1) + 1)
    patterns = splits.select(xxhash64(*within, prefix, suffix).alias("pattern"), "id")

    # Size estimates ignore the explode, so hint a sort-merge join to avoid broadcasting patterns.
    pairs = (
        patterns.toDF("pattern", "id_a")
        .join(patterns.toDF("pattern", "id_b").hint("merge"), "pattern")
        .filter(col("id_a") != col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )
    for side in ("a", "b"):
        originals = with_id.select("id", "row").toDF(f"id_{side}", side)
        pairs = skew_join(pairs, originals, f"id_{side}")

    text_a = col("a")[text_col]
    text_b = col("b")[text_col]
    matches = pairs.filter((text_a < text_b) & (levenshtein(text_a, text_b, 1) == 1))
    for column in within:
        matches = matches.filter(col("a")[column].eqNullSafe(col("b")[column]))
    return matches.select("a", "b")

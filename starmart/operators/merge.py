"""Upsert a batch into a keyed table's rows and classify the resulting changes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, struct, when

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
REPEATED = "repeated"


def classify_merge_rows(
    batch: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    version_col: str | None = None,
    stripe: Column | None = None,
) -> DataFrame:
    """Return the merged rows, each with its `action`: inserted, updated, unchanged or kept.

    Values are compared with exact, null-safe equality; null keys never match. If `version_col` is
    set, only that column is compared, and a row that is not newer than the existing one has no
    effect. A key that is duplicated in the batch has one of its rows marked as repeated.

    Both inputs are shuffled once. `stripe` is a partitioning expression derived from the key that
    co-locates adjacent rows, so they compress far better and can be written without another shuffle.
    """
    value_cols = [name for name in batch.columns if name not in key_cols]
    is_new, row = col("_new"), struct(*value_cols)
    combined, key_window = _union_with_key_window(existing, batch, key_cols, stripe)
    window_exprs = {
        "_old": lag(row),
        "_after_new": lag(is_new),
        "_before_new": lead(is_new),
    }
    combined = combined.withColumns(
        {name: expr.over(key_window) for name, expr in window_exprs.items()}
    )

    old_row = col("_old")
    is_last = isnull("_before_new")
    action = (
        when(~is_new, KEPT)
        .when(col("_after_new") & is_last, REPEATED)
        .when(isnull(old_row[version_col] if version_col else "_after_new"), INSERTED)
        .when(
            col(version_col) > old_row[version_col] if version_col else row != old_row,
            UPDATED,
        )
        .otherwise(UNCHANGED)
    )
    merged = combined.filter(is_new | ~col("_before_new").eqNullSafe(True)).withColumn(
        ACTION, action
    )
    if version_col:
        latest_row = when(col(ACTION) == UNCHANGED, old_row).otherwise(row)
        merged = merged.withColumns({name: latest_row[name] for name in value_cols})
    return merged.select(*batch.columns, ACTION)


def with_merge_actions(
    merged: DataFrame,
    actions: DataFrame,
    key_cols: Sequence[str],
    stripe: Column | None = None,
) -> DataFrame:
    """Add each row's merge action to a merged table. Rows not in the batch are marked as kept."""
    combined, key_window = _union_with_key_window(merged, actions, key_cols, stripe)
    action = coalesce(lead(ACTION).over(key_window), lit(KEPT))
    return (
        combined.withColumn(ACTION, action)
        .filter("NOT _new")
        .select(*merged.columns, ACTION)
    )


def _union_with_key_window(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str], stripe: Column | None
) -> tuple[DataFrame, WindowSpec]:
    """Return the inputs' union, flagged by `_new`, and a per-key window with the old row first."""
    df = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True)), allowMissingColumns=True
    )
    df = df.withColumn("_keyless", col("_new") & reduce(or_, map(isnull, key_cols)))
    partition_cols = [*key_cols, "_keyless"]
    if stripe is not None:
        df = df.withColumn("_stripe", stripe).repartition("_stripe")
        partition_cols.append("_stripe")
    return df, Window.partitionBy(*partition_cols).orderBy("_new")

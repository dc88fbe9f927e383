"""Distributed running totals for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from starmart.functions.numbers import zero_if_null
from starmart.storage.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add per-group sums of `value_col`: `sum_before` over preceding rows and `sum_all` over all.

    `order_by` must be unique within a group. A plain window would sort each group in one task.
    Instead, rows are range-partitioned, each range is summed independently, and only the subtotals,
    about one per range, are combined in a single task. Range bounds are sampled, so the partitioned
    data is materialized before both steps read it.
    """
    partitioned = df.repartitionByRange(*groups, *order_by)
    with_range = materialize(
        partitioned.withColumn(
            "_range", struct(*groups, spark_partition_id().alias("_position"))
        )
    )

    group_window = Window.partitionBy(*(f"_range.{name}" for name in groups))
    subtotals = with_range.groupBy("_range").agg(F.sum(value_col).alias("_subtotal"))
    offsets = subtotals.select(
        "_range",
        _sum_before("_subtotal", group_window.orderBy("_range._position")).alias(
            "_offset"
        ),
        F.sum("_subtotal").over(group_window).alias("sum_all"),
    )

    local_sum = _sum_before(value_col, Window.partitionBy("_range").orderBy(*order_by))
    joined = with_range.withColumn("_within", local_sum).join(offsets, "_range")
    sum_before = col("_offset") + col("_within")
    return joined.select(*df.columns, sum_before.alias("sum_before"), "sum_all")


def _sum_before(value_col: str, window) -> Column:
    return zero_if_null(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )

"""Exact frequent itemset mining that scales to very large baskets.

Itemsets grow by one item per level and are always pruned at the global minimum support. For each
frequent itemset it contains, a basket retains only the later items that form a frequent extension.
A large basket therefore generates all its pairs once, and after that is limited to items that are
frequently bought together.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets of two or more items that occur in at least `min_count` baskets.

    `basket_items` must have distinct (`basket`, `item`) rows and is read twice. The result has the
    sorted array `items` and its exact support count, `baskets`.
    """
    candidates = basket_items.withColumn("prefix", F.slice(array("item"), 1, 0))
    levels = []
    while len(levels) < 2 or not levels[-1].isEmpty():
        if levels:
            candidates = _extend_itemsets(
                skew_join(candidates, levels[-1], ["item", "prefix"], "left_semi")
            )
        counts = candidates.groupBy("prefix", "item").agg(count("*").alias("baskets"))
        levels.append(materialize(counts.filter(col("baskets") >= min_count)))
    itemsets = reduce(DataFrame.unionByName, levels[1:])
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate size k+1 candidates from each basket's frequent k-itemsets (`prefix` plus `item`).

    Only frequent items are collected, which bounds each array at (rows / min_count) elements.
    """
    suffixes = materialize(
        itemsets.groupBy("basket", "prefix")
        .agg(sort_array(collect_list("item")).alias("endings"))
        .filter(size("endings") > 1)
    )
    extended = suffixes.select(
        "*", posexplode("endings").alias("place", "last")
    ).select(
        "basket",
        array_append("prefix", col("last")).alias("prefix"),
        F.slice("endings", col("place") + 2, size("endings")).alias("later"),
    )
    return extended.select("basket", "prefix", explode("later").alias("item"))

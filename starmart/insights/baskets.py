"""Market basket analysis of products frequently bought on the same invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size, substring_index

from starmart.functions.numbers import ratio
from starmart.operators.itemsets import frequent_itemsets
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.star import Star


def frequent_product_sets(
    star: Star, min_baskets: int = 10, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    invoice_id = substring_index("chave_negocio", "_", 1).cast("bigint")
    items = materialize(
        star.read(model.FATO_VENDA)
        .select(invoice_id.alias("basket"), col("id_dim_produto").alias("item"))
        .distinct()
    )
    invoice_count = items.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        items, max(min_baskets, math.ceil(invoice_count * min_support))
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        ratio("baskets", lit(invoice_count)).alias("support"),
    )

"""Sales reports by product, period and seller."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
    year,
)

from starmart.functions.dates import month_from_key, year_from_key
from starmart.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    zero_if_null,
    ratio,
    total,
)
from starmart.operators.joins import skew_join
from starmart.operators.ordering import running_totals
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.slice import sale_totals
from starmart.warehouse.star import Star

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold exceeds
# the combined revenue share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def category_sales(star: Star) -> DataFrame:
    """Return the sales fact table with `categoria`, `ano` and `mes` added to each line."""
    return star.sales_with_category().withColumns(
        {
            "ano": year_from_key("id_dim_tempo_venda"),
            "mes": month_from_key("id_dim_tempo_venda"),
        }
    )


def period_names() -> dict[str, Column]:
    """Build period labels from `ano` and `mes`, e.g. '2024-03', '2024-Q1', '2024' and 'all'."""
    return {
        "month": format_string("%d-%02d", "ano", "mes"),
        "quarter": format_string("%d-Q%d", "ano", ceil(col("mes") / 3)),
        "year": col("ano").cast("string"),
        "all": lit("all"),
    }


def rollup(star: Star) -> DataFrame:
    """Aggregate lines, exact distinct customers, units, revenue and discount by period and category.

    A null category marks the total across categories. Each customer is counted only in the month
    of their first purchase in a period, which makes the distinct count additive. As a result, only
    the small monthly aggregates, not the sales rows, are expanded into the eight grouping sets.
    """
    gross_amount = col("quantidade") * col("valor_unitario")
    customer_months = (
        category_sales(star)
        .groupBy("ano", "mes", "categoria", "id_dim_cliente")
        .agg(
            count("*").alias("lines"),
            F.sum("quantidade").alias("units"),
            F.sum("valor_venda_real").alias("revenue"),
            F.sum(gross_amount - col("valor_venda_real")).alias("discount"),
        )
        .withColumn("month", col("ano") * 12 + col("mes") - 1)
    )
    scopes = {"overall": [], "by_category": ["categoria"]}
    customer_count_aggs, groupings = [], []
    for scope, scope_cols in scopes.items():
        customer_window = Window.partitionBy("id_dim_cliente", *scope_cols).orderBy(
            "month"
        )
        customer_months = customer_months.withColumn(
            f"previous_{scope}", lag("month").over(customer_window)
        )
        for period, period_label in period_names().items():
            is_first = _first_in_period(col("month"), col(f"previous_{scope}"), period)
            customer_count_aggs.append(
                count_if(is_first).alias(f"new_{scope}_{period}")
            )
            groupings.append(
                struct(
                    period_label.alias("period"),
                    (col("categoria") if scope_cols else lit(None)).alias("categoria"),
                    col(f"new_{scope}_{period}").alias("customers"),
                )
            )

    measures = ("lines", "units", "revenue", "discount")
    return (
        customer_months.groupBy("ano", "mes", "categoria")
        .agg(*customer_count_aggs, *(F.sum(name).alias(name) for name in measures))
        .select(inline(array(*groupings)), *measures)
        .groupBy("period", "categoria")
        .agg(
            total("lines").alias("line_count"),
            total("customers").alias("customer_count"),
            total("units").alias("units"),
            money_total("revenue").alias("revenue"),
            money_total("discount").alias("discount"),
        )
    )


def top_products(star: Star, top: int = 10) -> DataFrame:
    """Return the top products by revenue per year and category, with their category share."""
    product_revenue = (
        star.read(model.FATO_VENDA)
        .groupBy(year_from_key("id_dim_tempo_venda").alias("ano"), "id_dim_produto")
        .agg(money_total("valor_venda_real").alias("revenue"))
        .join(star.read(model.DIM_PRODUTO), "id_dim_produto")
    )
    group_cols = ["ano", "categoria"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("revenue"), "id_dim_produto"
    )
    # The rank limit is applied before the shuffle, so no single task receives an entire category.
    ranked = product_revenue.withColumn("sales_rank", row_number().over(rank_window))
    top_ranked = ranked.filter(col("sales_rank") <= top)
    totals = product_revenue.groupBy(*group_cols).agg(
        F.sum("revenue").alias("category_revenue")
    )
    return top_ranked.join(totals, group_cols).select(
        *group_cols,
        "sales_rank",
        "id_dim_produto",
        "descricao_produto",
        "revenue",
        ratio("revenue", "category_revenue").alias("category_share"),
    )


def seller_ranking(star: Star) -> DataFrame:
    """Rank sellers by monthly revenue, including previous-month and year-to-date revenue."""
    month_index = col("ano") * 12 + col("mes")
    seller_window = Window.partitionBy("id_dim_vendedor").orderBy(month_index)
    ytd_window = Window.partitionBy("id_dim_vendedor", "ano").orderBy("mes")
    monthly = materialize(
        sale_totals(star)
        .withColumns({"ano": year("data_venda"), "mes": F.month("data_venda")})
        .groupBy("id_dim_vendedor", "ano", "mes")
        .agg(
            count("*").alias("sale_count"),
            money_total("valor_total_venda").alias("revenue"),
        )
        .withColumn(
            "previous_revenue",
            F.sum("revenue").over(seller_window.rangeBetween(-1, -1)),
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )

    rank_keys = ["ano", "mes", "revenue"]
    tie_counts = monthly.groupBy(*rank_keys).count()
    rank_offsets = running_totals(
        tie_counts, [desc("revenue")], "count", groups=["ano", "mes"]
    )
    ranked = skew_join(monthly, rank_offsets, rank_keys)
    return skew_join(
        ranked, star.read(model.DIM_VENDEDOR), "id_dim_vendedor", "left"
    ).select(
        "id_dim_vendedor",
        "ano",
        "mes",
        "nome_vendedor",
        "sale_count",
        "revenue",
        (col("sum_before") + 1).cast("int").alias("month_rank"),
        zero_if_null("previous_revenue").alias("previous_revenue"),
        "year_to_date",
    )


def abc_classes(star: Star) -> DataFrame:
    """Return each product's supplier and ABC class, by cumulative share of positive revenue."""
    product_revenue = (
        star.read(model.FATO_VENDA)
        .groupBy("id_dim_produto")
        .agg(F.sum("valor_venda_real").alias("revenue"))
    )
    products = (
        star.read(model.DIM_PRODUTO)
        .select("id_dim_produto", col("id_fornecedor").alias("id_dim_fornecedor"))
        .join(product_revenue, "id_dim_produto", "left")
        .withColumn("revenue", zero_if_null("revenue").cast(MONEY_TOTAL))
        .withColumn("earned", when(col("revenue") > 0, col("revenue")))
    )
    ranked = running_totals(products, [desc("revenue"), "id_dim_produto"], "earned")

    preceding_total = col("sum_before")
    grand_total = col("sum_all")
    classes = [
        when(preceding_total * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return skew_join(
        ranked, star.read(model.DIM_FORNECEDOR), "id_dim_fornecedor", "left"
    ).select(
        "id_dim_produto",
        "fornecedor",
        "revenue",
        ratio(preceding_total + col("earned"), grand_total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def _first_in_period(month: Column, prev_month: Column, period: str) -> Column:
    """Check whether a purchase is the first in its period, given the previous purchase month."""
    if period == "all":
        return prev_month.isNull()
    return prev_month.isNull() | (prev_month < month - month % _PERIOD_MONTHS[period])

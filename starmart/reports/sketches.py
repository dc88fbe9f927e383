"""Approximate reports that use fixed-size sketches to avoid large shuffles."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from starmart.functions.dates import days
from starmart.functions.numbers import zero_if_null, total
from starmart.reports import FIRST_DAY, REPORT_DAY
from starmart.reports.sales import category_sales, period_names
from starmart.schema import literal_df
from starmart.session import run_concurrently
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.warehouse.slice import sale_totals
from starmart.warehouse.star import Star

# HyperLogLog sketches with 2^14 registers: at most 16 KiB each, and a standard error below 1%.
SKETCH_BITS = 14

BUYER_SUMMARY_COLUMNS = {
    "ano": "int",
    "mes": "int",
    "categoria": "string",
    "line_count": "bigint",
    "sketch": "binary",
}

# Sales columns with known data skew, mapped to their source tables.
SKEWED_COLUMNS = {
    "id_produto": raw.ITEM_NOTA_FISCAL,
    "id_cliente": raw.NOTA_FISCAL,
    "id_vendedor": raw.NOTA_FISCAL,
}
HOT_KEY_COLUMNS = {
    "column_name": "string",
    "key_value": "bigint",
    "estimated_rows": "bigint",
    "total_rows": "bigint",
}


def store_buyer_summaries(star: Star, folder: Location) -> Table:
    """Write the line count and an HLL sketch of buyers for each month and category."""
    summaries = (
        category_sales(star)
        .groupBy("ano", "mes", "categoria")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("id_dim_cliente", SKETCH_BITS).alias("sketch"),
        )
    )
    table = Table(folder, BUYER_SUMMARY_COLUMNS)
    table.replace(summaries)
    return table


def distinct_buyers(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate buyers by month, year and overall, per category and in total."""
    periods = [label for period, label in period_names().items() if period != "quarter"]
    return (
        summaries.withColumn("period", explode(array(*periods)))
        .groupingSets([["period", "categoria"], ["period"]], "period", "categoria")
        .agg(
            total("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def active_customers(
    star: Star, window_days: int = 90, first: date = FIRST_DAY, last: date = REPORT_DAY
) -> DataFrame:
    """For each day, count sales and estimate customers over the trailing `window_days` days.

    Builds one sketch per day and merges it into every window containing that day, which avoids
    exploding the sales rows.
    """
    sales = sale_totals(star)
    lookback_start = first - timedelta(window_days - 1)
    daily = (
        sales.filter(col("data_venda").between(lit(lookback_start), lit(last)))
        .groupBy("data_venda")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("id_dim_cliente", SKETCH_BITS).alias("sketch"),
        )
    )
    rolling_totals = (
        daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("data_venda", "age").alias("data"))
        .agg(
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
    all_days = days(sales.sparkSession, first, last).join(
        rolling_totals, "data", "left"
    )
    return all_days.select(
        "data",
        zero_if_null("sales").alias("sale_count"),
        zero_if_null("customers").alias("active_customers"),
    )


def hot_keys(source: Source, min_percent: float = 1.0) -> DataFrame:
    """Find product, customer and seller keys present in at least `min_percent`% of non-null rows.

    `freqItems` returns a few hundred candidates with no false negatives, and a second pass counts
    only those. Neither pass shuffles the long tail.
    """

    def find_hot_keys(column: str) -> list[tuple]:
        values = source.rows(SKEWED_COLUMNS[column]).select(column).dropna()
        (candidates,) = values.freqItems([column], support=min_percent / 200).first()
        candidate_key = when(col(column).isin(candidates), col(column))
        counts = dict(values.groupBy(candidate_key).count().collect())
        total_rows = sum(counts.values())
        counts.pop(None, None)
        hot_counts = {
            key: n for key, n in counts.items() if n * 100 >= total_rows * min_percent
        }
        return [(column, key, n, total_rows) for key, n in hot_counts.items()]

    results = run_concurrently(source.spark, find_hot_keys, SKEWED_COLUMNS)
    return literal_df(
        source.spark, HOT_KEY_COLUMNS, [row for rows in results for row in rows]
    )

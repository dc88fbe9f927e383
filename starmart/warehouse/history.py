"""SCD Type 2 product dimension, for attributing sales to the version valid on the sale date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from starmart.functions.dates import date_from_key
from starmart.functions.numbers import money_total, total
from starmart.operators.versions import latest
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.warehouse.dimensions import build_product_rows
from starmart.warehouse.model import DIM_PRODUTO, FATO_VENDA
from starmart.warehouse.star import Star

PRODUCT, *ATTRIBUTES = DIM_PRODUTO.columns

HISTORY_COLUMNS = {
    PRODUCT: "bigint",
    "version": "int",
    **{name: DIM_PRODUTO.columns[name] for name in ATTRIBUTES},
    "valid_from": "date",
    "valid_to": "date",
}


def product_versions(source: Source) -> DataFrame:
    """Return one row per change to a product's cleaned supplier, category or name.

    `valid_from` is inclusive and `valid_to` is exclusive. They are null (unbounded) for the first
    and last version respectively. Only the latest row per product and day is kept for windowing.
    """
    products = build_product_rows(source.rows(raw.PRODUTO), source)
    dated_df = products.withColumn("day", col(raw.RECORDED_AT).cast("date"))
    window = Window.partitionBy(PRODUCT).orderBy("day")
    attributes = struct(*ATTRIBUTES)
    return (
        latest(dated_df, [PRODUCT, "day"], raw.RECORDED_AT)
        .withColumn("as_before", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter(~col("as_before"))
        .withColumn("version", row_number().over(window))
        .withColumn("valid_from", when(col("version") > 1, col("day")))
        .withColumn("valid_to", lead("day").over(window))
        .select(*HISTORY_COLUMNS)
    )


def store_product_history(source: Source, warehouse_folder: Location) -> Table:
    """Overwrite the history table, stored alongside `dim_produto`, with `product_versions`."""
    table = Table(warehouse_folder / "dim_produto_history", HISTORY_COLUMNS)
    table.replace(product_versions(source))
    return table


def sales_by_version(versions: DataFrame, star: Star) -> DataFrame:
    """Add to each version the `line_count` and `revenue` of the sales in its validity period.

    Sales are aggregated per product and day, unioned with the versions and assigned a version by
    forward fill. This avoids join fan-out for high-volume or frequently changed products.
    """
    grouped = star.read(FATO_VENDA).groupBy(
        PRODUCT, date_from_key("id_dim_tempo_venda").alias("day")
    )
    daily_sales = grouped.agg(
        count("*").alias("lines"), F.sum("valor_venda_real").alias("amount")
    )
    version_starts = versions.select(PRODUCT, col("valid_from").alias("day"), "version")
    active_version = F.max("version").over(
        Window.partitionBy(PRODUCT).orderBy(asc_nulls_first("day"))
    )
    totals = (
        daily_sales.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("version", active_version)
        .groupBy(PRODUCT, "version")
        .agg(total("lines").alias("line_count"), money_total("amount").alias("revenue"))
    )
    return versions.join(totals, [PRODUCT, "version"])

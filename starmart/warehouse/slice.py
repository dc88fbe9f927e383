"""The analytical slice: one denormalized row per sale and installment, partitioned by month."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from starmart.functions.dates import date_from_key
from starmart.functions.numbers import MONEY, MONEY_TOTAL, total
from starmart.operators.joins import fan_out_join, skew_join
from starmart.operators.stack import union_with_label
from starmart.schema import conform, literal_df, empty_df
from starmart.session import run_concurrently
from starmart.storage.files import Location
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import materialize_compactly
from starmart.warehouse import model
from starmart.warehouse.star import Star

log = logging.getLogger(__name__)

SALE_KEY = ["numero_nf", "id_dim_cliente", "id_dim_vendedor", "data_venda"]
SLICE_KEY = [*SALE_KEY, "id_dim_conta_receber"]
MONTH = ["ano", "mes"]

SLICE_COLUMNS = {
    "numero_nf": "string",
    "id_dim_cliente": "bigint",
    "id_dim_vendedor": "bigint",
    "id_dim_conta_receber": "bigint",
    "id_dim_situacao": "bigint",
    "id_dim_forma_pagamento": "bigint",
    "data_venda": "date",
    "data_vencimento": "date",
    "data_recebimento": "date",
    "valor_total_venda": MONEY_TOTAL,
    "quantidade_total_itens": "bigint",
    "valor_parcela": MONEY,
    "numero_parcela": "int",
    "cliente": "string",
    "tipo_cliente": "string",
    "situacao_titulo": "string",
    "descricao_forma_pagamento": "string",
    "ano": "int",
    "mes": "int",
}


def sale_totals(star: Star) -> DataFrame:
    """Aggregate the sales fact to one row per sale (invoice number, customer, seller and date)."""
    totals = (
        star.sale_amounts()
        .groupBy("numero_nf", "id_dim_cliente", "id_dim_vendedor", "id_dim_tempo_venda")
        .agg(
            F.sum("valor_venda_real").cast(MONEY_TOTAL).alias("valor_total_venda"),
            F.sum("quantidade").alias("quantidade_total_itens"),
        )
        .withColumn("data_venda", date_from_key("id_dim_tempo_venda"))
    )
    return totals.select(*SALE_KEY, "valor_total_venda", "quantidade_total_itens")


def slice_rows(star: Star) -> DataFrame:
    """Build the slice by left-joining sales to receivables on the invoice number.

    The printed invoice number is the only join key between the two facts, so if two customers share
    a number, each one's receivables match both sales. The quality reports list such numbers.

    Sales and receivables are each computed once, eagerly, before the result is read.
    """
    enriched_sales = skew_join(
        sale_totals(star), star.read(model.DIM_CLIENTE), "id_dim_cliente", "left"
    )
    tasks = [
        partial(materialize_compactly, enriched_sales),
        partial(star.read_repeatedly, model.FATO_CONTAS_RECEBER),
    ]
    sales, receivables = run_concurrently(
        enriched_sales.sparkSession, lambda task: task(), tasks
    )
    joined_df = fan_out_join(sales, receivables.drop("id_dim_cliente"), "numero_nf")
    for dimension in (model.DIM_SITUACAO_TITULO, model.DIM_FORMA_PAGAMENTO):
        joined_df = joined_df.join(star.read(dimension), dimension.key, "left")
    dated_df = joined_df.withColumns(
        {
            "data_vencimento": date_from_key("id_dim_tempo_vencimento"),
            "data_recebimento": date_from_key("id_dim_tempo_recebimento"),
            "ano": year("data_venda"),
            "mes": F.month("data_venda"),
        }
    )
    return conform(dated_df, SLICE_COLUMNS)


def slice_table(folder: Location) -> PartitionedTable:
    """Return the published slice table, partitioned by the year and month of the sale."""
    return PartitionedTable(folder, SLICE_COLUMNS, MONTH)


def publish_slice(star: Star, target: PartitionedTable) -> None:
    """Overwrite the entire published slice. An empty result fails and leaves it unchanged."""
    target.replace(slice_rows(star), allow_empty=False)
    log.info("slice published to %s", target.folder.uri)


def month_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return, per month, the row count of each slice and the number of rows added and removed.

    Rows are compared by the SHA-256 of their JSON, so hashes are shuffled instead of full rows.
    JSON distinguishes nulls, empty strings and values shifted between columns.
    """
    row_hash = unhex(sha2(to_json(struct(*SLICE_COLUMNS)), 256))
    grouped = union_with_label({"old": old_df, "new": new_df}, "side").groupBy(
        *MONTH, row_hash
    )
    counts = grouped.agg(
        *(count_if(col("side") == side).alias(side) for side in ("old", "new"))
    )
    monthly_counts = counts.groupBy(*MONTH).agg(
        total("old").alias("rows_before"),
        total(when(col("old") == 0, col("new"))).alias("rows_added"),
        total(when(col("new") == 0, col("old"))).alias("rows_removed"),
        total("new").alias("rows_after"),
    )
    return monthly_counts.withColumn(
        "rewritten", col("rows_added") + col("rows_removed") > 0
    )


def refresh_slice(new_df: DataFrame, target: PartitionedTable) -> DataFrame:
    """Sync the published slice with `new_df`, overwriting only the monthly partitions that changed.

    Returns the result of `month_changes`, which has at most one row per month of the calendar.
    """
    spark = new_df.sparkSession
    old_df = target.read() if target.exists() else empty_df(spark, SLICE_COLUMNS)
    changes = month_changes(old_df, new_df)
    months = changes.collect()
    stale_partitions = [(month.ano, month.mes) for month in months if month.rewritten]
    target.replace_partitions(new_df, stale_partitions)
    log.info("slice: %d of %d months rewritten", len(stale_partitions), len(months))
    return literal_df(spark, dict(changes.dtypes), months)

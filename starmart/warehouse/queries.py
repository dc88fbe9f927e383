"""Warehouse jobs that read a directory of source tables and write to fresh scratch storage.

Each job reads back and returns what it wrote. To persist the results, use `starmart.plans.jobs`.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from starmart.functions.dates import date_from_key
from starmart.functions.numbers import money_total, zero_if_null
from starmart.operators.merge import with_merge_actions
from starmart.operators.stack import union_with_label
from starmart.schema import literal_df
from starmart.sources import tables as raw
from starmart.sources.extract import parquet_source
from starmart.storage.scratch import materialize_compactly, scratch_folder
from starmart.warehouse import model
from starmart.warehouse.constraints import ConstraintError
from starmart.warehouse.derived import DerivedStar, derived_star
from starmart.warehouse.history import sales_by_version, store_product_history
from starmart.warehouse.loads import (
    build_batch,
    initialize,
    load_tables,
    merge_payable_changes,
)
from starmart.warehouse.model import UNRESOLVED, WarehouseTable
from starmart.warehouse.slice import (
    publish_slice,
    refresh_slice,
    sale_totals,
    slice_rows,
    slice_table,
)
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Default cutoff dates for the baseline load and slice that a reload or refresh starts from.
EARLIER_LOAD = date(2025, 7, 1)
EARLIER_SLICE = date(2025, 12, 1)


def init_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initialize a warehouse twice and return the calendar with the preserved customer count."""
    warehouse = _create_empty_warehouse(spark)
    initialize(warehouse)
    load_tables([model.DIM_CLIENTE], parquet_source(spark, source_dir), warehouse)
    initialize(warehouse)
    customer_count = lit(warehouse.read(model.DIM_CLIENTE).count()).cast("bigint")
    return warehouse.read(model.DIM_TEMPO).withColumn("customers_kept", customer_count)


def load_dim_cliente(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension from people and companies."""
    return _run_initial_load(spark, source_dir, model.DIM_CLIENTE)


def load_dim_vendedor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seller dimension from all people."""
    return _run_initial_load(spark, source_dir, model.DIM_VENDEDOR)


def load_dim_fornecedor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the supplier dimension from all companies."""
    return _run_initial_load(spark, source_dir, model.DIM_FORNECEDOR)


def load_dim_forma_pagamento(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payment method dimension."""
    return _run_initial_load(spark, source_dir, model.DIM_FORMA_PAGAMENTO)


def load_dim_situacao_titulo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the status dimension for receivables and payables."""
    return _run_initial_load(spark, source_dir, model.DIM_SITUACAO_TITULO)


def load_dim_produto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension, including each product's category name."""
    return _run_initial_load(spark, source_dir, model.DIM_PRODUTO)


def dim_produto_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every product version with the sales totals for its validity period."""
    star = derived_star(spark, source_dir)
    versions = store_product_history(star.source, scratch_folder(spark, "warehouse"))
    return sales_by_version(versions.read(), star)


def load_fato_venda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact table, resolving keys against freshly loaded dimensions."""
    return _run_initial_load(spark, source_dir, model.FATO_VENDA)


def load_fato_contas_pagar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payables fact table, resolving keys against freshly loaded dimensions."""
    return _run_initial_load(spark, source_dir, model.FATO_CONTAS_PAGAR)


def load_fato_contas_receber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the receivables fact table, resolving keys against freshly loaded dimensions."""
    return _run_initial_load(spark, source_dir, model.FATO_CONTAS_RECEBER)


def upsert_dim_cliente(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Upsert customers into a load as of `cutoff` and return each row with its merge action."""
    return _reload(spark, source_dir, model.DIM_CLIENTE, cutoff)


def upsert_dim_produto(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Upsert products into a load as of `cutoff` and return each row with its merge action."""
    return _reload(spark, source_dir, model.DIM_PRODUTO, cutoff)


def upsert_fato_venda(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Upsert sales into a prior load, picking up late-arriving customers, products and sellers."""
    return _reload(spark, source_dir, model.FATO_VENDA, cutoff)


def upsert_fato_contas_receber(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Upsert receivables into a prior load, updating those since paid, fined or reopened."""
    return _reload(spark, source_dir, model.FATO_CONTAS_RECEBER, cutoff)


def upsert_fato_contas_pagar(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Load payables as of `cutoff`, then upsert all later changes in a single batch."""
    source = parquet_source(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    table = model.FATO_CONTAS_PAGAR
    load_tables([table], source.before(cutoff), warehouse)
    result = merge_payable_changes(
        source.changes_since(cutoff, raw.CONTA_PAGAR), warehouse
    )
    return with_merge_actions(warehouse.read(table), result.actions, [table.key])


def upsert_warehouse_report(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Load the warehouse as of `cutoff`, reload it and return the merge metrics per table."""
    source = parquet_source(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    load_tables(model.SOURCED_TABLES, source.before(cutoff), warehouse)
    results = load_tables(model.SOURCED_TABLES, source, warehouse)
    metrics = ("rows_before", "inserted", "updated", "unchanged", "kept", "rows_after")
    rows = [
        (table.name, *(getattr(results[table], metric) for metric in metrics))
        for table in model.SOURCED_TABLES
    ]
    return literal_df(
        spark, {"table_name": "string"} | dict.fromkeys(metrics, "bigint"), rows
    )


def strict_load_rollback(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_LOAD
) -> DataFrame:
    """Dry-run a strict sales load: valid rows before `cutoff`, then all rows, then all valid rows.

    Shows whether the source would load into a warehouse that enforces its constraints, and that a
    rejected batch leaves the stored table unchanged.
    """
    source = parquet_source(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    table = model.FATO_VENDA
    load_tables(table.dimensions, source, warehouse)
    sales = materialize_compactly(build_batch(table, source, warehouse))
    valid_df = sales.filter(
        (col("id_dim_vendedor") != UNRESOLVED)
        & (col("id_dim_forma_pagamento") != UNRESOLVED)
        & (zero_if_null(length("numero_nf")) <= table.max_lengths["numero_nf"])
    )
    batches = [
        valid_df.filter(date_from_key("id_dim_tempo_venda") < lit(cutoff)),
        sales,
        valid_df,
    ]
    strict_warehouse = replace(warehouse, strict=True)
    attempts = {
        number: _try_merge_sales(strict_warehouse, batch)
        for number, batch in enumerate(batches, start=1)
    }
    return union_with_label(attempts, "attempt")


def vendas_por_nota(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total amount and quantity per sale (invoice number, customer, seller and date)."""
    return sale_totals(derived_star(spark, source_dir))


def build_slice_analitico(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the analytical slice from a stored warehouse and publish it partitioned by month."""
    source = parquet_source(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    load_tables([model.FATO_VENDA, model.FATO_CONTAS_RECEBER], source, warehouse)
    target = slice_table(scratch_folder(spark, "slice"))
    publish_slice(warehouse, target)
    return target.read()


def refresh_slice_months(
    spark: SparkSession, source_dir: str, cutoff: date = EARLIER_SLICE
) -> DataFrame:
    """Publish the slice for documents recorded before `cutoff`, then refresh the changed months."""
    source = parquet_source(spark, source_dir)
    document_tables = (
        raw.NOTA_FISCAL,
        raw.ITEM_NOTA_FISCAL,
        raw.PARCELA,
        raw.CONTA_RECEBER,
    )
    target = slice_table(scratch_folder(spark, "slice"))
    target.replace(slice_rows(DerivedStar(source.before(cutoff, document_tables))))
    return refresh_slice(materialize_compactly(slice_rows(DerivedStar(source))), target)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(scratch_folder(spark, "warehouse"))


def _run_initial_load(
    spark: SparkSession, source_dir: str, table: WarehouseTable
) -> DataFrame:
    warehouse = _create_empty_warehouse(spark)
    load_tables([table], parquet_source(spark, source_dir), warehouse)
    return warehouse.read(table)


def _reload(
    spark: SparkSession, source_dir: str, table: WarehouseTable, cutoff: date
) -> DataFrame:
    source = parquet_source(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    load_tables([table], source.before(cutoff), warehouse)
    result = load_tables([table], source, warehouse)[table]
    stripe = warehouse.table(table).stripe()
    return with_merge_actions(
        warehouse.read(table), result.actions, [table.key], stripe
    )


def _try_merge_sales(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Try to merge a sales batch and return metrics for the batch and the resulting table."""
    try:
        batch_rows, bad_rows = warehouse.merge(model.FATO_VENDA, batch).processed, 0
    except ConstraintError as error:
        log.warning("batch refused: %s", error)
        batch_rows, bad_rows = error.check.rows, error.check.bad_rows
    return warehouse.read(model.FATO_VENDA).agg(
        lit(batch_rows).cast("bigint").alias("batch_rows"),
        lit(bad_rows).cast("bigint").alias("bad_rows"),
        lit("rolled_back" if bad_rows else "committed").alias("outcome"),
        count("*").alias("stored_rows"),
        money_total("valor_venda_real").alias("stored_amount"),
    )

"""Load jobs that upsert the source's current state into the stored warehouse."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from starmart.operators.versions import latest
from starmart.schema import conform
from starmart.session import run_concurrently
from starmart.sources import tables as raw
from starmart.sources.documents import require_payables
from starmart.sources.extract import Source
from starmart.storage.tables import MergeResult, Table
from starmart.warehouse import dimensions, facts, model
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.star import Star
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_DIMENSION_ROWS = {
    model.DIM_TEMPO: lambda source: dimensions.build_calendar(source.spark),
    model.DIM_CLIENTE: dimensions.customers,
    model.DIM_VENDEDOR: dimensions.sellers,
    model.DIM_FORNECEDOR: dimensions.suppliers,
    model.DIM_FORMA_PAGAMENTO: dimensions.payment_methods,
    model.DIM_SITUACAO_TITULO: dimensions.title_statuses,
    model.DIM_PRODUTO: dimensions.products,
}
_DIMENSION_SOURCES = {
    model.DIM_CLIENTE: (raw.PESSOA_FISICA, raw.PESSOA_JURIDICA),
    model.DIM_VENDEDOR: (raw.PESSOA_FISICA,),
    model.DIM_FORNECEDOR: (raw.PESSOA_JURIDICA,),
    model.DIM_FORMA_PAGAMENTO: (raw.FORMA_PAGAMENTO,),
    model.DIM_SITUACAO_TITULO: (raw.SITUACAO_TITULO,),
    model.DIM_PRODUTO: (raw.PRODUTO, raw.CATEGORIA),
}
_FACT_ROWS = {
    model.FATO_VENDA: facts.sales,
    model.FATO_CONTAS_RECEBER: facts.receivables,
    model.FATO_CONTAS_PAGAR: facts.payables,
}


def initialize(warehouse: Warehouse) -> None:
    """Create missing tables as empty and populate the calendar. Existing rows are preserved."""
    for table in model.TABLES:
        warehouse.table(table).create()
    warehouse.merge(model.DIM_TEMPO, dimensions.build_calendar(warehouse.folder.spark))


def build_batch(table: WarehouseTable, source: Source, star: Star) -> DataFrame:
    """Build the batch to load into `table`. Fact rows resolve their keys against `star`."""
    if table in model.FACTS:
        return conform(_FACT_ROWS[table](source, star), table.columns)
    return conform(_DIMENSION_ROWS[table](source), table.columns)


def load(table: WarehouseTable, source: Source, warehouse: Warehouse) -> MergeResult:
    """Load one table. The load is idempotent.

    An empty extract leaves the table unchanged, except that missing payables raise an error.
    """
    for source_table in _DIMENSION_SOURCES.get(table, ()):
        source.require_one_row_per_id(source_table)
    if table is model.FATO_CONTAS_PAGAR:
        require_payables(source)
    if table is model.DIM_CLIENTE:
        duplicate_count = duplicate_key_report(warehouse).replace(
            dimensions.ambiguous_customer_ids(source)
        )
        log.info(
            "%s: %d ids left out for being both person and company",
            table.name,
            duplicate_count,
        )
    result = warehouse.merge(table, build_batch(table, source, warehouse), full=True)
    if table is model.FATO_VENDA:
        dropped_count = source.rows(raw.ITEM_NOTA_FISCAL).count() - result.processed
        log.info(
            "%s: %d lines loaded, %d dropped",
            table.name,
            result.processed,
            dropped_count,
        )
    return result


def load_tables(
    tables: Collection[WarehouseTable], source: Source, warehouse: Warehouse
) -> dict[WarehouseTable, MergeResult]:
    """Load the tables and the dimensions they depend on: dimensions first, then facts."""

    def get_dependencies(group: list[WarehouseTable]) -> list[WarehouseTable]:
        return [dimension for table in group for dimension in table.dimensions]

    fact_tables = [table for table in tables if table in model.FACTS]
    dimension_tables = [table for table in tables if table not in fact_tables]
    dimension_tables += get_dependencies(fact_tables)
    # The product's supplier foreign key is only checked in strict mode.
    outrigger_tables = get_dependencies(dimension_tables) if warehouse.strict else []

    results = {}
    for group in (outrigger_tables, dimension_tables, fact_tables):
        pending = [table for table in dict.fromkeys(group) if table not in results]
        merge_results = run_concurrently(
            source.spark, lambda table: load(table, source, warehouse), pending
        )
        results.update(zip(pending, merge_results))
    return results


def merge_payable_changes(changes: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Upsert raw payable changes, deduplicated to the latest valid version of each id."""
    table = model.FATO_CONTAS_PAGAR
    valid_df = facts.payable_rows(changes, warehouse).select(
        *table.columns, raw.RECORDED_AT
    )
    return warehouse.merge(table, latest(valid_df, [table.key], raw.RECORDED_AT))


def duplicate_key_report(warehouse: Warehouse) -> Table:
    """Return the table of ids that the last customer load found in both people and companies."""
    return Table(warehouse.folder / "dim_cliente_duplicate_keys", {"id": "bigint"})

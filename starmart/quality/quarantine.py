"""Quarantine rows that fail the fact tables' integrity rules, with their rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from starmart.functions.numbers import MONEY
from starmart.operators.joins import fan_out_join
from starmart.operators.stack import union_with_label
from starmart.sources import tables as raw
from starmart.sources.documents import current_receivables
from starmart.sources.extract import Source
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.warehouse import facts
from starmart.warehouse.star import Star

REJECTED_SALE_COLUMNS = {
    "id_nota_fiscal": "bigint",
    "id_item_nf": "bigint",
    "no_lines": "boolean",
    **dict.fromkeys(facts.SALE_RULES, "boolean"),
    "valor_venda_real": MONEY,
}
REJECTED_TITLE_COLUMNS = {
    "source_table": "string",
    "id": "bigint",
    "reason": "string",
    "valor_atual": MONEY,
}


def rejected_sales(source: Source, star: Star) -> DataFrame:
    """Return rejected invoice lines and invoices without lines, with a flag for each reason."""
    invoices = facts.resolve_invoices(source.current(raw.NOTA_FISCAL), star)
    lines = facts.resolve_lines(source.current(raw.ITEM_NOTA_FISCAL), star)
    flags = {reason: isnull(key) for reason, key in facts.SALE_RULES.items()}
    flags["no_lines"] = isnull("id_item_nf")
    flags["unknown_product"] &= ~flags["no_lines"]
    flagged_df = fan_out_join(invoices, lines, "id_nota_fiscal").withColumns(flags)
    return flagged_df.filter(" OR ".join(flags)).select(*REJECTED_SALE_COLUMNS)


def rejected_titles(source: Source, star: Star) -> DataFrame:
    """Return current receivables and payables rejected by the loads, with the first failed rule."""
    receivables = facts.resolve_receivables(current_receivables(source), star)
    payables = facts.resolve_payables(source.current(raw.CONTA_PAGAR), star)
    rejected_by_table = {
        raw.CONTA_RECEBER.name: _filter_rejected_titles(
            receivables, "id_conta_receber", facts.RECEIVABLE_RULES
        ),
        raw.CONTA_PAGAR.name: _filter_rejected_titles(
            payables, "id_conta_pagar", facts.PAYABLE_RULES
        ),
    }
    return union_with_label(rejected_by_table, "source_table")


def quarantine_sales(source: Source, star: Star, folder: Location) -> Table:
    """Overwrite the quarantine table with this run's `rejected_sales`."""
    table = Table(folder / "rejected_sales", REJECTED_SALE_COLUMNS)
    table.replace(rejected_sales(source, star))
    return table


def quarantine_titles(source: Source, star: Star, folder: Location) -> Table:
    """Overwrite the quarantine table with this run's `rejected_titles`."""
    table = Table(folder / "rejected_titles", REJECTED_TITLE_COLUMNS)
    table.replace(rejected_titles(source, star))
    return table


def _filter_rejected_titles(
    titles: DataFrame, id_column: str, rules: Mapping[str, str]
) -> DataFrame:
    reason = coalesce(*(when(isnull(column), name) for name, column in rules.items()))
    flagged_df = titles.select(
        col(id_column).alias("id"), reason.alias("reason"), "valor_atual"
    )
    return flagged_df.filter(col("reason").isNotNull())

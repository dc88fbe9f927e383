"""Reconcile load row counts and invoice totals, and detect duplicate payables and invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, nullif, when

from starmart.functions.numbers import money_total, zero_if_null, total
from starmart.functions.text import normalize_text
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.sources.tables import DeliverySemantics, SourceTable
from starmart.warehouse import model
from starmart.warehouse.star import Star

# The source tables whose ids define each warehouse table's grain.
MAIN_SOURCES = {
    model.DIM_CLIENTE: [raw.PESSOA_FISICA, raw.PESSOA_JURIDICA],
    model.DIM_VENDEDOR: [raw.PESSOA_FISICA],
    model.DIM_FORNECEDOR: [raw.PESSOA_JURIDICA],
    model.DIM_FORMA_PAGAMENTO: [raw.FORMA_PAGAMENTO],
    model.DIM_SITUACAO_TITULO: [raw.SITUACAO_TITULO],
    model.DIM_PRODUTO: [raw.PRODUTO],
    model.FATO_VENDA: [raw.ITEM_NOTA_FISCAL],
    model.FATO_CONTAS_RECEBER: [raw.CONTA_RECEBER],
    model.FATO_CONTAS_PAGAR: [raw.CONTA_PAGAR],
}


def build_load_report(source: Source, star: Star) -> DataFrame:
    """Reconcile source and target row counts for each table of an initial load.

    Each source row counts as a duplicate delivery, a superseded version, dropped by an integrity
    rule, or loaded.
    """
    counts_by_table = {}
    for table, source_tables in MAIN_SOURCES.items():
        count_dfs = {
            source_table.name: _source_counts(source, source_table)
            for source_table in source_tables
        }
        count_dfs[table.name] = star.read(table).agg(count("*").alias("loaded"))
        counts_by_table[table.name] = union_with_label(count_dfs, "counted_in")
    row_count, version_count, id_count, loaded_count = (
        total(name) for name in ("rows", "versions", "ids", "loaded")
    )
    return (
        union_with_label(counts_by_table, "table_name")
        .groupBy("table_name")
        .agg(
            row_count.alias("source_rows"),
            (row_count - version_count).alias("repeated_rows"),
            (version_count - id_count).alias("superseded_rows"),
            (id_count - loaded_count).alias("dropped_rows"),
            loaded_count.alias("loaded_rows"),
        )
    )


def unbalanced_invoices(source: Source) -> DataFrame:
    """Return invoices whose total is null or differs from their lines, installments or receivables.

    All four amounts are unioned and aggregated once by invoice, which avoids three joins.
    """
    installments = source.current(raw.PARCELA).withColumnRenamed("id", "id_parcela")
    receivables = skew_join(
        source.current(raw.CONTA_RECEBER),
        installments.select("id_parcela", "id_nota_fiscal"),
        "id_parcela",
    )
    detail_sources = {
        "lines_total": (source.current(raw.ITEM_NOTA_FISCAL), "valor_venda_real"),
        "installments_total": (installments, "valor"),
        "receivables_total": (receivables, "valor_original"),
    }
    invoices = source.current(raw.NOTA_FISCAL).withColumnRenamed("id", "id_nota_fiscal")
    amount_dfs = {
        kind: df.select("id_nota_fiscal", col(amount_column).alias("amount"))
        for kind, (df, amount_column) in {
            **detail_sources,
            "invoice": (invoices, "valor"),
        }.items()
    }
    amount_exprs = {
        kind: when(col("kind") == kind, col("amount")) for kind in amount_dfs
    }
    totals = (
        union_with_label(amount_dfs, "kind")
        .groupBy("id_nota_fiscal")
        .agg(
            bool_or(col("kind") == "invoice").alias("is_invoice"),
            F.max(amount_exprs["invoice"]).alias("valor"),
            *(money_total(amount_exprs[kind]).alias(kind) for kind in detail_sources),
        )
    )
    mismatch_condition = " OR ".join(
        f"valor IS DISTINCT FROM {kind}" for kind in detail_sources
    )
    return totals.filter("is_invoice").filter(mismatch_condition).drop("is_invoice")


def duplicate_payables(source: Source) -> DataFrame:
    """Return payables duplicated under different ids, with the number of copies that were paid.

    Duplicates are matched on amount, due date and document number, ignoring case and whitespace in
    the document number.
    """
    business_key = ["valor_original", "vencimento", "document"]
    payables = (
        source.current(raw.CONTA_PAGAR)
        .withColumn(
            "document", nullif(normalize_text("documento", separator=""), lit(""))
        )
        .dropna(subset=business_key)
    )
    key_counts = payables.groupBy(*business_key).agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        count("data_pagamento").alias("paid_copies"),
    )
    duplicates = skew_join(payables, key_counts.filter(col("copies") > 1), business_key)
    return duplicates.select(
        "id", "first_id", "copies", "paid_copies", "valor_original"
    )


def repeated_lines(source: Source) -> DataFrame:
    """Return invoice lines that differ only by id, with the excess revenue from the duplicates.

    The sales fact does not deduplicate them, since a product can legitimately appear twice on an
    invoice. The result has one row per duplicate group, with its lowest line id.
    """
    match_columns = [
        "id_nota_fiscal",
        "id_produto",
        "quantidade",
        "valor_unitario",
        "valor_venda_real",
    ]
    return (
        source.current(raw.ITEM_NOTA_FISCAL)
        .dropna(subset=["id_nota_fiscal", "id_produto"])
        .groupBy(*match_columns)
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn(
            "excess_amount", (col("copies") - 1) * zero_if_null("valor_venda_real")
        )
    )


def _source_counts(source: Source, table: SourceTable) -> DataFrame:
    """Count a table's rows, distinct versions and distinct ids, reading only its key columns."""
    df = source.rows(table)
    if table.delivery is DeliverySemantics.WRITTEN_ONCE:
        return df.agg(*(count("*").alias(name) for name in ("rows", "versions", "ids")))
    version_key = (
        ["id", raw.RECORDED_AT]
        if table.delivery is DeliverySemantics.VERSIONED
        else ["id"]
    )
    delivery_counts = df.groupBy(*version_key).count()
    return delivery_counts.agg(
        total("count").alias("rows"),
        count("*").alias("versions"),
        count_distinct("id").alias("ids"),
    )

"""Fact table builders, which resolve the dimension keys of source documents.

A key is null when its lookup finds no match in the dimension. The integrity rules define which
keys are required. Rows that pass go to the fact tables and the rest go to quarantine, so every
row ends up in exactly one of the two.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws

from starmart.functions.dates import in_calendar
from starmart.operators.joins import skew_join
from starmart.operators.keys import KeySet
from starmart.sources import documents
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.warehouse import model
from starmart.warehouse.model import UNRESOLVED, WarehouseTable
from starmart.warehouse.star import Star

# Integrity rules map each rejection reason to the column that must not be null.
LINE_RULES = {"unknown_product": "id_dim_produto"}
INVOICE_RULES = {"unknown_customer": "id_dim_cliente", "bad_date": "id_dim_tempo_venda"}
SALE_RULES = LINE_RULES | INVOICE_RULES
RECEIVABLE_RULES = {
    "no_installment": "installment_found",
    "no_invoice": "invoice_found",
    "unknown_status": "id_dim_situacao",
    "unknown_customer": "id_dim_cliente",
    "bad_due_date": "id_dim_tempo_vencimento",
}
PAYABLE_RULES = {
    "unknown_status": "id_dim_situacao",
    "bad_due_date": "id_dim_tempo_vencimento",
    "bad_issue_date": "id_dim_tempo_emissao",
}


def resolve_invoices(df: DataFrame, star: Star) -> DataFrame:
    """Add the four dimension keys to `nota_fiscal` rows, once per invoice rather than per line."""
    return _resolve_dimension_keys(
        documents.invoices(df),
        star,
        members={
            "id_forma_pagto": model.DIM_FORMA_PAGAMENTO,
            "id_cliente": model.DIM_CLIENTE,
            "id_vendedor": model.DIM_VENDEDOR,
        },
        days={"data_venda": "id_dim_tempo_venda"},
    )


def calendar_invoices(source: Source, star: Star) -> DataFrame:
    """Resolve the invoices dated within the calendar. The filter is pushed down to the scan."""
    is_in_calendar = in_calendar(col("data_venda").cast("date"))
    invoices = source.current(raw.NOTA_FISCAL).filter(is_in_calendar)
    id_columns = {model.DIM_CLIENTE: "id_cliente", model.DIM_VENDEDOR: "id_vendedor"}
    ids = {
        dimension: KeySet(invoices, column) for dimension, column in id_columns.items()
    }
    return resolve_invoices(invoices, star.for_ids(ids))


def resolve_lines(df: DataFrame, star: Star) -> DataFrame:
    """Add the product key to `item_nota_fiscal` rows."""
    lines = documents.invoice_lines(df)
    return _resolve_dimension_keys(
        lines, star, members={"id_produto": model.DIM_PRODUTO}, days={}
    )


def resolve_receivables(df: DataFrame, star: Star) -> DataFrame:
    """Add the five dimension keys to `documents.receivables` rows."""
    return _resolve_dimension_keys(
        df,
        star,
        members={
            "id_situacao": model.DIM_SITUACAO_TITULO,
            "id_forma_pagamento": model.DIM_FORMA_PAGAMENTO,
            "id_cliente": model.DIM_CLIENTE,
        },
        days={
            "data_vencimento": "id_dim_tempo_vencimento",
            "data_recebimento": "id_dim_tempo_recebimento",
        },
    )


def resolve_payables(df: DataFrame, star: Star) -> DataFrame:
    """Add the five dimension keys to `conta_pagar` rows."""
    return _resolve_dimension_keys(
        documents.payables(df),
        star,
        members={
            "id_situacao": model.DIM_SITUACAO_TITULO,
            "id_forma_pagamento": model.DIM_FORMA_PAGAMENTO,
        },
        days={
            "data_emissao": "id_dim_tempo_emissao",
            "data_vencimento": "id_dim_tempo_vencimento",
            "data_pagamento": "id_dim_tempo_pagamento",
        },
    )


def sale_rows(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Build fact rows from resolved invoices and lines, keyed by invoice id and line id."""
    joined_df = skew_join(
        _filter_valid_rows(lines, LINE_RULES),
        _filter_valid_invoices(invoices),
        "id_nota_fiscal",
    )
    return joined_df.withColumn(
        "chave_negocio", concat_ws("_", "id_nota_fiscal", "id_item_nf")
    )


def receivable_rows(df: DataFrame, star: Star) -> DataFrame:
    """Build fact rows from current or historical receivables, retaining `gravado_em`."""
    valid_df = _filter_valid_rows(resolve_receivables(df, star), RECEIVABLE_RULES)
    fact_df = valid_df.withColumnRenamed("id_conta_receber", "id_dim_conta_receber")
    return fact_df.fillna(UNRESOLVED, ["id_dim_forma_pagamento"])


def payable_rows(df: DataFrame, star: Star) -> DataFrame:
    """Build fact rows from current or historical payables, retaining `gravado_em`."""
    valid_df = _filter_valid_rows(resolve_payables(df, star), PAYABLE_RULES)
    fact_df = valid_df.withColumnRenamed("id_conta_pagar", "id_dim_conta_pagar")
    return fact_df.fillna(UNRESOLVED, ["id_dim_forma_pagamento"])


def sales(source: Source, star: Star) -> DataFrame:
    """Return one row per invoice line with a known invoice, product, customer and date."""
    df = source.current(raw.ITEM_NOTA_FISCAL)
    lines = resolve_lines(
        df, star.for_ids({model.DIM_PRODUTO: KeySet(df, "id_produto")})
    )
    return sale_rows(calendar_invoices(source, star), lines)


def invoice_amounts(source: Source, star: Star) -> DataFrame:
    """Sum `sales` per invoice. Pre-aggregating lines reduces the shuffle and avoids join skew."""
    lines = _filter_valid_rows(
        resolve_lines(source.current(raw.ITEM_NOTA_FISCAL), star), LINE_RULES
    )
    totals = lines.groupBy("id_nota_fiscal").agg(
        F.sum("quantidade").alias("quantidade"),
        F.sum("valor_venda_real").alias("valor_venda_real"),
    )
    return _filter_valid_invoices(calendar_invoices(source, star)).join(
        totals, "id_nota_fiscal"
    )


def receivables(source: Source, star: Star) -> DataFrame:
    """Return one row per current receivable with a known invoice, status, customer and due date."""
    invoices = source.current(raw.NOTA_FISCAL)
    df = documents.receivables(
        *map(source.current, (raw.CONTA_RECEBER, raw.PARCELA)), invoices
    )
    customer_ids = {model.DIM_CLIENTE: KeySet(invoices, "id_cliente")}
    return receivable_rows(df, star.for_ids(customer_ids))


def payables(source: Source, star: Star) -> DataFrame:
    """Return one row per current payable with a known status, issue date and due date."""
    return payable_rows(source.current(raw.CONTA_PAGAR), star)


def _resolve_dimension_keys(
    df: DataFrame,
    star: Star,
    members: Mapping[str, WarehouseTable],
    days: Mapping[str, str],
) -> DataFrame:
    """Look up id columns in their dimensions and date columns in the role-playing calendar."""
    for column, key_column in days.items():
        calendar = star.read(model.DIM_TEMPO).select(
            "data", col("id_dim_tempo").alias(key_column)
        )
        # The calendar is safe to broadcast: it has a fixed size of 7,670 rows.
        join_condition = col(column).cast("date") == col("data")
        df = df.join(broadcast(calendar), join_condition, "left").drop("data")
    for column, dimension in members.items():
        df = star.resolve(df, column, dimension)
    return df


def _filter_valid_invoices(invoices: DataFrame) -> DataFrame:
    optional_keys = ["id_dim_vendedor", "id_dim_forma_pagamento"]
    return _filter_valid_rows(invoices, INVOICE_RULES).fillna(UNRESOLVED, optional_keys)


def _filter_valid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows that pass all rules. Plain null checks let Spark rewrite lookups as inner joins."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in rules.values()))

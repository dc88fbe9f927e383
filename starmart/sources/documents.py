"""Source extracts of sales, receivables and payables, before dimension key lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.errors import EmptyInputError
from starmart.functions.numbers import MONEY
from starmart.operators.joins import fan_out_join, skew_join
from starmart.schema import conform
from starmart.sources import tables as raw
from starmart.sources.extract import Source

SALES_COLUMNS = {
    "id_nota_fiscal": "bigint",
    "id_item_nf": "bigint",
    "id_vendedor": "bigint",
    "id_cliente": "bigint",
    "id_forma_pagto": "bigint",
    "data_venda": "date",
    "numero_nf": "string",
    "valor_total_nf": MONEY,
    "id_produto": "bigint",
    "quantidade": "int",
    "valor_unitario": MONEY,
    "valor_venda_real": MONEY,
}

RECEIVABLE_COLUMNS = {
    "id_conta_receber": "bigint",
    "id_situacao": "bigint",
    "id_forma_pagamento": "bigint",
    "id_cliente": "bigint",
    "valor_original": MONEY,
    "valor_atual": MONEY,
    "valor_parcela": MONEY,
    "data_vencimento": "date",
    "data_recebimento": "date",
    "numero_parcela": "int",
    "numero_nf": "string",
}

PAYABLE_COLUMNS = {
    "id_conta_pagar": "bigint",
    "id_situacao": "bigint",
    "valor_original": MONEY,
    "valor_atual": MONEY,
    "data_emissao": "date",
    "data_vencimento": "date",
    "data_pagamento": raw.TIME,
    "documento": "string",
    "id_forma_pagamento": "bigint",
    "descricao_pagamento": "string",
}


def invoices(df: DataFrame) -> DataFrame:
    """Select and rename `nota_fiscal` columns for joining to invoice lines."""
    return df.select(
        col("id").alias("id_nota_fiscal"),
        "id_vendedor",
        "id_cliente",
        "id_forma_pagto",
        col("data_venda").cast("date"),
        "numero_nf",
        col("valor").alias("valor_total_nf"),
    )


def invoice_lines(df: DataFrame) -> DataFrame:
    """Prepare `item_nota_fiscal` columns for joining to invoices."""
    return df.withColumnRenamed("id", "id_item_nf").drop(raw.RECORDED_AT)


def installments(df: DataFrame) -> DataFrame:
    """Select and rename `parcela` columns for joining to invoices and receivables."""
    return df.select(
        col("id").alias("id_parcela"),
        "id_nota_fiscal",
        col("numero").alias("numero_parcela"),
        col("valor").alias("valor_parcela"),
    )


def titles(df: DataFrame) -> DataFrame:
    """Map `conta_receber` to warehouse column names and cast due and receipt times to dates."""
    return df.withColumnRenamed("id", "id_conta_receber").withColumns(
        {
            "data_vencimento": col("vencimento").cast("date"),
            "data_recebimento": col("data_recebimento").cast("date"),
        }
    )


def receivables(
    df: DataFrame, installments_df: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    """Left join `conta_receber` rows to their installments and invoices.

    `installment_found` and `invoice_found` are null where the corresponding join has no match.
    """
    flagged_installments = installments(installments_df).withColumn(
        "installment_found", lit(True)
    )
    headers = invoices(invoices_df).select(
        "id_nota_fiscal", "id_cliente", "numero_nf", lit(True).alias("invoice_found")
    )
    with_installments = skew_join(
        titles(df), flagged_installments, "id_parcela", "left"
    )
    return skew_join(with_installments, headers, "id_nota_fiscal", "left")


def current_receivables(source: Source) -> DataFrame:
    """Return `receivables` for the current state of the source."""
    return receivables(
        *map(source.current, (raw.CONTA_RECEBER, raw.PARCELA, raw.NOTA_FISCAL))
    )


def payables(df: DataFrame) -> DataFrame:
    """Rename `conta_pagar` columns to their warehouse names."""
    return df.withColumnsRenamed(
        {
            "id": "id_conta_pagar",
            "emissao": "data_emissao",
            "vencimento": "data_vencimento",
            "descricao": "descricao_pagamento",
        }
    )


def sales_extract(source: Source) -> DataFrame:
    """Extract one row per invoice line. An invoice with no lines gets one with null line columns."""
    headers = invoices(source.current(raw.NOTA_FISCAL))
    lines = invoice_lines(source.current(raw.ITEM_NOTA_FISCAL))
    return conform(fan_out_join(headers, lines, "id_nota_fiscal"), SALES_COLUMNS)


def receivables_extract(source: Source) -> DataFrame:
    """Extract the current receivables that have a matching invoice. The result may be empty."""
    return conform(
        current_receivables(source).filter("invoice_found"), RECEIVABLE_COLUMNS
    )


def payables_extract(source: Source) -> DataFrame:
    """Extract all current payables, raising `EmptyInputError` if there are none."""
    require_payables(source)
    return conform(payables(source.current(raw.CONTA_PAGAR)), PAYABLE_COLUMNS)


def require_payables(source: Source) -> None:
    """Raise if there are no payables. A business always has some, so the extract must be faulty."""
    if source.rows(raw.CONTA_PAGAR).isEmpty():
        raise EmptyInputError(f"the extract of {raw.CONTA_PAGAR.name} is empty")

"""Test the data quality checks against source data with injected errors."""

from datetime import date, datetime
from decimal import Decimal

from starmart.quality import queries
from tests.comparing import assert_same_rows
from tests.shop import write_source

LATER_TIMESTAMP = datetime(2024, 1, 1)


def test_detects_duplicate_keys_in_tables_expected_to_be_unique(spark, tmp_path):
    source_dir = write_source(
        tmp_path,
        parcela=[
            {"id": 1},
            {"id": 1, "gravado_em": LATER_TIMESTAMP},
            {"id": 1, "numero": 2},
            {"id": 2},
        ],
        pessoa_fisica=[{"id": 7}, {"id": 8}],
        pessoa_juridica=[{"id": 7}],
    )
    duplicates = queries.duplicate_keys(spark, source_dir).collect()
    assert_same_rows(duplicates, [("parcela", 1, 3, 2), ("cliente", 7, 2, 2)])


def test_duplicate_payables_ignores_case_and_whitespace_but_not_leading_zeros(
    spark, tmp_path
):
    payable = {
        "valor_original": Decimal(5),
        "vencimento": date(2024, 1, 1),
        "data_pagamento": LATER_TIMESTAMP,
    }
    documents = ["NF 01", "\xa0nf01", "NF 1", " ", "\t", None, None]
    rows = [
        payable | {"id": key, "documento": text} for key, text in enumerate(documents)
    ]
    duplicates_df = queries.duplicate_payables(
        spark, write_source(tmp_path, conta_pagar=rows)
    )
    assert_same_rows(
        duplicates_df.drop("valor_original").collect(), [(0, 0, 2, 2), (1, 0, 2, 2)]
    )


def test_reconciliation_flags_one_cent_mismatch_and_ignores_superseded_versions(
    spark, tmp_path
):
    amount = Decimal(10)
    source_dir = write_source(
        tmp_path,
        nota_fiscal=[{"id": key, "valor": amount} for key in (1, 2)],
        item_nota_fiscal=[
            {"id": n, "id_nota_fiscal": n, "valor_venda_real": amount} for n in (1, 2)
        ],
        parcela=[
            {"id": key, "id_nota_fiscal": key, "valor": amount} for key in (1, 2, 3)
        ],
        conta_receber=[
            {"id": 1, "id_parcela": 1, "valor_original": Decimal(99)},
            {
                "id": 1,
                "id_parcela": 1,
                "valor_original": amount,
                "gravado_em": LATER_TIMESTAMP,
            },
            {"id": 2, "id_parcela": 2, "valor_original": Decimal("10.01")},
        ],
    )
    (invoice,) = queries.reconcile_invoice_totals(spark, source_dir).collect()
    assert tuple(invoice) == (2, amount, amount, amount, Decimal("10.01"))


def test_rejected_titles_report_first_matching_reason(spark, tmp_path):
    source_dir = write_source(
        tmp_path,
        situacao_titulo=[{"id": 1}],
        pessoa_fisica=[{"id": 1}],
        nota_fiscal=[{"id": 1}, {"id": 2, "id_cliente": 1}],
        parcela=[{"id": key, "id_nota_fiscal": key} for key in (1, 2, 3)],
        conta_receber=[
            {"id": 1},
            {"id": 2, "id_parcela": 3},
            {"id": 3, "id_parcela": 1},
            {"id": 4, "id_parcela": 1, "id_situacao": 1},
            {"id": 5, "id_parcela": 2, "id_situacao": 1},
            {"id": 6, "id_parcela": 2, "id_situacao": 1, "vencimento": LATER_TIMESTAMP},
        ],
    )
    assert [
        row.reason
        for row in sorted(queries.rejected_titles(spark, source_dir).collect())
    ] == [
        "no_installment",
        "no_invoice",
        "unknown_status",
        "unknown_customer",
        "bad_due_date",
    ]

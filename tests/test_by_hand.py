"""Check query results against hand-calculated values for a small synthetic shop dataset."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.repurchase import queries as repurchase
from tests.comparing import assert_same_rows
from tests.shop import write_source

JANUARY = datetime(2023, 1, 10)
FEBRUARY = datetime(2023, 2, 10)
AUGUST = datetime(2024, 8, 10)

# (id, customer, seller, sale time, number). Invoices 1 and 5 share a number; 6 and 7 are rejected.
INVOICES = [
    (1, 1, 1, JANUARY, "A"),
    (2, 1, 1, FEBRUARY, "B"),
    (3, 1, 1, datetime(2024, 2, 10), "C"),
    (4, 1, None, AUGUST, "D"),
    (5, 2, 1, JANUARY, "A"),
    (6, 9, 1, datetime(2203, 1, 1), "E"),
    (7, 2, 1, AUGUST, "F"),
]

# (id, invoice, product, amount), each with quantity 1 and list price 10. Line 2 duplicates line 1.
INVOICE_LINES = [
    (1, 1, 1, 8),
    (2, 1, 1, 8),
    (3, 2, 2, 10),
    (4, 3, 1, 9),
    (5, 4, 1, 7),
    (6, 5, 2, 6),
]
INVOICE_LINES += [(7, 6, 1, 5), (8, 4, 9, 4)]

# Maps installment ID to invoice ID. Each installment has a receivable with the same ID.
INSTALLMENTS = {1: 1, 2: 3, 3: 3}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    invoice_columns = ("id", "id_cliente", "id_vendedor", "data_venda", "numero_nf")
    line_defaults = {"quantidade": 1, "valor_unitario": Decimal(10)}
    account_defaults = {"id_situacao": 1, "id_forma_pagamento": 1, "gravado_em": AUGUST}
    account_defaults |= {"valor_original": Decimal(20), "valor_atual": Decimal(21)}
    payable_dates = {
        "emissao": JANUARY.date(),
        "vencimento": JANUARY.date(),
        "data_pagamento": JANUARY,
    }
    source_dir = write_source(
        tmp_path_factory.mktemp("shop"),
        pessoa_fisica=[
            {"id": 1, "nome": "Ana", "cpf": "1" * 15},
            {"id": 1, "nome": "Ana", "cpf": "1" * 15},
        ],
        pessoa_juridica=[
            {"id": 2},
            {"id": 2, "razao_social": "Loja", "gravado_em": AUGUST},
        ],
        categoria=[{"id": 1, "descricao": "Tintas"}],
        forma_pagamento=[{"id": 1, "descricao": "pix"}],
        situacao_titulo=[{"id": 1, "descricao": "pago"}],
        produto=[
            {"id": key, "id_categoria": 1, "id_fornecedor": key} for key in (1, 2)
        ],
        nota_fiscal=[
            dict(zip(invoice_columns, row), id_forma_pagto=1, gravado_em=AUGUST)
            for row in INVOICES
        ],
        item_nota_fiscal=[
            dict(
                line_defaults,
                id=key,
                id_nota_fiscal=invoice_id,
                id_produto=product_id,
                valor_venda_real=Decimal(amount),
            )
            for key, invoice_id, product_id, amount in INVOICE_LINES
        ],
        parcela=[
            {"id": key, "id_nota_fiscal": invoice_id, "numero": key}
            for key, invoice_id in INSTALLMENTS.items()
        ],
        conta_receber=[
            dict(
                account_defaults,
                id=key,
                id_parcela=key,
                vencimento=JANUARY,
                data_recebimento=FEBRUARY,
            )
            for key in INSTALLMENTS
        ],
        conta_pagar=[dict(account_defaults | payable_dates, id=1)],
        pedido_previsao=[
            {"id": 1, "tipo_cliente": "Fisica", "numero_parcela": 1},
            {"id": 2, "tipo_cliente": "fisica", "numero_parcela": 1},
        ],
    )
    return lambda query, where="true": query(spark, source_dir).filter(where).collect()


# Customer 1 has five slice rows, two from invoice 3. The gaps to the next row are 31, 365, 0 and 182
# days, then null, so the four examples are labeled 1, 0, 1 and 0. Customer 2 has a single purchase.
REPORT_CASES = [
    (
        reports.sales_rollup,
        "categoria IS NULL AND period IN ('all', '2023', '2023-Q1', '2023-02', '2024-Q3')",
        [
            ("all", None, 6, 2, 6, Decimal("48.00"), Decimal("12.00")),
            ("2023", None, 4, 2, 4, Decimal("32.00"), Decimal("8.00")),
            ("2023-Q1", None, 4, 2, 4, Decimal("32.00"), Decimal("8.00")),
            ("2023-02", None, 1, 1, 1, Decimal("10.00"), Decimal("0.00")),
            ("2024-Q3", None, 1, 1, 1, Decimal("7.00"), Decimal("3.00")),
        ],
    ),
    (
        reports.top_products_per_category,
        "ano = 2023",
        [
            (2023, "Tintas", rank, rank, "None", Decimal("16.00"), 0.5)
            for rank in (1, 2)
        ],
    ),
    (
        reports.daily_cash_flow,
        "due_in + cash_in > 0 OR data = '2030-12-31'",
        [
            (JANUARY.date(), 60, 20, 0, 21, -21),
            (FEBRUARY.date(), 0, 0, 63, 0, 42),
            (date(2030, 12, 31), 0, 0, 0, 0, 42),
        ],
    ),
    (
        reports.cohort_retention,
        "true",
        [
            (date(2023, 1, 1), months, 2, active, active / 2, revenue)
            for months, active, revenue in [
                (0, 2, 22),
                (1, 1, 10),
                (13, 1, 9),
                (19, 1, 7),
            ]
        ],
    ),
    (
        reports.approx_hot_keys,
        "key_value = 1",
        [("id_produto", 1, 5, 8), ("id_cliente", 1, 4, 7), ("id_vendedor", 1, 6, 6)],
    ),
    (
        quality.null_violations,
        "null_rows > 0",
        [("nota_fiscal", "id_vendedor", 7, 1, 1 / 7, 4)],
    ),
    (
        quality.source_orphans,
        "true",
        [
            ("produto", "id_fornecedor", 1, 1, 1),
            ("nota_fiscal", "id_cliente", 9, 1, 6),
            ("item_nota_fiscal", "id_produto", 9, 1, 8),
        ],
    ),
    (
        quality.fk_violations,
        "violating_rows > 0",
        [
            ("dim_produto", "id_fornecedor", 2, 1, 1),
            ("fato_venda", "id_dim_vendedor", 6, 1, 1),
        ],
    ),
    (quality.length_violations, "true", [("dim_vendedor", "cpf", "1", 15, 14)]),
    (quality.reused_invoice_numbers, "true", [("A", 2, 2, 1, 1)]),
    (
        quality.rejected_sales,
        "true",
        [
            (4, 8, False, True, False, False, 4),
            (6, 7, False, False, True, True, 5),
            (7, None, True, False, False, False, None),
        ],
    ),
    (
        quality.load_report,
        "table_name IN ('dim_cliente', 'fato_venda')",
        [("dim_cliente", 4, 1, 1, 0, 2), ("fato_venda", 8, 0, 0, 2, 6)],
    ),
    (quality.repeated_invoice_lines, "true", [(1, 1, 1, 10, 8, 1, 2, 8)]),
    (
        quality.implausible_dates,
        "true",
        [("nota_fiscal", 6, AUGUST.date(), "data_venda", date(2203, 1, 1), False)],
    ),
    (
        repurchase.target_distribution,
        "target_recompra_90d = 1",
        [
            ("row", "all", 1, 2, 2 / 6),
            ("row", "model", 1, 2, 2 / 4),
            ("sale", "all", 1, 1, 1 / 5),
            ("sale", "model", 1, 1, 1 / 3),
        ],
    ),
    (repurchase.class_weights, "true", [(0, 1, 1, 1.0), (1, 1, 1, 1.0)]),
    # Both 2024 rows have a profile unseen in training, so they fall back to the base rate and tie.
    (repurchase.baseline_rule_metrics, "true", [(0, 0, 1, 1, 0.5, 0.0, 0.0, 0.0, 0.5)]),
    (
        repurchase.request_category_skew,
        "feature = 'tipo_cliente'",
        [
            ("tipo_cliente", "Fisica", 4, 1, 1.0, 0.5, False),
            ("tipo_cliente", "fisica", 0, 1, 0.0, 0.5, True),
        ],
    ),
    # With a pseudocount of 0.5 per bin, the ratios of installment 1 to installments 2-3 are 3:5 and 5:1.
    (
        repurchase.request_numeric_drift,
        "feature = 'numero_parcela'",
        [("numero_parcela", 3, 2, (5 / 6 - 3 / 8) * math.log(25 / 3))],
    ),
]


@pytest.mark.parametrize(
    ("query", "where", "expected"),
    REPORT_CASES,
    ids=[query.__name__ for query, *_ in REPORT_CASES],
)
def test_query_matches_hand_calculated_result(rows_of, query, where, expected):
    assert_same_rows(rows_of(query, where), expected)

"""Boundary tests for the reports, with expected values calculated by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starmart.reports import REPORT_DAY, customers, finance, sales
from starmart.sources.extract import parquet_source
from tests.shop import StubStarSchema, write_source

INDIVIDUAL_CUSTOMERS = [
    {"id_dim_cliente": key, "tipo_cliente": "Fisica"} for key in range(10)
]


def get_date_key(days_ago: int) -> int:
    return int(f"{REPORT_DAY - timedelta(days_ago):%Y%m%d}")


def make_sale(date_key=20250105, amount=1, customer=1, seller=1, product=1):
    return {
        "id_dim_tempo_venda": date_key,
        "valor_venda_real": amount,
        "id_dim_cliente": customer,
        "id_dim_vendedor": seller,
        "id_dim_produto": product,
    }


def make_receivable(due_date_key, receipt_date_key=None, amount=1):
    return {
        "id_dim_cliente": 1,
        "id_dim_tempo_vencimento": due_date_key,
        "id_dim_tempo_recebimento": receipt_date_key,
        "valor_original": amount,
        "valor_atual": amount,
    }


def collect_sorted(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_product_with_prior_cumulative_share_of_exactly_80_percent_is_class_b(spark):
    revenue = {1: 40, 2: 40, 3: 15, 4: 5, 5: -9}
    star = StubStarSchema(
        spark,
        dim_fornecedor=[],
        dim_produto=[{"id_dim_produto": key} for key in range(1, 7)],
        fato_venda=[
            make_sale(product=key, amount=amount) for key, amount in revenue.items()
        ],
    )
    classes = collect_sorted(
        sales.abc_classes(star), "id_dim_produto", "abc_class", "cumulative_share"
    )
    assert [row[1] for row in classes] == list("AABCCC")
    assert [row[2] for row in classes] == [0.4, 0.8, 0.95, 1.0, None, None]


def test_seller_ranking_handles_ties_and_uses_previous_calendar_month(spark):
    seller_sales = [
        make_sale(20241201, 5),
        make_sale(20250101, 7),
        make_sale(20250301, 2),
    ]
    other_sales = [
        make_sale(20250102, 7, seller=2),
        make_sale(20250103, None, seller=-1),
    ]
    ranking_df = sales.seller_ranking(
        StubStarSchema(spark, dim_vendedor=[], fato_venda=seller_sales + other_sales)
    )
    january_ranks = collect_sorted(
        ranking_df.filter("mes = 1"), "id_dim_vendedor", "month_rank"
    )
    assert january_ranks == [(-1, 3), (1, 1), (2, 1)]
    seller_revenue = collect_sorted(
        ranking_df.filter("id_dim_vendedor = 1"),
        "mes",
        "previous_revenue",
        "year_to_date",
    )
    assert seller_revenue == [(1, 5, 7), (3, 0, 9), (12, 0, 5)]


def test_aging_bucket_bounds_are_inclusive(spark):
    unpaid = [
        make_receivable(get_date_key(age)) for age in (-5, 0, 1, 30, 31, 60, 61, 90, 91)
    ]
    paid = [
        make_receivable(get_date_key(200), get_date_key(0), 100),
        make_receivable(get_date_key(100), get_date_key(-1), 10),
    ]
    star = StubStarSchema(
        spark, dim_cliente=INDIVIDUAL_CUSTOMERS, fato_contas_receber=unpaid + paid
    )
    assert finance.receivables_aging(star).first()[2:] == (10, 2, 2, 2, 2, 11, 19, 100)


def test_receivable_is_not_overdue_on_due_date_or_receipt_date(spark):
    receivables = [
        make_receivable(20250102, 20250105, 10),
        make_receivable(20250103, amount=None),
        make_receivable(20250104, 20250101),
    ]
    daily_sales = [make_sale(20250100 + day) for day in range(2, 6)]
    star = StubStarSchema(
        spark, fato_contas_receber=receivables, fato_venda=daily_sales
    )
    overdue_df = finance.sales_to_overdue_customers(star)
    assert collect_sorted(
        overdue_df, "data_venda", "overdue_titles", "overdue_amount"
    ) == [
        (date(2025, 1, 3), 1, 10),
        (date(2025, 1, 4), 2, 10),
        (date(2025, 1, 5), 1, 0),
    ]


def test_payment_delay_percentiles_are_not_interpolated(spark):
    delays = [-3, 0, 0, 0, 1, 10, 11, 12, 13, 50]
    receivables = [
        make_receivable(get_date_key(100), get_date_key(100 - delay))
        for delay in delays
    ]
    star = StubStarSchema(
        spark, dim_cliente=INDIVIDUAL_CUSTOMERS, fato_contas_receber=receivables
    )
    assert finance.payment_delays(star).first()[3:8] == (10, 0.6, 9.4, 1, 13)


def test_open_balances_use_record_version_as_of_month_end(spark, tmp_path):
    payable = {"id": 1, "vencimento": date(2024, 1, 31), "valor_atual": Decimal(10)}
    paid_at = datetime(2024, 3, 31, 23, 59)
    versions = [
        payable | {"gravado_em": datetime(2019, 1, 1)},
        payable | {"gravado_em": paid_at, "data_pagamento": paid_at},
        payable | {"gravado_em": datetime(2024, 5, 1), "valor_atual": Decimal(12)},
    ]
    source = parquet_source(spark, write_source(tmp_path, conta_pagar=versions))
    balances_df = finance.open_titles_by_month(
        source, date(2024, 1, 1), date(2024, 5, 31)
    )
    monthly_rows = sorted(balances_df.filter("source_table = 'conta_pagar'").collect())
    zero_balance = (0, 0, 0, 0)
    expected = [
        (1, 10, 0, 0),
        (1, 10, 1, 10),
        zero_balance,
        zero_balance,
        (1, 12, 1, 12),
    ]
    assert [row[2:] for row in monthly_rows] == expected


def test_equal_amounts_get_equal_rfm_scores(spark):
    amounts = [None, 5, 5, 5, 5, 5, 5, 8, 9, 9]
    purchases = [
        make_sale(customer=key, amount=amount) for key, amount in enumerate(amounts)
    ]
    star = StubStarSchema(
        spark, fato_venda=[*purchases, make_sale(get_date_key(-1), 1000, customer=0)]
    )
    scores = collect_sorted(
        customers.rfm_scores(star), "id_dim_cliente", "m_score", "f_score"
    )
    assert [row[1] for row in scores] == [1, 1, 1, 1, 1, 1, 1, 4, 5, 5]
    assert {row[2] for row in scores} == {1}


def test_survival_curve_keeps_open_intervals_at_risk_until_censored(spark):
    days_ago = {1: [30, 20], 2: [5], 3: [40, 40, 0]}
    purchases = [
        make_sale(get_date_key(offset), customer=key)
        for key, offsets in days_ago.items()
        for offset in offsets
    ]
    curve_df = customers.survival_curve(
        StubStarSchema(spark, dim_cliente=INDIVIDUAL_CUSTOMERS, fato_venda=purchases)
    )
    rows = collect_sorted(curve_df, "wait_days", "at_risk", "survival")
    assert [row[:2] for row in rows] == [(0, 5), (5, 4), (10, 3), (20, 2), (40, 1)]
    assert [row[2] for row in rows] == pytest.approx([1, 1, 2 / 3, 2 / 3, 0])

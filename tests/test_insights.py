"""Test insight jobs with no exact result using holdout accuracy, injected cases and brute force."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart.insights import forecast, late_payment, queries, recommend, segments
from tests.comparing import roc_auc
from tests.shop import StubStarSchema, create_dataframe, write_source

ACTIVITY_SCHEMA = (
    "id_dim_cliente bigint; recency_days int; frequency bigint; monetary decimal(38,2)"
)


class TestSegments:

    @pytest.mark.parametrize(
        "amounts", [[], [7], [-3, 0], [1, 2, 3], [1000, 1001, 1002, 1003, 10**9]]
    )
    def test_small_inputs_get_one_segment_per_distinct_point(self, spark, amounts):
        customers = [
            (customer_id, 10, 1, amount)
            for customer_id, amount in enumerate(amounts * 3)
        ]
        rows = segments.segment_customers(
            create_dataframe(spark, ACTIVITY_SCHEMA, customers)
        ).collect()
        assert len(rows) == len(customers) and all(row.z_recency == 0 for row in rows)
        distinct_count = len({row.z_monetary for row in rows})
        assert (
            len({row.segment for row in rows})
            == len({row[-2:] for row in rows})
            == distinct_count
        )

    def test_separates_two_customers_with_opposite_rfm_values(self, spark):
        activity_df = create_dataframe(
            spark, ACTIVITY_SCHEMA, [(1, 300, 1, 5), (2, 3, 9, 900)]
        )
        rows = sorted(segments.segment_customers(activity_df).collect())
        assert [row[1:] for row in rows] == [
            pytest.approx((1, -1, -1, 0)),
            pytest.approx((-1, 1, 1, 1)),
        ]


class TestLatePayments:

    def test_payment_history_includes_only_earlier_titles_in_training_period(
        self, spark
    ):
        due_dates = [
            "2024-01-01",
            "2024-02-01",
            "2024-02-01",
            "2025-01-01",
            "2025-06-01",
        ]
        titles_df = create_dataframe(
            spark,
            "id_dim_cliente int; due date; late int; valor_original int; valor_parcela int;"
            "numero_parcela int; id_dim_forma_pagamento int",
            [(1, due_date, 1, None, None, None, -1) for due_date in due_dates],
        )
        customers_df = create_dataframe(
            spark, "id_dim_cliente int; tipo_cliente string", []
        )
        rows = (
            late_payment.add_title_features(titles_df, customers_df, date(2025, 1, 1))
            .orderBy("due")
            .collect()
        )
        assert np.expm1([row.late_before for row in rows]) == pytest.approx(
            [0, 1, 1, 3, 3]
        )


class TestForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, medium_dir):
        rows = queries.forecast_category_sales(spark, medium_dir).collect()
        assert set(Counter(row.categoria for row in rows).values()) == {12}
        total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
        assert total_abs_error < 0.8 * float(
            sum(abs(row.last_year - row.actual) for row in rows)
        )

    def test_extrapolates_trend_and_seasonality_without_data_leakage(self, spark):
        def sale(date_key, amount, product=1):
            return {
                "id_dim_produto": product,
                "id_dim_tempo_venda": date_key,
                "valor_venda_real": amount,
            }

        historical_sales = [
            sale(year * 10_000 + month * 100 + 1, month * (year - 2021))
            for year in (2022, 2023, 2024)
            for month in range(1, 13)
        ]
        outlier_sales = [sale(20210505, 1), sale(20100101, -5, product=2)]
        future_sales = [sale(20250301, 10**9), sale(20250301, 5, product=3)]
        star = StubStarSchema(
            spark,
            dim_produto=[
                {"id_dim_produto": key, "categoria": f"c{key}"} for key in (1, 2, 3)
            ],
            fato_venda=historical_sales + outlier_sales + future_sales,
        )
        rows = sorted(forecast.forecast_categories(star).collect())
        assert [row.forecast for row in rows] == pytest.approx(
            [*range(4, 49, 4), *[0] * 12]
        )
        assert rows[2][:4] == ("c1", 3, 10**9, 9)


class TestRecommendations:
    PRODUCTS = range(60)

    @pytest.fixture
    def lines(self):
        """Return sales lines where each customer favors one of six categories of ten products."""
        rng = random.Random(1)
        return {
            (
                customer_id,
                20240101 + visit,
                10 * category + min(rng.randrange(10), rng.randrange(10)),
            )
            for customer_id in range(90)
            for visit in range(rng.randint(1, 6))
            for category in (
                customer_id % 6,
                customer_id % 6,
                rng.choice([customer_id % 6, rng.randrange(6)]),
            )
        }

    @pytest.fixture
    def star(self, spark, lines):
        columns = (recommend.CUSTOMER, recommend.DAY, recommend.PRODUCT)
        return StubStarSchema(
            spark,
            dim_produto=[
                {"id_dim_produto": key, "categoria": str(key // 10)}
                for key in self.PRODUCTS
            ],
            fato_venda=[dict(zip(columns, line)) for line in lines],
        )

    def test_top_offers_match_brute_force_scores(self, star, lines):
        weights = recommend.BlendWeights(own=0.1, category=0.45)
        offers = (
            recommend.PurchaseFrequencies(recommend.extract_purchases(star))
            .offers(weights, top=4)
            .collect()
        )
        product_counts = Counter(product for *_, product in lines)
        category_counts = Counter(product // 10 for *_, product in lines)
        for customer_id in range(90):
            customer_products = Counter(
                product for buyer_id, _, product in lines if buyer_id == customer_id
            )
            customer_categories = Counter(
                product // 10 for product in customer_products.elements()
            )
            expected_scores = [
                0.1 * customer_products[key] / customer_products.total()
                + 0.45
                * customer_categories[key // 10]
                / customer_products.total()
                * product_counts[key]
                / category_counts[key // 10]
                + 0.45 * product_counts[key] / product_counts.total()
                for key in self.PRODUCTS
            ]
            actual_scores = [
                offer.score
                for offer in sorted(offers)
                if offer.id_dim_cliente == customer_id
            ]
            assert actual_scores == pytest.approx(
                sorted(expected_scores, reverse=True)[:4]
            )

    def test_partition_count_scales_with_candidates_without_changing_offers(
        self, star, monkeypatch
    ):
        frequencies = recommend.PurchaseFrequencies(recommend.extract_purchases(star))
        weights = recommend.BlendWeights(0.1, 0.45)
        expected = sorted(frequencies.offers(weights, top=4).collect())
        candidate_count = frequencies.size + 4 * frequencies.tastes.count()
        monkeypatch.setattr(recommend, "ROWS_PER_TASK", candidate_count / 130.5)
        offers_df = frequencies.offers(weights, top=4)
        assert sorted(offers_df.collect()) == expected
        assert (
            ", 131), REPARTITION_BY_NUM" in offers_df._jdf.queryExecution().toString()
        )

    def test_shuffle_partitions_scale_with_purchase_count(
        self, spark, star, monkeypatch
    ):
        # The fixture rows are in a single partition, so Spark would otherwise skip the shuffle.
        original_read = star.read
        monkeypatch.setattr(
            star, "read", lambda table: original_read(table).repartition(2)
        )
        expected = recommend.extract_purchases(star).collect()
        original_conf = spark.conf.getAll
        monkeypatch.setattr(recommend, "ROWS_PER_TASK", len(expected) / 30)
        purchases_df = recommend.extract_purchases(star)
        assert sorted(purchases_df.collect()) == sorted(expected)
        assert (
            len(purchases_df.inputFiles()) >= 30 and spark.conf.getAll == original_conf
        )

    def test_blend_outperforms_best_sellers_when_customers_have_preferences(self, star):
        recall_by_method = {
            row.method: row.recall for row in recommend.hit_rates(star).collect()
        }
        assert recall_by_method["blend"] > 2 * recall_by_method["best_sellers"]


def test_flags_only_injected_payable_anomalies(spark, tmp_path):
    rng = random.Random(1)
    issue_date = date(2024, 1, 1)

    def payable(expense_type, amount, term=30, **overrides):
        return {
            "descricao": f" {expense_type} - made up",
            "valor_original": Decimal(amount),
            "valor_atual": Decimal(amount),
            "emissao": issue_date,
            "vencimento": issue_date + timedelta(term),
            "gravado_em": datetime(2024, 1, 2),
        } | overrides

    normal_payables = [
        payable(
            expense_type,
            rng.randint(base_amount, 2 * base_amount),
            rng.choice([14, 30, 60]),
        )
        for expense_type, base_amount in (("Taxa", 10), ("ALUGUEL", 1000))
        for _ in range(50)
    ]
    anomalies_by_reason = {
        "unusual_amount": payable("taxa", 1500),
        "amount_not_positive": payable("Taxa", -15),
        "unusual_term": payable("Taxa", 15, term=3650),
        "due_before_issue": payable("Taxa", 15, term=-1),
        "date_missing": payable("Taxa", 15, vencimento=None),
        "unusual_entry_lag": payable("Taxa", 15, gravado_em=datetime(2025, 6, 1)),
        "unusual_surcharge": payable("Taxa", 15, valor_atual=Decimal(30)),
    }
    rows = [
        {"id": key, **row}
        for key, row in enumerate([*anomalies_by_reason.values(), *normal_payables])
    ]
    flagged_df = queries.unusual_payables(
        spark, write_source(tmp_path, conta_pagar=rows)
    )
    assert dict(flagged_df.select("id", "reasons").collect()) == dict(
        enumerate(anomalies_by_reason)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.late_payment_model,
        queries.forecast_category_sales,
        queries.recommend_products,
        queries.unusual_payables,
    ],
)
def test_empty_source_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_source(tmp_path)).collect() == []

"""Registry of reports and streams that can be run by name against a run's stored outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.insights import (
    anomalies,
    baskets,
    forecast,
    identity,
    late_payment,
    recommend,
    segments,
)
from starmart.plans.outputs import Outputs
from starmart.quality import accounting, quarantine, source_checks, warehouse_checks
from starmart.reports import customers, finance, sales, sketches
from starmart.repurchase import (
    backtest,
    diagnostics,
    explain,
    features,
    scoring,
    tuning,
)
from starmart.sources.extract import Source
from starmart.sources.tables import CONTA_PAGAR, PEDIDO_PREVISAO
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.streaming.customers import LabelStream, SessionStream
from starmart.streaming.job import StreamJob
from starmart.streaming.scoring import RequestStream
from starmart.streaming.totals import DailySalesStream, OpenPayablesStream
from starmart.streaming.warehouse import (
    DocumentStream,
    ProductStream,
    ReceivableStream,
    SalesStream,
)
from starmart.warehouse import history
from starmart.warehouse.star import Star

Report = Callable[[Source, Outputs], DataFrame]


def _on_source(report: Callable[[Source], DataFrame]) -> Report:
    return lambda source, _: report(source)


def _on_warehouse(report: Callable[[Star], DataFrame]) -> Report:
    return lambda _, outputs: report(outputs.warehouse)


def _on_features(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda _, outputs: report(outputs.features.read())


def _on_features_and_requests(
    report: Callable[[DataFrame, DataFrame], DataFrame],
) -> Report:
    return lambda source, outputs: report(
        outputs.features.read(), source.current(PEDIDO_PREVISAO)
    )


def _quarantine_report(write: Callable[[Source, Star, Location], Table]) -> Report:
    return lambda source, outputs: write(
        source, outputs.warehouse, outputs.folder / "quarantine"
    ).read()


def _distinct_buyers(_: Source, outputs: Outputs) -> DataFrame:
    table = sketches.store_buyer_summaries(
        outputs.warehouse, outputs.folder / "buyer_summaries"
    )
    return sketches.distinct_buyers(table.read())


def _product_history(source: Source, outputs: Outputs) -> DataFrame:
    table = history.store_product_history(source, outputs.warehouse.folder)
    return history.sales_by_version(table.read(), outputs.warehouse)


def _thresholds(_: Source, outputs: Outputs) -> DataFrame:
    return explain.thresholds(
        outputs.features, outputs.models, outputs.models.best_name()
    )


def _tune(_: Source, outputs: Outputs) -> DataFrame:
    return tuning.tune_forest(features.train_rows(outputs.features), outputs.models)


def _score_requests(source: Source, outputs: Outputs) -> DataFrame:
    return scoring.score_requests(source.current(PEDIDO_PREVISAO), outputs.models)


def _score_customers(_: Source, outputs: Outputs) -> DataFrame:
    model_name = outputs.models.best_name()
    folder = outputs.folder / "customer_scores"
    return scoring.score_customers(
        outputs.slice.read(), outputs.models, model_name, folder
    ).read()


def _segments(star: Star) -> DataFrame:
    return segments.segment_customers(customers.customer_activity(star))


REPORTS: dict[str, Report] = {
    "duplicate_keys": _on_source(source_checks.duplicate_keys),
    "null_violations": _on_source(source_checks.null_violations),
    "source_orphans": _on_source(source_checks.orphans),
    "reconcile_invoice_totals": _on_source(accounting.unbalanced_invoices),
    "duplicate_payables": _on_source(accounting.duplicate_payables),
    "repeated_invoice_lines": _on_source(accounting.repeated_lines),
    "implausible_dates": _on_source(source_checks.implausible_dates),
    "approx_hot_keys": _on_source(sketches.hot_keys),
    "open_titles_month_end": _on_source(finance.open_titles_by_month),
    "customer_identity_groups": _on_source(identity.identity_groups),
    "unusual_payables": lambda source, _: anomalies.detect_payable_anomalies(
        source.rows(CONTA_PAGAR)
    ),
    "load_report": lambda source, outputs: accounting.build_load_report(
        source, outputs.warehouse
    ),
    "rejected_sales": _quarantine_report(quarantine.quarantine_sales),
    "rejected_titles": _quarantine_report(quarantine.quarantine_titles),
    "fk_violations": _on_warehouse(warehouse_checks.foreign_key_violations),
    "length_violations": _on_warehouse(warehouse_checks.length_violations),
    "reused_invoice_numbers": _on_warehouse(warehouse_checks.reused_invoice_numbers),
    "dim_produto_history": _product_history,
    "sales_rollup": _on_warehouse(sales.rollup),
    "top_products_per_category": _on_warehouse(sales.top_products),
    "seller_monthly_ranking": _on_warehouse(sales.seller_ranking),
    "product_abc_classes": _on_warehouse(sales.abc_classes),
    "receivables_aging": _on_warehouse(finance.receivables_aging),
    "daily_cash_flow": _on_warehouse(finance.daily_cash_flow),
    "payment_delay_stats": _on_warehouse(finance.payment_delays),
    "sales_to_overdue_customers": _on_warehouse(finance.sales_to_overdue_customers),
    "customer_rfm": _on_warehouse(customers.rfm_scores),
    "cohort_retention": _on_warehouse(customers.cohort_retention),
    "repurchase_survival_curve": _on_warehouse(customers.survival_curve),
    "approx_active_customers_90d": _on_warehouse(sketches.active_customers),
    "approx_distinct_buyers": _distinct_buyers,
    "similar_customer_names": _on_warehouse(identity.similar_names),
    "frequent_product_sets": _on_warehouse(baskets.frequent_product_sets),
    "customer_segments": _on_warehouse(_segments),
    "late_payment_model": _on_warehouse(late_payment.predict_late_payments),
    "forecast_category_sales": _on_warehouse(forecast.forecast_categories),
    "recommend_products": _on_warehouse(recommend.recommend),
    "recommendation_hit_rates": _on_warehouse(recommend.hit_rates),
    "backtest_repurchase_model": _on_warehouse(backtest.backtest),
    "baseline_rule_metrics": _on_features(diagnostics.baseline_metrics),
    "feature_roc_auc": _on_features(diagnostics.feature_roc_auc),
    "approx_feature_quantiles": _on_features(diagnostics.feature_quantiles),
    "logistic_coefficients": _on_features(explain.logistic_coefficients),
    "request_category_skew": _on_features_and_requests(diagnostics.request_skew),
    "request_numeric_drift": _on_features_and_requests(diagnostics.request_drift),
    "tune_repurchase_model": _tune,
    "model_comparison_report": lambda _, outputs: explain.comparison_table(
        outputs.models
    ),
    "feature_importance": lambda _, outputs: explain.feature_importance(outputs.models),
    "model_threshold_table": _thresholds,
    "score_requests": _score_requests,
    "score_customers": _score_customers,
}

STREAMS: dict[str, Callable[[Location, Source, Outputs], StreamJob]] = {
    "dim_produto": lambda location, source, outputs: ProductStream(
        location, source, outputs.warehouse
    ),
    "fato_venda": lambda location, _, outputs: SalesStream(location, outputs.warehouse),
    "fato_contas_receber": lambda location, source, outputs: ReceivableStream(
        location, source, outputs.warehouse
    ),
    "sales_and_receivables": lambda location, _, outputs: DocumentStream(
        location, outputs.warehouse
    ),
    "daily_sales": lambda location, _, outputs: DailySalesStream(
        location, outputs.warehouse
    ),
    "open_payables": lambda location, *_: OpenPayablesStream(location),
    "repurchase_labels": lambda location, _, outputs: LabelStream(
        location, outputs.warehouse
    ),
    "customer_spells": lambda location, _, outputs: SessionStream(
        location, outputs.warehouse
    ),
    "score_requests": lambda location, _, outputs: RequestStream(
        location, outputs.models, outputs.models.best_name()
    ),
}

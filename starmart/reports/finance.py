"""Reports on cash flow and on open and overdue titles (receivables and payables)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from starmart.functions.dates import days, date_from_key, year_from_key
from starmart.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    zero_if_null,
    ratio,
    total,
)
from starmart.operators.joins import skew_join
from starmart.operators.stack import union_with_label
from starmart.operators.versions import latest
from starmart.reports import FIRST_DAY, REPORT_DAY
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.storage.scratch import materialize
from starmart.warehouse import model
from starmart.warehouse.slice import SALE_KEY, sale_totals
from starmart.warehouse.star import Star

# The settlement date column of each title table.
SETTLED_AT = {raw.CONTA_RECEBER: "data_recebimento", raw.CONTA_PAGAR: "data_pagamento"}


def receivables_aging(star: Star, day: date = REPORT_DAY) -> DataFrame:
    """Return each customer's open receivables as of `day`, bucketed by days past due."""
    age = col("age")
    buckets = {
        "not_due": age <= 0,
        "days_1_30": age.between(1, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
    }
    receipt_date = date_from_key("id_dim_tempo_recebimento")
    aging_df = (
        star.read(model.FATO_CONTAS_RECEBER)
        .filter(receipt_date.isNull() | (receipt_date > lit(day)))
        .withColumn("age", datediff(lit(day), date_from_key("id_dim_tempo_vencimento")))
        .groupBy("id_dim_cliente")
        .agg(
            count("*").alias("open_titles"),
            *(
                money_total(when(in_bucket, col("valor_atual"))).alias(name)
                for name, in_bucket in buckets.items()
            ),
            money_total("valor_atual").alias("open_amount"),
            F.max(age).alias("oldest_age"),
        )
    )
    enriched_df = aging_df.join(star.read(model.DIM_CLIENTE), "id_dim_cliente")
    return enriched_df.select("id_dim_cliente", "tipo_cliente", *aging_df.columns[1:])


def daily_cash_flow(star: Star) -> DataFrame:
    """Return due and settled inflows and outflows per calendar day, with a running cash balance."""
    entries_by_direction = {
        "in": _cash_flow_entries(
            star.read(model.FATO_CONTAS_RECEBER), "id_dim_tempo_recebimento"
        ),
        "out": _cash_flow_entries(
            star.read(model.FATO_CONTAS_PAGAR), "id_dim_tempo_pagamento"
        ),
    }
    flow_exprs = {
        f"{kind}_{direction}": when(col("way") == direction, col(kind))
        for kind in ("due", "cash")
        for direction in entries_by_direction
    }
    daily_totals = (
        union_with_label(
            entries_by_direction | {"calendar": star.read(model.DIM_TEMPO)}, "way"
        )
        .filter(col("id_dim_tempo").isNotNull())
        .groupBy("id_dim_tempo")
        .agg(
            F.max("data").alias("data"),
            *(money_total(amount).alias(name) for name, amount in flow_exprs.items()),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    balance = F.sum(col("cash_in") - col("cash_out")).over(Window.orderBy("data"))
    return daily_totals.select(
        "data", *flow_exprs, balance.cast(MONEY_TOTAL).alias("balance")
    )


def open_titles_by_month(
    source: Source, first: date = FIRST_DAY, last: date = REPORT_DAY
) -> DataFrame:
    """Return point-in-time totals of open and overdue titles at each month end in the period.

    To avoid exploding titles into one row per month, each version emits a positive delta at the
    month end when it takes effect and a negative delta when it is superseded. A running sum of the
    deltas gives the monthly totals.
    """
    month_ends = (
        days(source.spark, first, last)
        .filter(col("data") == last_day("data"))
        .withColumnRenamed("data", "day")
    )
    deltas_by_table = {
        table.name: _open_title_deltas(
            source.rows(table), settlement_column, first
        ).unionByName(month_ends, allowMissingColumns=True)
        for table, settlement_column in SETTLED_AT.items()
    }
    measures = {
        f"{state}_{measure}": agg_func(when(col("state") == state, col(measure)))
        for state in ("open", "overdue")
        for measure, agg_func in (("titles", total), ("amount", money_total))
    }
    monthly_deltas = (
        union_with_label(deltas_by_table, "source_table")
        .filter(col("day") <= lit(last))
        .groupBy("source_table", col("day").alias("month_end"))
        .agg(*(net_change.alias(name) for name, net_change in measures.items()))
    )
    cumulative_window = Window.partitionBy("source_table").orderBy("month_end")
    return monthly_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )


def payment_delays(star: Star) -> DataFrame:
    """Return receivable payment delay statistics by due year, customer type and payment method.

    Percentiles are exact. They are computed from a histogram of delays in days, whose size is
    bounded by the calendar range.
    """
    group_columns = ["ano", "tipo_cliente", "id_dim_forma_pagamento"]
    paid_receivables = skew_join(
        star.read(model.FATO_CONTAS_RECEBER).filter(
            col("id_dim_tempo_recebimento").isNotNull()
        ),
        star.read(model.DIM_CLIENTE),
        "id_dim_cliente",
    )
    delay_days = datediff(
        date_from_key("id_dim_tempo_recebimento"),
        date_from_key("id_dim_tempo_vencimento"),
    )
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        paid_receivables.withColumn("ano", year_from_key("id_dim_tempo_vencimento"))
        .groupBy(*group_columns, delay_days.alias("delay"))
        .agg(
            count("*").alias("titles"),
            F.sum(col("valor_atual") - col("valor_original")).alias("extra"),
        )
        .withColumn(
            "titles_so_far", F.sum("titles").over(group_window.orderBy("delay"))
        )
        .withColumn("all_titles", F.sum("titles").over(group_window))
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("titles_so_far") * 100 >= col("all_titles") * percent
        return F.min(when(reaches_percentile, col("delay")))

    title_count = F.sum("titles")
    return histogram.groupBy(*group_columns).agg(
        title_count.alias("title_count"),
        ratio(total(when(col("delay") > 0, col("titles"))), title_count).alias(
            "late_share"
        ),
        ratio(F.sum(col("delay") * col("titles")), title_count).alias("mean_delay"),
        compute_percentile(50).alias("median_delay"),
        compute_percentile(90).alias("p90_delay"),
        money_total("extra").alias("extra_charged"),
    )


def sales_to_overdue_customers(star: Star) -> DataFrame:
    """Return sales to customers with overdue receivables on the sale date, and the overdue amount.

    Sales are never joined to individual receivables. Each receivable emits a positive delta the day
    after its due date and a negative delta on its receipt date, and a running sum per customer
    gives the arrears. The window runs on one row per day, limiting skew from the walk-in customer.
    """
    sales = materialize(sale_totals(star))
    overdue_deltas = _state_deltas(
        start=date_add(date_from_key("id_dim_tempo_vencimento"), 1),
        end=date_from_key("id_dim_tempo_recebimento"),
        amount=col("valor_original"),
        state="overdue",
    )
    deltas_df = star.read(model.FATO_CONTAS_RECEBER).select(
        "id_dim_cliente", inline(overdue_deltas)
    )
    sale_dates = sales.select("id_dim_cliente", col("data_venda").alias("day"))
    cumulative_window = Window.partitionBy("id_dim_cliente").orderBy("data_venda")
    arrears = (
        union_with_label({False: deltas_df, True: sale_dates}, "is_sale")
        .groupBy("id_dim_cliente", col("day").alias("data_venda"))
        .agg(
            bool_or("is_sale").alias("has_sale"),
            total("titles").alias("titles"),
            money_total("amount").alias("amount"),
        )
        .withColumn("overdue_titles", F.sum("titles").over(cumulative_window))
        .withColumn("overdue_amount", F.sum("amount").over(cumulative_window))
        .filter(col("has_sale") & (col("overdue_titles") > 0))
    )
    return skew_join(sales, arrears, ["id_dim_cliente", "data_venda"]).select(
        *SALE_KEY, "valor_total_venda", "overdue_titles", "overdue_amount"
    )


def _cash_flow_entries(titles: DataFrame, settlement_date_key: str) -> DataFrame:
    """Return two rows per title: its original amount when due and its final amount when settled."""

    def build_entry(day: str, due_amount: Column, cash_amount: Column) -> Column:
        return struct(
            col(day).alias("id_dim_tempo"),
            due_amount.alias("due"),
            cash_amount.alias("cash"),
        )

    null_amount = lit(None)
    due_entry = build_entry(
        "id_dim_tempo_vencimento", col("valor_original"), null_amount
    )
    settlement_entry = build_entry(settlement_date_key, null_amount, col("valor_atual"))
    return titles.select(inline(array(due_entry, settlement_entry)))


def _state_deltas(start: Column, end: Column, amount: Column, state: str) -> Column:
    """Encode a title's interval in a state as deltas: positive at `start` and negative at `end`.

    A null `end` means the interval is open-ended. No deltas are emitted if `start` is null or `end`
    is on or before `start`.
    """

    def build_delta(day: Column, sign: int) -> Column:
        return struct(
            lit(state).alias("state"),
            day.alias("day"),
            lit(sign).alias("titles"),
            (zero_if_null(amount) * sign).alias("amount"),
        )

    delta_count = (
        when(start < end, 2).when(start.isNotNull() & end.isNull(), 1).otherwise(0)
    )
    return F.slice(array(build_delta(start, 1), build_delta(end, -1)), 1, delta_count)


def _open_title_deltas(
    versions: DataFrame, settlement_column: str, first: date
) -> DataFrame:
    """Return deltas to the open and overdue totals, using each title's latest version per month."""
    effective_month_end = last_day(
        greatest(col(raw.RECORDED_AT).cast("date"), lit(first))
    )
    monthly_versions = versions.select(
        "id",
        raw.RECORDED_AT,
        "valor_atual",
        effective_month_end.alias("since"),
        isnull(settlement_column).alias("is_open"),
        last_day(date_add(col("vencimento").cast("date"), 1)).alias("overdue_since"),
    )
    open_versions = (
        latest(monthly_versions, ["id", "since"], raw.RECORDED_AT)
        .withColumn(
            "until", lead("since").over(Window.partitionBy("id").orderBy("since"))
        )
        .filter("is_open")
    )
    valid_to = col("until")
    amount = col("valor_atual")
    overdue_from = when(isnotnull("overdue_since"), greatest("since", "overdue_since"))
    deltas = concat(
        _state_deltas(col("since"), valid_to, amount, "open"),
        _state_deltas(overdue_from, valid_to, amount, "overdue"),
    )
    return open_versions.select(inline(deltas))

"""Running totals of sales and open payables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    trunc,
)

from starmart.functions.dates import in_calendar
from starmart.functions.numbers import MONEY, MONEY_TOTAL, money_total
from starmart.operators.joins import lookup_key
from starmart.operators.keys import KeySet
from starmart.operators.versions import latest
from starmart.sources import tables as raw
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.streaming.job import FileStreamSource, StreamJob
from starmart.warehouse.model import DIM_FORMA_PAGAMENTO, UNRESOLVED
from starmart.warehouse.star import Star

DAILY_SALES_COLUMNS = {
    "data_venda": "date",
    "id_dim_forma_pagamento": "bigint",
    "invoice_count": "bigint",
    "amount": MONEY_TOTAL,
    "late_invoices": "bigint",
}
OPEN_PAYABLE_COLUMNS = {
    "due_month": "date",
    "open_titles": "bigint",
    "open_amount": MONEY_TOTAL,
}

_PAYABLE_STATE_COLUMNS = {
    "id": "bigint",
    raw.RECORDED_AT: raw.TIME,
    "due_month": "date",
    "is_open": "boolean",
    "valor_atual": MONEY,
}


class DailySalesStream(StreamJob):
    """Maintains invoice counts and amounts per sale date and payment method.

    Spark keeps one aggregate per calendar day and payment method in state, and emits those that
    changed. Late invoices update the totals of past days.
    """

    output_mode = "update"

    def __init__(self, folder: Location, star: Star):
        super().__init__(folder)
        self.star = star
        key = ["data_venda", DIM_FORMA_PAGAMENTO.key]
        self.totals = Table(folder / "totals", DAILY_SALES_COLUMNS, key)

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        method_key = DIM_FORMA_PAGAMENTO.key
        payment_methods = self.star.read(DIM_FORMA_PAGAMENTO).select(method_key)
        sale_date = col("data_venda").cast("date")
        invoices = stream_source.stream(raw.NOTA_FISCAL).withColumn(
            "data_venda", sale_date
        )
        invoices = invoices.filter(in_calendar("data_venda"))
        return (
            lookup_key(
                invoices, "id_forma_pagto", payment_methods, method_key, few_keys=True
            )
            .fillna(UNRESOLVED, [method_key])
            .groupBy(*self.totals.key)
            .agg(
                count("*").alias("invoice_count"),
                money_total("valor").alias("amount"),
                count_if(col(raw.RECORDED_AT).cast("date") > sale_date).alias(
                    "late_invoices"
                ),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch)

    def read(self) -> DataFrame:
        return self.totals.read()


class OpenPayablesStream(StreamJob):
    """Maintains the count and amount of unpaid payables per due month.

    The latest version of each payable is stored. When a newer one arrives, the old version is
    retracted from the totals and the new one is added, which avoids reaggregating all payables.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.payables = Table(
            folder / "payables", _PAYABLE_STATE_COLUMNS, ["id"], ranged_by="id"
        )
        self.totals = Table(folder / "totals", OPEN_PAYABLE_COLUMNS)

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        return stream_source.stream(raw.CONTA_PAGAR).select(
            "id",
            raw.RECORDED_AT,
            trunc("vencimento", "month").alias("due_month"),
            isnull("data_pagamento").alias("is_open"),
            "valor_atual",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = latest(batch, ["id"], raw.RECORDED_AT)
        payable_keys = KeySet(batch, "id")
        # Update the totals first, because retractions need the versions that the merge overwrites.
        if not self.totals.has_batch(batch_id):
            totals = (
                _compute_total_deltas(incoming, self.payables.read(near=payable_keys))
                .unionByName(self.totals.read())
                .groupBy("due_month")
                .agg(
                    F.sum("open_titles").alias("open_titles"),
                    money_total("open_amount").alias("open_amount"),
                )
            )
            self.totals.replace(totals.filter(col("open_titles") > 0), batch_id)
        self.payables.merge(incoming, newer=raw.RECORDED_AT)

    def read(self) -> DataFrame:
        return self.totals.read()


def _compute_total_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return signed deltas that add newer open versions and retract superseded open versions."""
    additions = incoming.select("id", struct("*", lit(1).alias("sign")).alias("new"))
    retractions = existing.select("id", struct("*", lit(-1).alias("sign")).alias("old"))
    is_newer = col("new")[raw.RECORDED_AT] > col("old")[raw.RECORDED_AT]
    changes = additions.join(retractions, "id", "left").filter(isnull("old") | is_newer)
    return (
        changes.select(inline(array("new", "old")))
        .filter("is_open")
        .select(
            "due_month",
            col("sign").alias("open_titles"),
            (col("sign") * col("valor_atual")).alias("open_amount"),
        )
    )

"""Repurchase labels and customer sessions, updated as new and backdated invoices arrive.

Each micro-batch recomputes only its own customers, from one stored record per day or session.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    sort_array,
    struct,
)

from starmart.functions.dates import in_calendar
from starmart.functions.numbers import MONEY_TOTAL, money_total
from starmart.operators.keys import KeySet
from starmart.repurchase.labels import (
    HORIZON_DAYS,
    LABEL_COLUMNS,
    PURCHASE_DAY,
    label_days,
)
from starmart.schema import ddl
from starmart.sources.tables import NOTA_FISCAL
from starmart.storage.files import Location
from starmart.storage.tables import Table
from starmart.streaming.job import FileStreamSource, StreamJob
from starmart.warehouse.model import DIM_CLIENTE
from starmart.warehouse.star import Star

CUSTOMER = DIM_CLIENTE.key

DAY_LABEL_COLUMNS = {
    CUSTOMER: "bigint",
    "data_venda": "date",
    "invoice_count": "bigint",
    **LABEL_COLUMNS,
}
SESSION_COLUMNS = {
    "first_day": "date",
    "last_day": "date",
    "invoice_count": "bigint",
    "amount": MONEY_TOTAL,
}


class CustomerStream(StreamJob):
    """Base job that aggregates invoices into a per-customer table.

    Invoices with an unknown customer or a date outside the calendar are dropped.
    """

    def __init__(self, folder: Location, star: Star, table: Table):
        super().__init__(folder)
        self.star = star
        self.table = table

    @abstractmethod
    def revise(self, daily_totals: DataFrame, existing: DataFrame) -> DataFrame:
        """Combine the batch's daily totals with its customers' existing rows into rows to upsert."""

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        invoices = stream_source.stream(NOTA_FISCAL).select(
            col("id_cliente").alias(CUSTOMER), col("data_venda").cast("date"), "valor"
        )
        return invoices.filter(in_calendar("data_venda"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        customer_keys = KeySet(batch, CUSTOMER)
        customers = self.star.near({DIM_CLIENTE: customer_keys}).read(DIM_CLIENTE)
        daily_totals = (
            batch.groupBy(*PURCHASE_DAY)
            .agg(
                count("*").alias("invoice_count"), money_total("valor").alias("amount")
            )
            .join(customers.select(CUSTOMER), CUSTOMER)
        )
        existing = self.table.read(near=customer_keys).join(
            customer_keys.values(CUSTOMER), CUSTOMER, "left_semi"
        )
        updates = self.revise(daily_totals, existing)
        self.table.merge(updates, batch_id=batch_id)


class LabelStream(CustomerStream):
    """Maintains the next purchase date and repurchase label per customer and purchase date."""

    def __init__(self, folder: Location, star: Star):
        labels = Table(
            folder / "labels", DAY_LABEL_COLUMNS, PURCHASE_DAY, ranged_by=CUSTOMER
        )
        super().__init__(folder, star, labels)

    def revise(self, daily_totals: DataFrame, existing: DataFrame) -> DataFrame:
        by_purchase_day = daily_totals.unionByName(
            existing, allowMissingColumns=True
        ).groupBy(*PURCHASE_DAY)
        return label_days(
            by_purchase_day.agg(F.sum("invoice_count").alias("invoice_count"))
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SessionStream(CustomerStream):
    """Sessionizes each customer's purchases, ending a session after more than 90 inactive days.

    A customer's sessions (at most 85 fit in the calendar) are stored as an array in one row, so a
    late invoice that bridges two sessions replaces both in a single update.
    """

    def __init__(self, folder: Location, star: Star):
        columns = {
            CUSTOMER: "bigint",
            "spells": f"array<struct<{ddl(SESSION_COLUMNS)}>>",
        }
        super().__init__(
            folder, star, Table(folder / "spells", columns, [CUSTOMER], CUSTOMER)
        )

    def revise(self, daily_totals: DataFrame, existing: DataFrame) -> DataFrame:
        sale_date = col("data_venda")
        new_sessions = daily_totals.withColumns(
            {"first_day": sale_date, "last_day": sale_date}
        ).drop("data_venda")
        sessions = merge_sessions(
            new_sessions.unionByName(existing.select(CUSTOMER, inline("spells")))
        )
        session_array = sort_array(collect_list(struct(*SESSION_COLUMNS)))
        return sessions.groupBy(CUSTOMER).agg(session_array.alias("spells"))

    def read(self) -> DataFrame:
        return self.table.read().select(CUSTOMER, inline("spells"))


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most 90 days apart."""
    window = Window.partitionBy(CUSTOMER).orderBy("first_day", "last_day")
    previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_break", datediff("first_day", previous_end) > HORIZON_DAYS
        )
        .withColumn("spell", count_if("after_break").over(window))
        .groupBy(CUSTOMER, "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("invoice_count").alias("invoice_count"),
            money_total("amount").alias("amount"),
        )
        .drop("spell")
    )

"""Streaming jobs that update warehouse tables using the same rules as the batch loads.

Streams upsert into the same tables that batch loads write and reports read. Stream-only state,
such as buffered rows and version timestamps, is stored in the job's folder. Every step is a merge,
so replaying a batch is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from starmart.functions.numbers import MONEY
from starmart.operators.joins import skew_join
from starmart.operators.keys import KeySet
from starmart.operators.versions import latest
from starmart.sources import documents
from starmart.sources import tables as raw
from starmart.sources.extract import Source
from starmart.sources.tables import SourceTable
from starmart.storage.files import Location
from starmart.storage.scratch import cached, materialize_compactly
from starmart.storage.tables import Table
from starmart.streaming.job import FileStreamSource, StreamJob
from starmart.streaming.pairing import ParentJoinBuffer
from starmart.warehouse import dimensions, facts, model
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.star import Star
from starmart.warehouse.store import Warehouse

INVOICE = "id_nota_fiscal"
INSTALLMENT = "id_parcela"

_INVOICE_COLUMNS = {
    INVOICE: "bigint",
    "id_cliente": "bigint",
    "id_dim_cliente": "bigint",
    "id_dim_vendedor": "bigint",
    "id_dim_forma_pagamento": "bigint",
    "id_dim_tempo_venda": "int",
    "numero_nf": "string",
    "valor_total_nf": MONEY,
}

_INSTALLMENT_COLUMNS = {
    INSTALLMENT: "bigint",
    "numero_parcela": "int",
    "valor_parcela": MONEY,
    "id_cliente": "bigint",
    "numero_nf": "string",
}


class LatestVersionMerger:
    """Upserts each record's latest version into a warehouse table, regardless of arrival order."""

    def __init__(self, folder: Location, warehouse: Warehouse, table: WarehouseTable):
        self.warehouse = warehouse
        self.table = table
        columns = {table.key: "bigint", raw.RECORDED_AT: raw.TIME}
        self.times = Table(
            folder / f"{table.name}_versions", columns, [table.key], table.key
        )

    def merge(self, versions: DataFrame, loaded: bool = False) -> None:
        """Upsert new records and newer versions. If already `loaded`, store only their timestamps."""
        key = self.table.key
        recorded_at = col(raw.RECORDED_AT)
        columns = [key] if loaded else self.table.columns
        latest_versions = latest(
            versions.select(*columns, recorded_at), [key], raw.RECORDED_AT
        )
        with cached(latest_versions):
            stored_timestamps = self.times.read(near=KeySet(latest_versions, key)).toDF(
                key, "_stored"
            )
            is_newer = isnull("_stored") | (recorded_at > col("_stored"))
            updates = latest_versions.join(stored_timestamps, key, "left").filter(
                is_newer
            )
            # Write the timestamps last: once they are committed, a replay skips these versions.
            if not loaded:
                updates = materialize_compactly(updates)
                self.warehouse.merge(self.table, updates)
            self.times.merge(updates)

    def read(self) -> DataFrame:
        """Return the table's rows with their `gravado_em` version timestamps."""
        df = self.warehouse.table(self.table).read()
        return df.join(self.times.read(), self.table.key, "left")


class ProductStream(StreamJob):
    """Upserts each product's latest version with a known category into the product dimension."""

    def __init__(self, folder: Location, source: Source, warehouse: Warehouse):
        super().__init__(folder)
        self.source = source
        self.versions = LatestVersionMerger(folder, warehouse, model.DIM_PRODUTO)

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        return stream_source.stream(raw.PRODUTO)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.versions.merge(dimensions.build_product_rows(batch, self.source))

    def read(self) -> DataFrame:
        return self.versions.read()


class ReceivableStream(StreamJob):
    """Upserts each receivable's latest version that passes integrity checks into the fact table.

    Installments and invoices are looked up in the source. If they arrive as streams too, use
    `DocumentStream`.
    """

    def __init__(self, folder: Location, source: Source, warehouse: Warehouse):
        super().__init__(folder)
        self.source = source
        self.versions = LatestVersionMerger(
            folder, warehouse, model.FATO_CONTAS_RECEBER
        )

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        return stream_source.stream(raw.CONTA_RECEBER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pruned_installments = KeySet(batch, INSTALLMENT).narrow(
            self.source.current(raw.PARCELA), "id"
        )
        with cached(pruned_installments) as installments:
            invoices = self.source.current(raw.NOTA_FISCAL)
            invoices = KeySet(installments, INVOICE).narrow(invoices, "id")
            receivables = documents.receivables(batch, installments, invoices)
            _merge_titles(receivables, KeySet(invoices, "id_cliente"), self.versions)

    def read(self) -> DataFrame:
        return self.versions.read()


class SalesStream(StreamJob):
    """Joins invoice and line streams into the sales fact table, whatever their order or lateness."""

    streamed: tuple[SourceTable, ...] = (raw.NOTA_FISCAL, raw.ITEM_NOTA_FISCAL)

    def __init__(self, folder: Location, warehouse: Warehouse):
        super().__init__(folder)
        self.warehouse = warehouse
        self.invoices = Table(folder / "invoices", _INVOICE_COLUMNS, [INVOICE], INVOICE)
        self.lines = ParentJoinBuffer(
            folder / "waiting_lines", raw.ITEM_NOTA_FISCAL.columns, ["id"], INVOICE
        )

    def take_over(self, loaded: Source) -> None:
        """Bootstrap the join state from batch-loaded rows, which the stream will not deliver.

        The fact tables must already have been loaded from this source, and are not modified.
        """
        self.merge(
            {table: loaded.current(table) for table in self.streamed}, loaded=True
        )

    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        combined, *other_streams = (
            stream_source.stream(table).select(struct("*").alias(table.name))
            for table in self.streamed
        )
        for stream in other_streams:
            combined = combined.unionByName(stream, allowMissingColumns=True)
        return combined

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Populate the cache first, or each concurrent lookup would read the source files.
            batch.count()
            self.merge(
                {
                    table: batch.filter(isnotnull(table.name)).select(f"{table.name}.*")
                    for table in self.streamed
                }
            )

    def merge(
        self, batches: dict[SourceTable, DataFrame], loaded: bool = False
    ) -> None:
        """Merge each streamed table's new rows, skipping fact writes if they are already `loaded`."""
        new_invoices = batches[raw.NOTA_FISCAL]
        foreign_keys = {
            model.DIM_CLIENTE: "id_cliente",
            model.DIM_VENDEDOR: "id_vendedor",
        }
        self.invoices.merge(
            facts.resolve_invoices(
                new_invoices, self._star(new_invoices, foreign_keys, loaded)
            )
        )
        join_context = self.lines.admit(
            batches[raw.ITEM_NOTA_FISCAL],
            KeySet(new_invoices, "id"),
            self.invoices,
            cached=not loaded,
        )
        with join_context as (lines, invoices):
            if not loaded:
                star = self._star(lines, {model.DIM_PRODUTO: "id_produto"}, loaded)
                sales = facts.sale_rows(invoices, facts.resolve_lines(lines, star))
                self.warehouse.merge(model.FATO_VENDA, sales)

    def read(self) -> DataFrame:
        return self.warehouse.table(model.FATO_VENDA).read()

    def _star(
        self, df: DataFrame, foreign_keys: dict[WarehouseTable, str], loaded: bool
    ) -> Star:
        """Return the star schema pruned for looking up the given foreign keys of `df`.

        A micro-batch is cached, so only its distinct ids are joined to the dimensions. This is
        skipped for `loaded` rows, where it would cost an extra source scan per column.
        """
        dimension_keys = {
            table: KeySet(df, column) for table, column in foreign_keys.items()
        }
        star = self.warehouse.near(dimension_keys)
        return star if loaded else star.for_ids(dimension_keys)


class DocumentStream(SalesStream):
    """Maintains both the sales and receivables fact tables from their four source streams.

    An installment is buffered until its invoice arrives, and a receivable until its installment
    has been joined to an invoice.
    """

    streamed = (*SalesStream.streamed, raw.PARCELA, raw.CONTA_RECEBER)

    def __init__(self, folder: Location, warehouse: Warehouse):
        super().__init__(folder, warehouse)
        self.versions = LatestVersionMerger(
            folder, warehouse, model.FATO_CONTAS_RECEBER
        )
        self.billed = Table(
            folder / "installments", _INSTALLMENT_COLUMNS, [INSTALLMENT], INSTALLMENT
        )
        self.installments = ParentJoinBuffer(
            folder / "waiting_installments", raw.PARCELA.columns, ["id"], INVOICE
        )
        columns = raw.CONTA_RECEBER.columns
        version_key = ["id", raw.RECORDED_AT]
        self.titles = ParentJoinBuffer(
            folder / "waiting_titles",
            columns,
            version_key,
            INSTALLMENT,
            redelivered=True,
        )

    def merge(
        self, batches: dict[SourceTable, DataFrame], loaded: bool = False
    ) -> None:
        super().merge(batches, loaded)
        new_invoice_keys = KeySet(batches[raw.NOTA_FISCAL], "id")
        receivable_versions = batches[raw.CONTA_RECEBER]
        with (
            self.installments.admit(
                batches[raw.PARCELA], new_invoice_keys, self.invoices
            ) as join_inputs,
            cached(
                skew_join(
                    documents.installments(join_inputs[0]), join_inputs[1], INVOICE
                )
            ) as billed,
        ):
            self.billed.merge(billed)
            join_context = self.titles.admit(
                receivable_versions, KeySet(billed, INSTALLMENT), self.billed
            )
            with join_context as (receivables, installments):
                receivables = skew_join(
                    documents.titles(receivables), installments, INSTALLMENT
                )
                match_flags = dict.fromkeys(
                    ["installment_found", "invoice_found"], lit(True)
                )
                customer_keys = KeySet(installments, "id_cliente")
                _merge_titles(
                    receivables.withColumns(match_flags),
                    customer_keys,
                    self.versions,
                    loaded,
                )


def _merge_titles(
    receivables: DataFrame,
    customer_keys: KeySet,
    merger: LatestVersionMerger,
    loaded: bool = False,
) -> None:
    star = merger.warehouse.near({model.DIM_CLIENTE: customer_keys})
    merger.merge(facts.receivable_rows(receivables, star), loaded)

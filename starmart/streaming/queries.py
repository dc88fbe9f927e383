"""Queries that run each streaming job over all available source files, writing to scratch storage.

To persist a job's tables and keep processing new files, construct it with a folder and call `start`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.outputs import Outputs
from starmart.reports.finance import receivables_aging
from starmart.repurchase.queries import DEFAULT_MODEL, build_trained_registry
from starmart.sources.extract import parquet_source
from starmart.storage.files import Location
from starmart.storage.scratch import materialize_compactly, scratch_folder
from starmart.streaming.customers import LabelStream, SessionStream
from starmart.streaming.job import FileStreamSource
from starmart.streaming.scoring import RequestStream
from starmart.streaming.totals import DailySalesStream, OpenPayablesStream
from starmart.streaming.warehouse import (
    DocumentStream,
    ProductStream,
    ReceivableStream,
    SalesStream,
)
from starmart.warehouse import model
from starmart.warehouse.loads import load_tables
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.queries import EARLIER_LOAD
from starmart.warehouse.slice import refresh_slice, slice_rows
from starmart.warehouse.store import Warehouse


def stream_dim_produto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension from a change stream with duplicate and out-of-order rows."""
    warehouse = _load_dimensions(spark, source_dir, [])
    job = ProductStream(
        _job_folder(spark), parquet_source(spark, source_dir), warehouse
    )
    return job.catch_up(FileStreamSource(spark, source_dir))


def stream_fato_venda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact table from the invoice and invoice line streams."""
    star = _load_dimensions(spark, source_dir, model.FATO_VENDA.dimensions)
    return SalesStream(_job_folder(spark), star).catch_up(
        FileStreamSource(spark, source_dir)
    )


def stream_fato_contas_receber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the receivables fact table from a stream of payments, fines and reversals."""
    star = _load_dimensions(spark, source_dir, model.FATO_CONTAS_RECEBER.dimensions)
    job = ReceivableStream(_job_folder(spark), parquet_source(spark, source_dir), star)
    return job.catch_up(FileStreamSource(spark, source_dir))


def stream_into_warehouse(
    spark: SparkSession, source_dir: str, cutoff_date: date = EARLIER_LOAD
) -> DataFrame:
    """Batch load a warehouse up to `cutoff_date`, stream the rest and return its analytical slice.

    Also writes the receivables aging report from the same warehouse, next to the slice.
    """
    source = parquet_source(spark, source_dir)
    outputs = Outputs.below(scratch_folder(spark, "run"))
    batch_source = source.before(cutoff_date, DocumentStream.streamed)
    warehouse = outputs.warehouse
    load_tables([model.FATO_VENDA, model.FATO_CONTAS_RECEBER], batch_source, warehouse)
    outputs.slice.replace(slice_rows(warehouse))

    job = DocumentStream(
        outputs.folder / "streams" / "sales_and_receivables", warehouse
    )
    job.take_over(batch_source)
    job.catch_up(FileStreamSource(spark, source_dir, since=cutoff_date))

    refresh_slice(materialize_compactly(slice_rows(warehouse)), outputs.slice)
    receivables_aging(warehouse).write.parquet(
        (outputs.folder / "receivables_aging").uri
    )
    return outputs.slice.read()


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the invoice stream into totals per day and payment method."""
    star = _load_dimensions(spark, source_dir, [model.DIM_FORMA_PAGAMENTO])
    return DailySalesStream(_job_folder(spark), star).catch_up(
        FileStreamSource(spark, source_dir)
    )


def stream_open_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the outstanding amount per due month from the payables change stream."""
    return OpenPayablesStream(_job_folder(spark)).catch_up(
        FileStreamSource(spark, source_dir)
    )


def stream_repurchase_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute repurchase labels per customer and day from the invoice stream."""
    star = _load_dimensions(spark, source_dir, [model.DIM_CLIENTE])
    return LabelStream(_job_folder(spark), star).catch_up(
        FileStreamSource(spark, source_dir)
    )


def stream_customer_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's activity sessions from the invoice stream."""
    star = _load_dimensions(spark, source_dir, [model.DIM_CLIENTE])
    return SessionStream(_job_folder(spark), star).catch_up(
        FileStreamSource(spark, source_dir)
    )


def stream_score_requests(
    spark: SparkSession, source_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Train and save a model, then score each streamed prediction request once."""
    job = RequestStream(
        _job_folder(spark),
        build_trained_registry(spark, source_dir, [model_name]),
        model_name,
    )
    return job.catch_up(FileStreamSource(spark, source_dir))


def _job_folder(spark: SparkSession) -> Location:
    return scratch_folder(spark, "stream")


def _load_dimensions(
    spark: SparkSession, source_dir: str, tables: list[WarehouseTable]
) -> Warehouse:
    warehouse = Warehouse(scratch_folder(spark, "warehouse"))
    load_tables(tables, parquet_source(spark, source_dir), warehouse)
    return warehouse

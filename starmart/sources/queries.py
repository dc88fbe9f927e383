"""Stage extracts as CSV files in a new scratch folder and read them back."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import Columns
from starmart.sources import documents
from starmart.sources.extract import parquet_source
from starmart.sources.staging import read_csv, write_csv
from starmart.storage.scratch import scratch_folder


def stage_payables_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip the current payables through CSV, raising if the extract is empty."""
    extract_df = documents.payables_extract(parquet_source(spark, source_dir))
    return _round_trip_csv(extract_df, documents.PAYABLE_COLUMNS)


def stage_receivables_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip the current receivables, joined to installments and invoices, through CSV."""
    extract_df = documents.receivables_extract(parquet_source(spark, source_dir))
    return _round_trip_csv(extract_df, documents.RECEIVABLE_COLUMNS)


def _round_trip_csv(df: DataFrame, columns: Columns) -> DataFrame:
    folder = scratch_folder(df.sparkSession, "staging") / "csv"
    write_csv(df, columns, folder)
    return read_csv(folder, columns)

"""Data quality reports for a directory of source tables and the warehouse derived from it."""

from pyspark.sql import DataFrame, SparkSession

from starmart.quality import accounting, quarantine, source_checks, warehouse_checks
from starmart.sources.extract import parquet_source
from starmart.storage.scratch import scratch_folder
from starmart.warehouse.derived import derived_star


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ids that would violate a primary key if the raw tables were loaded as is."""
    return source_checks.duplicate_keys(parquet_source(spark, source_dir))


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in the source columns that populate the fact tables' non-nullable keys."""
    return source_checks.null_violations(parquet_source(spark, source_dir))


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source foreign key values that have no matching parent row."""
    return source_checks.orphans(parquet_source(spark, source_dir))


def fk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each of the warehouse's sixteen foreign keys."""
    return warehouse_checks.foreign_key_violations(derived_star(spark, source_dir))


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report loaded strings that exceed their warehouse column's maximum length."""
    return warehouse_checks.length_violations(derived_star(spark, source_dir))


def reused_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice numbers that make the slice join receivables to another customer's sale."""
    return warehouse_checks.reused_invoice_numbers(derived_star(spark, source_dir))


def rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the quarantine table for the sales load."""
    star = derived_star(spark, source_dir)
    folder = scratch_folder(spark, "quarantine")
    return quarantine.quarantine_sales(star.source, star, folder).read()


def rejected_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the quarantine table for the receivable and payable loads."""
    star = derived_star(spark, source_dir)
    folder = scratch_folder(spark, "quarantine")
    return quarantine.quarantine_titles(star.source, star, folder).read()


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicate, superseded, dropped and loaded source rows of each load."""
    star = derived_star(spark, source_dir)
    return accounting.build_load_report(star.source, star)


def reconcile_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices whose total does not match their lines, installments or receivables."""
    return accounting.unbalanced_invoices(parquet_source(spark, source_dir))


def duplicate_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate payables, with the number of copies that were paid."""
    return accounting.duplicate_payables(parquet_source(spark, source_dir))


def repeated_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return likely duplicate invoice lines and the excess revenue they add."""
    return accounting.repeated_lines(parquet_source(spark, source_dir))


def implausible_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sale, issue, payment and receipt dates inconsistent with when they were recorded."""
    return source_checks.implausible_dates(parquet_source(spark, source_dir))

"""End-to-end pipeline runs from a directory of source tables into fresh scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import JobFailedError
from starmart.operators.stack import union_with_label
from starmart.plans.jobs import SLICE_JOB, JobRunLog, load_job_name, run_jobs
from starmart.plans.outputs import SLICE, Outputs
from starmart.schema import literal_df
from starmart.sources.extract import parquet_source
from starmart.storage.scratch import scratch_folder
from starmart.warehouse import model
from starmart.warehouse.model import WarehouseTable

_RECOVERY_COLUMNS = {
    "table_name": "string",
    "rows_after_stop": "bigint",
    "rows_final": "bigint",
    "committed_in": "int",
}


class InjectedFailure(Exception):
    """Raised deliberately to simulate a job failure during a recovery drill."""


def run_all_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every job, from extraction to model selection, and return the outputs' control totals."""
    outputs = Outputs.below(scratch_folder(spark, "run"))
    run_jobs(parquet_source(spark, source_dir), outputs)
    return outputs.control_totals()


def run_recovery_drill(
    spark: SparkSession,
    source_dir: str,
    failing_table: WarehouseTable = model.FATO_CONTAS_RECEBER,
) -> DataFrame:
    """Inject a failure between writing and committing `failing_table`, then resume the run.

    Returns, per table, the row counts visible to readers after the failure and after recovery, and
    which attempt committed it. The second attempt relies only on state persisted by the first.
    """
    source = parquet_source(spark, source_dir)
    folder = scratch_folder(spark, "run")
    job_names = {table.name: load_job_name(table) for table in model.TABLES} | {
        SLICE: SLICE_JOB
    }

    def inject_failure(table: WarehouseTable) -> None:
        if table is failing_table:
            raise InjectedFailure(f"stopped before committing {table.name}")

    try:
        run_jobs(
            source,
            Outputs.below(folder, before_commit=inject_failure),
            job_names.values(),
            run_id="drill",
        )
    except JobFailedError as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise

    outputs = Outputs.below(folder)
    counts_after_failure = _count_visible_rows(outputs)
    run_jobs(source, outputs, job_names.values(), run_id="drill")
    final_counts = _count_visible_rows(outputs)
    run_log = JobRunLog(outputs, "drill")
    report_rows = [
        (
            name,
            counts_after_failure.get(name, 0),
            final_counts.get(name, 0),
            run_log.finished_in(job_name),
        )
        for name, job_name in job_names.items()
    ]
    return literal_df(spark, _RECOVERY_COLUMNS, report_rows)


def _count_visible_rows(outputs: Outputs) -> dict[str, int]:
    """Count the committed rows in each warehouse table and the slice, omitting empty tables."""
    table_dfs = {
        table.name: outputs.warehouse.table(table).read() for table in model.TABLES
    }
    if outputs.slice.exists():
        table_dfs[SLICE] = outputs.slice.read()
    labeled_df = union_with_label(
        {name: df.select() for name, df in table_dfs.items()}, "table_name"
    )
    return dict(labeled_df.groupBy("table_name").count().collect())

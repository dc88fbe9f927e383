"""Load a retail star schema, train its repurchase model, and report on both."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.errors import StarmartError
from starmart.plans.catalog import REPORTS, STREAMS
from starmart.plans.jobs import JOB_NAMES, run_jobs
from starmart.plans.outputs import Outputs
from starmart.session import build_session
from starmart.sources import documents
from starmart.sources.database import Database, database_source, publish
from starmart.sources.extract import Source, parquet_source
from starmart.sources.staging import write_csv
from starmart.sources.tables import WAREHOUSE_SOURCES
from starmart.storage.commits import publishing, superseded_folders
from starmart.storage.files import Location
from starmart.streaming.job import FileStreamSource
from starmart.warehouse.model import TABLES
from starmart.warehouse.slice import refresh_slice, slice_rows

log = logging.getLogger(__name__)

_TABLES = {table.name: table for table in TABLES}
_EXTRACTS = {
    "sales": (documents.sales_extract, documents.SALES_COLUMNS),
    "receivables": (documents.receivables_extract, documents.RECEIVABLE_COLUMNS),
    "payables": (documents.payables_extract, documents.PAYABLE_COLUMNS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session()
    outputs = Outputs.below(Location(spark, args.output), strict=args.strict)
    try:
        args.command(spark, outputs, args)
    except StarmartError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_jobs(spark: SparkSession, outputs: Outputs, args: argparse.Namespace) -> None:
    """Run the selected batch jobs in order (all jobs by default)."""
    run_jobs(_build_source(spark, args), outputs, args.job or JOB_NAMES, args.run_id)


def _refresh_slice(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """Rewrite the slice's monthly partitions that are out of sync with the warehouse."""
    refresh_slice(slice_rows(outputs.warehouse), outputs.slice).filter(
        "rewritten"
    ).show()


def _run_report(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """Compute a report from the stored outputs; show its first rows or write it as Parquet."""
    report_df = REPORTS[args.name](_build_source(spark, args), outputs)
    if args.to:
        report_df.write.parquet(args.to)
    else:
        report_df.show(truncate=False)


def _run_stream(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """Ingest new source files into a stream's target tables, once or on a trigger interval."""
    folder = outputs.folder / "streams" / args.name
    job = STREAMS[args.name](folder, parquet_source(spark, args.source), outputs)
    job.start(FileStreamSource(spark, args.source), args.every).awaitTermination()


def _stage_extract(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """Write a source extract to the staging area as CSV files."""
    extract, columns = _EXTRACTS[args.extract]
    with publishing(outputs.folder / "staging" / args.extract) as folder:
        write_csv(extract(_build_source(spark, args)), columns, folder)
    log.info("%s staged in %s", args.extract, folder.uri)


def _publish_table(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """Merge a stored warehouse table into a relational database table."""
    table = _TABLES[args.table]
    df = outputs.warehouse.read(table)
    database = Database.from_file(args.database)
    publish(
        df,
        database,
        args.into or table.name,
        {table.key: table.declared_type(table.key)},
    )


def _list_superseded(
    spark: SparkSession, outputs: Outputs, args: argparse.Namespace
) -> None:
    """List folders that are no longer referenced by any output, without deleting them."""
    for folder in superseded_folders(outputs.folder):
        print(folder.uri)


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    snapshot_names = args.snapshot or []
    snapshots = [
        table
        for table in WAREHOUSE_SOURCES
        if {table.name, "all"} & set(snapshot_names)
    ]
    if args.source_database:
        return database_source(
            spark, Database.from_file(args.source_database), snapshots
        )
    return parquet_source(spark, args.source, snapshots)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    source_help = "folder with one <table>.parquet per source table"

    def add_command(name: str, command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="folder that holds all outputs"
        )
        subparser.set_defaults(command=command, strict=False)
        return subparser

    def add_source_arguments(subparser: argparse.ArgumentParser) -> None:
        group = subparser.add_mutually_exclusive_group(required=True)
        group.add_argument("--source", help=source_help)
        group.add_argument(
            "--source-database", metavar="FILE", help="JSON file of a connection"
        )
        subparser.add_argument(
            "--snapshot",
            action="append",
            choices=["all", *(table.name for table in WAREHOUSE_SOURCES)],
            metavar="TABLE",
            help="a source table with one row per id and no gravado_em, or all; may be repeated",
        )

    run = add_command("run", _run_jobs)
    add_source_arguments(run)
    run.add_argument(
        "--job", action="append", choices=JOB_NAMES, help="may be repeated"
    )
    run.add_argument("--run-id", help="give a stopped run's id to resume it")
    run.add_argument(
        "--strict", action="store_true", help="refuse batches that break a constraint"
    )

    add_command("refresh-slice", _refresh_slice)
    add_command("superseded", _list_superseded)

    report = add_command("report", _run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    add_source_arguments(report)
    report.add_argument(
        "--to", metavar="FOLDER", help="a new folder to write the report to"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--source", required=True, help=source_help)
    stream.add_argument("--every", help="keep running, e.g. '1 minute'")

    stage = add_command("stage", _stage_extract)
    stage.add_argument("extract", choices=_EXTRACTS)
    add_source_arguments(stage)

    export = add_command("publish", _publish_table)
    export.add_argument("table", choices=_TABLES)
    export.add_argument(
        "--database", required=True, metavar="FILE", help="JSON connection file"
    )
    export.add_argument("--into", help="the database table, if it has another name")
    return parser

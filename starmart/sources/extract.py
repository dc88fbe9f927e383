"""Read source tables as raw rows, in their current state, or as of an earlier date."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.errors import DuplicateKeyError, SchemaMismatchError
from starmart.operators.versions import latest
from starmart.schema import Columns, ddl
from starmart.session import run_concurrently
from starmart.sources.tables import (
    RECORDED_AT,
    TIME,
    WAREHOUSE_SOURCES,
    DeliverySemantics,
    SourceTable,
)


@dataclass(frozen=True)
class Source:
    """A storage-independent interface to the source system.

    `rows` reads a table's raw rows with its declared schema. `describe` returns its actual schema.
    `snapshots` are the tables that hold only the current row for each id, without `gravado_em`.
    Their rows are treated as recorded before all others.
    """

    spark: SparkSession
    rows: Callable[[SourceTable], DataFrame]
    describe: Callable[[SourceTable], Columns]
    snapshots: Collection[SourceTable] = ()

    def current(self, table: SourceTable) -> DataFrame:
        """Return the latest record for each id, deduplicating redelivered rows."""
        df = self.rows(table)
        if table in self.snapshots:
            return (
                df
                if table.delivery is DeliverySemantics.WRITTEN_ONCE
                else df.distinct()
            )
        if table.delivery is DeliverySemantics.VERSIONED:
            return latest(df, ["id"], RECORDED_AT)
        if table.delivery is DeliverySemantics.REPEATED:
            return df.dropDuplicates(["id"])
        return df

    def require_one_row_per_id(self, table: SourceTable) -> None:
        """Raise if a snapshot has conflicting rows for an id, as the current one is ambiguous."""
        if table in self.snapshots:
            conflict = (
                self.rows(table)
                .distinct()
                .groupBy("id")
                .count()
                .filter("count > 1")
                .first()
            )
            if conflict:
                raise DuplicateKeyError(
                    f"{table.name} has different rows for the id {conflict.id}"
                )

    def before(
        self, cutoff: date, tables: Collection[SourceTable] = WAREHOUSE_SOURCES
    ) -> "Source":
        """Return a point-in-time view of the source, with `tables` as of the start of `cutoff`."""

        def read_before_cutoff(table: SourceTable) -> DataFrame:
            df = self.rows(table)
            if table in tables and RECORDED_AT in table.columns:
                return df.filter(col(RECORDED_AT) < lit(cutoff).cast(TIME))
            return df

        return replace(self, rows=read_before_cutoff)

    def changes_since(self, cutoff: date, table: SourceTable) -> DataFrame:
        """Return rows recorded on or after `cutoff`, which `before` excludes. Ids may repeat."""
        return self.rows(table).filter(col(RECORDED_AT) >= lit(cutoff).cast(TIME))

    def check(self, tables: Iterable[SourceTable] = WAREHOUSE_SOURCES) -> None:
        """Validate that the tables are readable and match their schemas, raising all errors at once.

        A Parquet reader with a declared schema would fill a missing column with nulls, and the
        integrity filters would then silently drop every row.
        """
        errors_per_table = run_concurrently(self.spark, self._problems, tables)
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _problems(self, table: SourceTable) -> list[str]:
        try:
            actual_schema = self.describe(table)
        except (PySparkException, Py4JJavaError) as error:
            return [f"{table.name} cannot be read: {str(error).splitlines()[0]}"]
        return [
            f"{table.name}.{name} should be {dtype} but is {actual_schema.get(name, 'missing')}"
            for name, dtype in stored_columns(table, self.snapshots).items()
            if actual_schema.get(name) != dtype
        ]


def stored_columns(table: SourceTable, snapshots: Collection[SourceTable]) -> Columns:
    """Return the declared columns that must exist in the source system."""
    excluded_column = RECORDED_AT if table in snapshots else None
    return {
        name: dtype for name, dtype in table.columns.items() if name != excluded_column
    }


def with_declared_columns(df: DataFrame, table: SourceTable) -> DataFrame:
    """Add the missing `gravado_em` column to snapshot rows, set to the Unix epoch."""
    if RECORDED_AT in table.columns and RECORDED_AT not in df.columns:
        return df.withColumn(RECORDED_AT, lit("1970-01-01").cast(TIME))
    return df


def parquet_source(
    spark: SparkSession, folder: str, snapshots: Collection[SourceTable] = ()
) -> Source:
    """Create a source that reads each table from a `<table>.parquet` file or folder."""

    def read_table(table: SourceTable) -> DataFrame:
        reader = spark.read.schema(ddl(stored_columns(table, snapshots)))
        return with_declared_columns(
            reader.parquet(f"{folder}/{table.name}.parquet"), table
        )

    def read_schema(table: SourceTable) -> Columns:
        return dict(spark.read.parquet(f"{folder}/{table.name}.parquet").dtypes)

    return Source(spark, read_table, read_schema, snapshots)

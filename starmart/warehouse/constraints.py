"""Batch validation that enforces a table's declared constraints as a relational warehouse would."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, length, when

from starmart.errors import StarmartError
from starmart.functions.numbers import total
from starmart.operators.joins import lookup_key
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.star import Star


@dataclass(frozen=True)
class BatchCheckResult:
    """A batch's total row count, invalid row count and violation count per constraint."""

    rows: int
    bad_rows: int
    broken: dict[str, int]


class ConstraintError(StarmartError):
    """Raised when an entire batch is rejected because of constraint violations."""

    def __init__(self, table: WarehouseTable, check: BatchCheckResult):
        details = ", ".join(f"{name}: {count}" for name, count in check.broken.items())
        super().__init__(
            f"{table.name}: {check.bad_rows} of {check.rows} rows are bad ({details})"
        )
        self.check = check


def check_batch(
    batch: DataFrame, table: WarehouseTable, star: Star
) -> BatchCheckResult:
    """Check primary key, not-null, length and foreign key constraints.

    The batch should be materialized, because it is scanned once per foreign key to find values
    missing from the dimension. These are usually few, so flagging their rows does not shuffle
    the batch.
    """
    df = batch.select(*table.columns)
    violations = {
        f"not null {column}": col(column).isNull()
        for column in (table.key, *table.not_null)
    }
    for column, max_length in table.max_lengths.items():
        violations[f"length {column}"] = length(column) > max_length

    def find_missing_keys(column: str) -> DataFrame:
        dimension = table.foreign_keys[column]
        dimension_keys = star.read(dimension).select(col(dimension.key).alias(column))
        return materialize(
            batch.select(column).distinct().join(dimension_keys, column, "anti")
        )

    missing_key_dfs = run_concurrently(
        batch.sparkSession, find_missing_keys, table.foreign_keys
    )
    for column, missing_keys in zip(table.foreign_keys, missing_key_dfs):
        df = lookup_key(df, column, missing_keys, f"_unknown_{column}")
        violations[f"foreign key {column}"] = isnotnull(f"_unknown_{column}")

    counts_per_key = df.groupBy(table.key).agg(
        F.count("*").alias("rows"),
        count_if(reduce(or_, violations.values())).alias("bad_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    duplicate_count = when(col("rows") > 1, col("rows"))
    totals = counts_per_key.agg(
        total("rows").alias("rows"),
        total(coalesce(duplicate_count, "bad_rows")).alias("bad_rows"),
        total(duplicate_count).alias(f"primary key {table.key}"),
        *(total(name).alias(name) for name in violations),
    )
    counts = totals.first().asDict()
    row_count = counts.pop("rows")
    invalid_count = counts.pop("bad_rows")
    return BatchCheckResult(
        row_count,
        invalid_count,
        {name: count for name, count in counts.items() if count},
    )


def enforce_constraints(batch: DataFrame, table: WarehouseTable, star: Star) -> None:
    """Raise `ConstraintError` if any row in the batch violates a constraint."""
    check = check_batch(batch, table, star)
    if check.bad_rows:
        raise ConstraintError(table, check)

"""Persistent warehouse storage, with one directory per table."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from starmart.errors import MissingOutputError
from starmart.operators.keys import MAX_BROADCAST_KEYS, KeySet
from starmart.schema import conform
from starmart.session import run_concurrently
from starmart.storage.files import Location
from starmart.storage.scratch import materialize_compactly
from starmart.storage.tables import MergeResult, Table
from starmart.warehouse.constraints import enforce_constraints
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.star import Star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse(Star):
    """Star schema tables stored under a single root directory.

    A `strict` warehouse rejects the entire batch if any row violates a declared constraint. By
    default such rows are stored and listed in the quality reports; only duplicate keys are always
    rejected. The `before_commit` hook is called for each table after its rows are written but
    before they become visible, and can abort the commit by raising.
    """

    folder: Location
    strict: bool = False
    before_commit: Callable[[WarehouseTable], None] | None = None
    _near: Mapping[WarehouseTable, KeySet] = field(default_factory=dict)
    _unknown: Mapping[WarehouseTable, DataFrame] = field(default_factory=dict)

    def table(self, table: WarehouseTable) -> Table:
        hook = partial(self.before_commit, table) if self.before_commit else None
        return Table(
            self.folder / table.name, table.columns, [table.key], table.ranged_by, hook
        )

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read a table, raising if it has not been loaded.

        Treating a missing table as empty would silently drop every fact row.
        """
        stored_table = self.table(table)
        if not stored_table.exists():
            raise MissingOutputError(
                f"{table.name} has not been loaded into {self.folder.uri}"
            )
        return stored_table.read(self._near.get(table))

    def near(self, keys: Mapping[WarehouseTable, KeySet]) -> Star:
        return replace(self, _near=keys)

    def for_ids(self, ids: Mapping[WarehouseTable, KeySet]) -> Star:
        """Precompute the IDs missing from each dimension to avoid shuffling the batch for lookups.

        There are usually few enough to broadcast, regardless of the dimension's size. Otherwise,
        the lookup falls back to a regular join.
        """

        def find_missing_ids(table: WarehouseTable) -> DataFrame | None:
            missing_df = (
                ids[table].values(table.key).join(self.read(table), table.key, "anti")
            )
            missing_df = materialize_compactly(missing_df.toDF("_unknown"))
            return missing_df if missing_df.count() <= MAX_BROADCAST_KEYS else None

        missing_ids = zip(
            ids, run_concurrently(self.folder.spark, find_missing_ids, ids)
        )
        return replace(
            self, _unknown={table: df for table, df in missing_ids if df is not None}
        )

    def resolve(
        self, rows: DataFrame, column: str, dimension: WarehouseTable
    ) -> DataFrame:
        if dimension not in self._unknown:
            return super().resolve(rows, column, dimension)
        key = col(column)
        missing_key = col("_unknown")
        joined = rows.join(
            broadcast(self._unknown[dimension]), key == missing_key, "left"
        )
        return joined.withColumn(dimension.key, when(missing_key.isNull(), key)).drop(
            "_unknown"
        )

    def merge(
        self, table: WarehouseTable, batch: DataFrame, full: bool = False
    ) -> MergeResult:
        """Atomically upsert the batch into the table without deleting any rows."""
        if self.strict:
            batch = materialize_compactly(conform(batch, table.columns))
            enforce_constraints(batch, table, self)
        result = self.table(table).merge(batch, full=full)
        log.info(
            "%s: %d rows processed (%d inserted, %d updated, %d unchanged)",
            table.name,
            result.processed,
            result.inserted,
            result.updated,
            result.unchanged,
        )
        return result

"""Keyed Parquet tables that are partitioned by id range and support batch upserts."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from starmart.errors import DuplicateKeyError
from starmart.operators.keys import KeySet
from starmart.operators.merge import (
    ACTION,
    INSERTED,
    KEPT,
    REPEATED,
    UNCHANGED,
    UPDATED,
    classify_merge_rows,
)
from starmart.schema import Columns, conform, ddl, empty_df
from starmart.storage.commits import Commit, CommitLog, new_folder_name
from starmart.storage.files import Location
from starmart.storage.scratch import (
    COMPACT_CODEC,
    materialize_compactly,
    scratch_folder,
)

# Adjacent ids tend to change together, so they share a range partition. Range numbers are taken
# modulo `RANGES`, which caps the number of partition folders even for random ids.
IDS_PER_RANGE = 1 << 20
RANGES = 4096

# A merge assigns each task whole stripes: buckets of consecutive ids that it can sort in memory.
_IDS_PER_STRIPE = 1 << 18

_RANGE = "id_range"
_ACTIONS = (INSERTED, UPDATED, UNCHANGED)


@dataclass(frozen=True)
class MergeResult:
    """Row counts for a merge. `actions` holds each batch key and its `action`, evaluated lazily."""

    rows_before: int
    inserted: int
    updated: int
    unchanged: int
    actions: DataFrame

    @property
    def processed(self) -> int:
        return self.inserted + self.updated + self.unchanged

    @property
    def kept(self) -> int:
        """Number of existing rows whose key was not in the batch."""
        return self.rows_before - self.updated - self.unchanged

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted


class Table:
    """A Parquet table with atomic writes.

    Rows are partitioned by ranges of `ranged_by`, a SQL expression that derives an integer id from
    the key. A merge rewrites only the partitions that change, and a read is a plain scan. Without
    `ranged_by` the table has a single partition, which suits tables that are small or always
    overwritten. The `before_commit` hook runs after rows are written but before they are committed,
    and can abort the commit by raising.
    """

    def __init__(
        self,
        folder: Location,
        columns: Columns,
        key: Sequence[str] = (),
        ranged_by: str | None = None,
        before_commit: Callable[[], None] | None = None,
    ):
        self.folder = folder
        self.columns = columns
        self.key = list(key)
        self._ranged_by = ranged_by
        self._before_commit = before_commit
        self._log = CommitLog(folder)

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        base_commit = self._log.latest()
        if not base_commit.number:
            self._log.commit({"ranges": {}}, after=base_commit)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is already committed, so that a stream can skip a replay."""
        return self._log.latest().content.get("batch_id", -1) >= batch_id

    def read(self, near: KeySet | None = None) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later commits.

        `near` is a pruning hint: rows whose `ranged_by` value is not in this set may be skipped.
        """
        partitions = _get_range_folders(self._log.latest())
        if near is None or len(partitions) <= 1:
            return self._scan(partitions)
        ids = near.values(self._ranged_by)
        return near.narrow(self._scan(self._touched(partitions, ids)), self._ranged_by)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the table with `rows` and return the row count."""
        base_commit = self._log.latest()
        partitions = self._write(rows)
        row_count = self._scan(partitions).count()
        self._commit(base_commit, partitions, row_count, batch_id)
        return row_count

    def merge(
        self,
        batch: DataFrame,
        newer: str | None = None,
        batch_id: int | None = None,
        full: bool = False,
    ) -> MergeResult:
        """Upsert `batch` by key, without deleting any rows.

        A batch with duplicate keys is rejected. If `newer` names a version column, a row only
        replaces an existing row with a lower version. The batch is computed once and compared with
        the affected partitions in a single shuffle, whose output files replace those that changed.

        A `full` batch, such as a reload, is assumed to overlap every partition, which avoids
        materializing it for pruning. It is also assumed to change only a few, so the merge output
        goes to scratch storage and only the changed partitions are copied into the table.
        """
        base_commit = self._log.latest()
        write_dir = new_folder_name()
        partitions = _get_range_folders(base_commit)
        initial_partitions = {} if partitions else self._write(batch)
        if partitions:
            output = (
                scratch_folder(self.folder.spark, "merge") if full else self.folder
            ) / write_dir
            merged = self._merged(batch, partitions, newer, full, output.uri)
        else:
            keys = self._scan(initial_partitions).select(*self.key)
            merged = classify_merge_rows(
                keys, keys.limit(0), self.key, stripe=self.stripe()
            )
        actions = merged.filter(col(ACTION) != KEPT).select(*self.key, ACTION)
        action_counts = self._tally(actions)

        changed_ranges = [
            row[_RANGE] for row in action_counts if row[INSERTED] or row[UPDATED]
        ]
        if partitions and changed_ranges and full:
            rows_to_rewrite = merged.filter(col(_RANGE).isin(changed_ranges))
            partitions = partitions | self._write(rows_to_rewrite, in_order=True)
        elif partitions and changed_ranges:
            partitions = partitions | _select_range_folders(
                self._written(write_dir), [str(range_id) for range_id in changed_ranges]
            )

        totals = (sum(row[action] for row in action_counts) for action in _ACTIONS)
        result = MergeResult(base_commit.content.get("rows", 0), *totals, actions)
        self._commit(
            base_commit, partitions or initial_partitions, result.rows_after, batch_id
        )
        return result

    def remove(self, ids: KeySet) -> None:
        """Delete the rows whose `ranged_by` value is in `ids`."""
        base_commit = self._log.latest()
        partitions = _get_range_folders(base_commit)
        ids_to_delete = ids.values(self._ranged_by)
        if not partitions:
            return
        matched = self.read(ids).join(ids_to_delete, self._ranged_by, "semi")
        delete_counts = dict(
            matched.groupBy(self._range().cast("string")).count().collect()
        )
        if delete_counts:
            remaining = self._scan(
                _select_range_folders(partitions, delete_counts)
            ).join(ids_to_delete, self._ranged_by, "anti")
            partitions = _select_range_folders(
                partitions, partitions.keys() - delete_counts
            ) | self._write(remaining)
            self._commit(
                base_commit,
                partitions,
                base_commit.content["rows"] - sum(delete_counts.values()),
                None,
            )

    def stripe(self) -> Column | None:
        """Return an expression that buckets consecutive ids, or None if the key is not a single id.

        Only a single-id key guarantees that each bucket holds few rows.
        """
        if self._ranged_by is None or len(self.key) > 1:
            return None
        return expr(f"({self._ranged_by}) DIV {_IDS_PER_STRIPE}")

    def _range(self) -> Column:
        if self._ranged_by is None:
            return lit(0).alias(_RANGE)
        return expr(f"pmod(({self._ranged_by}) DIV {IDS_PER_RANGE}, {RANGES})").alias(
            _RANGE
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_RANGE, self._range())

    def _merged(
        self,
        batch: DataFrame,
        partitions: dict[str, str],
        newer: str | None,
        full: bool,
        output_uri: str,
    ) -> DataFrame:
        """Merge the batch with the affected partitions, write to `output_uri` and read it back."""
        spark, stripe = self.folder.spark, self.stripe()
        batch = conform(batch, self.columns)
        if not full:
            batch = materialize_compactly(batch)
            partitions = self._touched(partitions, batch)
        merge_inputs = map(self._with_range, (batch, self._scan(partitions)))
        # Put the range column first so that the merge's sort order also suits the partitioned write.
        merged = classify_merge_rows(*merge_inputs, [_RANGE, *self.key], newer, stripe)
        self._write_ranges(merged, output_uri, in_order=stripe is not None)
        columns = {**self.columns, ACTION: "string", _RANGE: "bigint"}
        return spark.read.schema(ddl(columns)).parquet(output_uri)

    def _touched(self, partitions: dict[str, str], rows: DataFrame) -> dict[str, str]:
        if len(partitions) <= 1:
            return partitions
        ranges = rows.select(self._range()).distinct().collect()
        return _select_range_folders(
            partitions, [str(range_id) for (range_id,) in ranges]
        )

    def _tally(self, actions: DataFrame) -> list:
        """Count merge actions per partition, raising `DuplicateKeyError` on duplicate keys."""
        count_exprs = (
            count_if(col(ACTION) == action).alias(action)
            for action in (*_ACTIONS, REPEATED)
        )
        action_counts = (
            self._with_range(actions).groupBy(_RANGE).agg(*count_exprs).collect()
        )
        if duplicate_count := sum(row[REPEATED] for row in action_counts):
            raise DuplicateKeyError(
                f"{duplicate_count} keys repeat in a batch for {self.folder.uri}"
            )
        return action_counts

    def _scan(self, partitions: dict[str, str]) -> DataFrame:
        if not partitions:
            return empty_df(self.folder.spark, self.columns)
        reader = self.folder.spark.read.schema(ddl(self.columns))
        return reader.parquet(
            *((self.folder / path).uri for path in partitions.values())
        )

    def _write(self, rows: DataFrame, in_order: bool = False) -> dict[str, str]:
        """Write rows to a new directory and return the path of each non-empty partition."""
        write_dir = new_folder_name()
        rows_with_range = self._with_range(conform(rows, self.columns))
        self._write_ranges(rows_with_range, (self.folder / write_dir).uri, in_order)
        return self._written(write_dir)

    def _written(self, write: str) -> dict[str, str]:
        return {
            path.rpartition("=")[2]: path
            for path in self.folder.glob(f"{write}/{_RANGE}=*")
        }

    def _write_ranges(self, df: DataFrame, output_uri: str, in_order: bool) -> None:
        """Write Parquet files partitioned by id range.

        `in_order` means each range already spans few Spark partitions, so no shuffle is needed.
        """
        if self._ranged_by and not in_order:
            df = df.hint("rebalance", _RANGE)
        df.write.partitionBy(_RANGE).parquet(output_uri, compression=COMPACT_CODEC)

    def _commit(
        self,
        base_commit: Commit,
        partitions: dict[str, str],
        rows: int,
        batch_id: int | None,
    ):
        content = {**base_commit.content, "ranges": partitions, "rows": rows}
        if batch_id is not None:
            content["batch_id"] = batch_id
        if self._before_commit:
            self._before_commit()
        if content != base_commit.content:
            self._log.commit(content, after=base_commit)


def _get_range_folders(commit: Commit) -> dict[str, str]:
    return commit.content["ranges"] if commit.number else {}


def _select_range_folders(
    partitions: dict[str, str], ranges: Collection[str]
) -> dict[str, str]:
    return {
        range_id: partitions[range_id] for range_id in ranges if range_id in partitions
    }

"""Partitioned Parquet tables that support full and per-partition overwrites."""

import posixpath
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from starmart.errors import ConcurrentWriteError, EmptyInputError, MissingOutputError
from starmart.schema import Columns, conform, ddl
from starmart.storage.commits import Commit, CommitLog, new_folder_name
from starmart.storage.files import Location


class PartitionedTable:
    """A Snappy Parquet table with Hive-style `column=value` partitions, readable by any tool.

    Designed for a few hundred simple, non-null partition values. New partitions are staged under
    `_writes`, which readers ignore. The swap is then recorded in the commit log and applied by
    renaming folders; if a job is interrupted, the next read or write completes it. Replaced
    partitions are retained under `_writes`, and all other partitions are left untouched.

    `rebalance` adds a shuffle to write small partitions as one file and split large ones across
    tasks. Without it, every task writes a file per partition, which suits only a few partitions.
    """

    def __init__(
        self,
        folder: Location,
        columns: Columns,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ):
        self.folder = folder
        self.columns = columns
        self.partition_by = list(partition_by)
        self._rebalance = rebalance
        self._writes = folder / "_writes"
        self._log = CommitLog(self._writes)

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def read(self) -> DataFrame:
        """Read the published rows. Filters on the partition columns enable partition pruning."""
        if not self._settled().number:
            raise MissingOutputError(f"nothing has been published to {self.folder.uri}")
        reader = self.folder.spark.read.schema(ddl(self.columns))
        return reader.parquet(self.folder.uri).select(*self.columns)

    def replace(self, rows: DataFrame, allow_empty: bool = True) -> None:
        """Overwrite the table with `rows`. If empty input is rejected, existing data is kept."""
        base_commit = self._settled()
        write = self._write(rows)
        if not allow_empty and not self._partitions(self._writes / write / "new"):
            raise EmptyInputError(f"no rows to publish to {self.folder.uri}")
        self._exchange(base_commit, write, self._partitions(self.folder))

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable[Sequence]
    ) -> None:
        """Overwrite the given partitions from `rows`, dropping any that have no matching rows."""
        names = [self._partition_name(values) for values in partition_values]
        if not names and self.exists():
            return
        path_segments = (
            concat(lit(f"{column}="), column) for column in self.partition_by
        )
        matching_df = rows.filter(concat_ws("/", *path_segments).isin(names))
        base_commit = self._settled()
        write = self._write(matching_df)
        self._exchange(
            base_commit, write, set(names) & set(self._partitions(self.folder))
        )

    def _write(self, rows: DataFrame) -> str:
        write = new_folder_name()
        rows = conform(rows, self.columns)
        if self._rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        target = self._writes / write / "new"
        rows.write.parquet(
            target.uri, partitionBy=self.partition_by, compression="snappy"
        )
        return write

    def _exchange(
        self, base_commit: Commit, write: str, replaced: Collection[str]
    ) -> None:
        self._log.commit(
            {"write": write, "replaced": sorted(replaced)}, after=base_commit
        )
        self._settled()

    def _settled(self) -> Commit:
        """Finish any pending partition swap and return the latest commit. Steps are idempotent."""
        commit = self._log.latest()
        if not commit.content:
            return commit
        write_folder = self._writes / commit.content["write"]
        for partition in commit.content["replaced"]:
            _move(partition, self.folder, write_folder / "replaced")
        for partition in self._partitions(write_folder / "new"):
            _move(partition, write_folder / "new", self.folder)
        try:
            self._log.commit({}, after=commit)
        except ConcurrentWriteError:
            return self._settled()
        return Commit(commit.number + 1, {})

    def _partitions(self, folder: Location) -> list[str]:
        return folder.glob(self._partition_name(["*"] * len(self.partition_by)))

    def _partition_name(self, values: Sequence) -> str:
        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(f"{column}={value}" for column, value in pairs)


def _move(partition: str, source: Location, target: Location) -> None:
    (target / posixpath.dirname(partition)).make_folder()
    if (
        not (source / partition).rename_to(target / partition)
        and not (target / partition).exists()
    ):
        raise OSError(f"cannot move {partition} from {source.uri} to {target.uri}")

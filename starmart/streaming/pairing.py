"""Parent-child stream joins where matching rows can arrive in any order and with unbounded delay."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starmart.operators.joins import skew_join
from starmart.operators.keys import KeySet
from starmart.schema import Columns
from starmart.storage.files import Location
from starmart.storage.scratch import materialize
from starmart.storage.tables import Table


class ParentJoinBuffer:
    """Buffers child rows until the parent matching their `reference` foreign key arrives.

    A stream-stream join without a watermark would keep every row in state indefinitely and send
    all children of a skewed parent key to one task. This buffer stores only unmatched rows,
    partitioned by parent id range, and each batch reads and rewrites only the affected partitions.

    Set `redelivered` to deduplicate buffered rows when the source can deliver them more than once.
    """

    def __init__(
        self,
        folder: Location,
        columns: Columns,
        key: Sequence[str],
        reference: str,
        redelivered: bool = False,
    ):
        self.reference = reference
        self.redelivered = redelivered
        self.rows = Table(folder, columns, [reference, *key], ranged_by=reference)

    @contextmanager
    def admit(
        self,
        batch: DataFrame,
        new_parent_keys: KeySet,
        parent_table: Table,
        cached: bool = False,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield candidate child rows and their parents for the caller to join and write.

        `parent_table` must be keyed by `reference` and already contain the new parents. The buffer
        is updated only after the `with` block, so a replayed batch finds the same matches. If
        `batch` is `cached`, unmatched rows are found by rescanning it instead of shuffling it.
        """
        batch = batch.filter(isnotnull(self.reference)).select(*self.rows.columns)
        buffered_matches = self._waiting_for(new_parent_keys)
        candidates = batch.unionByName(buffered_matches)
        parents = parent_table.read(near=KeySet(candidates, self.reference))
        yield candidates, parents
        if not buffered_matches.isEmpty():
            self.rows.remove(KeySet(buffered_matches, self.reference))
        if cached:
            unmatched = self._orphans(batch, parents)
        else:
            unmatched = skew_join(batch, parents, self.reference, "left_anti")
        self.rows.merge(
            unmatched.dropDuplicates(self.rows.key) if self.redelivered else unmatched
        )

    def _orphans(self, batch: DataFrame, parents: DataFrame) -> DataFrame:
        """Return rows without a parent by semi-joining on the missing ids, which are usually few."""
        referenced_ids = KeySet(batch, self.reference).values(self.reference)
        missing_ids = materialize(referenced_ids.join(parents, self.reference, "anti"))
        pruned_batch = KeySet(missing_ids, self.reference).narrow(batch, self.reference)
        return skew_join(pruned_batch, missing_ids, self.reference, "left_semi")

    def _waiting_for(self, parent_keys: KeySet) -> DataFrame:
        """Return buffered rows matching `parent_keys`, materialized for reuse within the batch."""
        buffered = self.rows.read(near=parent_keys)
        if not buffered.inputFiles():
            return buffered.limit(0)
        parent_ids = parent_keys.values(self.reference)
        return materialize(skew_join(buffered, parent_ids, self.reference, "left_semi"))

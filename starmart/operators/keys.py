"""Filter a large table by the keys of a small batch without shuffling the table."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

# Maximum number of 64-bit keys to broadcast: 16 MB before the hash table is built.
MAX_BROADCAST_KEYS = 2_000_000


class KeySet:
    """The distinct keys in one column of a batch. Their count and range are computed lazily."""

    def __init__(self, batch: DataFrame, column: str):
        self._keys = batch.select(col(column).cast("bigint").alias("key")).distinct()

    def values(self, column: str) -> DataFrame:
        """Return the distinct keys as a single column named `column`."""
        return self._keys.toDF(column)

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Prefilter `rows` to a superset of those whose `column` is in the key set.

        A range filter lets Parquet skip whole row groups, and a semi join removes the remaining
        non-matches if the keys are few enough to broadcast. Otherwise the caller's join must do so.
        """
        num_keys, min_key, max_key = self._extent
        in_range = rows.filter(col(column).between(lit(min_key), lit(max_key)))
        if num_keys > MAX_BROADCAST_KEYS:
            return in_range
        return in_range.join(broadcast(self.values(column)), column, "left_semi")

    @cached_property
    def _extent(self) -> Row:
        return self._keys.agg(count("*"), F.min("key"), F.max("key")).first()

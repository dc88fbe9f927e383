"""Deduplicate records by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest(df: DataFrame, key_cols: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` per key. Tied rows must be exact duplicates.

    Unlike a ranking window, an aggregation collapses a frequently updated record before the
    shuffle. Aggregating each column separately also lets Spark prune unused columns.
    """
    agg_exprs = [
        expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)

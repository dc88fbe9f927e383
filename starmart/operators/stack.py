"""Union the results of similar computations into one DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by name, prepending `label_col` with each one's key in `dfs`.

    Missing columns are filled with nulls.
    """
    labelled = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )

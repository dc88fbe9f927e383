"""Equi-joins for skewed join keys.

No broadcast is forced: Spark broadcasts a side that it measures to be small, and otherwise shuffles
and splits skewed partitions. These functions structure a join so that the skew join optimization
in adaptive query execution (AQE) actually applies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, handling skew on the left (either side if inner).

    AQE only splits a skewed partition if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the join key, before or after the
    join, silently prevents this. Repeating one key as an expression gives the join dedicated
    shuffles. The plain keys stay in the condition, so null checks and key range filters are still
    pushed down to both scans. Use a regular join if no key can be skewed or one side is a small
    lookup table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [f"`{key}` = `{right_key}`" for key, right_key in right_keys.items()]
    conditions.append(
        f"{_opaque_identity_expr(keys[0])} = {_opaque_identity_expr(right_keys[keys[0]])}"
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values())


def fan_out_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join `parents` to `children`, handling skew on the child side.

    Spark cannot split the right side of a left join, so matches come from an inner join, and
    unmatched parents are found by joining to the distinct child keys. Both inputs are read twice,
    so materialize them first if they are expensive to compute.
    """
    children = children.filter(col(on).isNotNull())
    child_keys = children.select(on).distinct().withColumn("_has_children", lit(True))
    # Apply the null filters that the inner join infers, so both joins reuse one shuffle of parents.
    keyed_parents = parents.filter(
        f"`{on}` IS NOT NULL AND {_opaque_identity_expr(on)} IS NOT NULL"
    )
    null_key_parents = parents.filter(col(on).isNull())
    unmatched = skew_join(keyed_parents, child_keys, on, "left").filter(
        col("_has_children").isNull()
    )
    return skew_join(keyed_parents, children, on).unionByName(
        unmatched.drop("_has_children").unionByName(null_key_parents),
        allowMissingColumns=True,
    )


def lookup_key(
    df: DataFrame, column: str, keys: DataFrame, alias: str, few_keys: bool = False
) -> DataFrame:
    """Add column `alias` with the value of `column` if it is in `keys`, otherwise null.

    `keys` must be distinct. Set `few_keys` for a small lookup table: Spark broadcasts it, so the
    join needs no skew handling.
    """
    (key,) = keys.columns
    lookup = keys.select(col(key).alias(column), col(key).alias(alias))
    return (
        df.join(lookup, column, "left")
        if few_keys
        else skew_join(df, lookup, column, "left")
    )


def _opaque_identity_expr(column: str) -> str:
    """Return a SQL expression equal to `column` that the optimizer does not simplify away."""
    return f"greatest(`{column}`, `{column}`)"

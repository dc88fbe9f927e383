"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic rather than linear in the length of the longest chain. Adjacency lists are never
collected: each step is a min aggregation and a join, so a high-degree node is split like any other
skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one (`node`, `root`) row per non-root node of the graph with edges (`a`, `b`).

    `root` is the smallest node in the component. Edges with different values in `group_cols`,
    which must be non-null, belong to separate graphs.
    """
    links = materialize(
        edges.filter(col("a") != col("b"))
        .select(
            *group_cols,
            greatest("a", "b").alias("node"),
            least("a", "b").alias("other")
        )
        .distinct()
    )
    while not _is_star_forest(links, group_cols):
        links = materialize(_small_star(_large_star(links, group_cols), group_cols))
    return links.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(*group_cols, "node").agg(
        F.min("other").alias("lowest")
    )
    joined = skew_join(
        edges,
        min_neighbours.withColumnRenamed("node", "other"),
        [*group_cols, "other"],
        "left",
    )
    return joined.select(
        *group_cols, "node", coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*group_cols, "node").agg(
        F.min("other").alias("lowest")
    )
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    joined = skew_join(edges, min_neighbours, [*group_cols, "node"])
    return joined.select(
        *group_cols, source.alias("node"), col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node is either a root or points to exactly one root."""
    endpoints = edges.unpivot(list(group_cols), ["node", "other"], "end", "id")
    degrees = endpoints.groupBy(*group_cols, "id").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()

"""Find connected components by local contraction, in very few passes over the edges.

See Lacki et al., "Connected Components at Scale via Local Contractions" (2018). Each node is labelled
with the lowest-hash node among itself and its neighbours, and only edges between different labels
pass to the next level. Near duplicates form stars and cliques, which contract immediately, and even
a chain shrinks by a constant factor. No step collects a node's neighbours, so high-degree nodes do
not become hot keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.llm.batches import Batches, map_batches, record_batch
from starmart.llm.steps import materialize_and_free_shuffle
from starmart.operators.joins import skew_join

# A contracted graph with at most this many edges (8 MB) is resolved in memory.
MAX_REMAINDER = 500_000


def find_connected_groups(edges: DataFrame, level: int = 0) -> DataFrame:
    """Given edges (`a`, `b`), return one row per `node` with the `root` of its connected component."""
    edges = materialize_and_free_shuffle(edges)
    a_if_lower_hash = when(
        xxhash64(lit(level), "a") < xxhash64(lit(level), "b"), col("a")
    )
    labels = materialize_and_free_shuffle(
        edges.select(
            explode(array("a", "b")).alias("node"), a_if_lower_hash.otherwise(col("b"))
        )
        .toDF("node", "label")
        .groupBy("node")
        .agg(min_by("label", xxhash64(lit(level), "label")).alias("label"))
    )
    for endpoint in ("a", "b"):
        edges = skew_join(edges, labels.toDF(endpoint, f"label_{endpoint}"), endpoint)
    label_cols = ("label_a", "label_b")
    contracted_edges = materialize_and_free_shuffle(
        edges.select(greatest(*label_cols).alias("a"), least(*label_cols).alias("b"))
        .filter("a != b")
        .distinct()
    )
    num_edges = contracted_edges.count()
    if not num_edges:
        return labels.toDF("node", "root")
    if num_edges > MAX_REMAINDER:
        roots = find_connected_groups(contracted_edges, level + 1)
    else:
        roots = materialize_and_free_shuffle(
            map_batches(
                contracted_edges.coalesce(1),
                _resolve_components_locally,
                "node long, root long",
            )
        )
    return remap_roots(labels.toDF("node", "root"), roots)


def remap_roots(groups: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each node's root using `root_mapping`, leaving unmapped roots unchanged."""
    joined = skew_join(groups, root_mapping.toDF("root", "new_root"), "root", "left")
    return joined.select("node", coalesce("new_root", "root").alias("root"))


def link_roots(
    root: np.ndarray, children: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Attach the roots `children` to the smaller roots `parents`, then apply full path compression."""
    root[children] = parents
    while not np.array_equal(grandparents := root[root], root):
        root = grandparents
    return root


def union_edges(root: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the two endpoints of every edge and return each node's resulting root."""
    while True:
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return root
        min_roots = root.copy()
        np.minimum.at(min_roots, edges.max(axis=0), edges.min(axis=0))
        root = link_roots(root, np.arange(len(root)), min_roots)


def _resolve_components_locally(batches: Batches) -> Batches:
    edges = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    yield record_batch(
        nodes, nodes[union_edges(np.arange(len(nodes)), edges.reshape(2, -1))]
    )

"""Group near duplicates from candidate buckets, including heavily skewed buckets.

The input is postings: rows with a `bucket`, a `node` (both long) and any comparison columns. Each
task compares tiles of a few hundred postings and never emits all pairs of a large duplicate cluster.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.llm.batches import (
    Batches,
    slices_within_budget,
    map_batches,
    concat_ranges,
    record_batch,
)
from starmart.llm.groups import find_connected_groups, remap_roots, union_edges
from starmart.llm.steps import materialize_and_free_shuffle, settle_in_turns
from starmart.operators.joins import skew_join

# Takes a batch and two arrays of row indices, and returns a boolean mask of the matching pairs.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# Replicates each posting into several `narrower` buckets, so that every matching pair still shares one.
Split = Callable[[DataFrame], DataFrame]

# Filters to the rows whose nodes `a` and `b` match, preserving all columns.
Verify = Callable[[DataFrame], DataFrame]

TILE_ROWS = 256

# Try to split a bucket once each of its members would be replicated into more tiles than this.
_MAX_COPIES = 16

# Number of tilings of oversized buckets for candidate pairs. Two make a cluster's tiles overlap.
_TILING_ROUNDS = 2

_PAIRS_PER_BATCH = 500_000


class TileVerifier(NamedTuple):
    """A tile-local `Verify`: `test` reads the columns that `data` provides for each `node`."""

    data: DataFrame
    test: PairPredicate


def find_linked_groups(
    postings: DataFrame,
    predicate: PairPredicate,
    tile_rows: int = TILE_ROWS,
    split: Split | None = None,
) -> DataFrame:
    """Return one row per linked `node`, with the `root` that identifies its connected group.

    Two nodes are linked if they share a bucket and pass `predicate`. `postings` is read more than once.

    Oversized buckets are first hashed into tiles and compared only within each tile, which connects
    a large cluster of near duplicates in linear time. Each member outside the bucket's largest group
    is then compared with the whole bucket, tile by tile, so that no edge is missed. If there are many
    such members, `split` subdivides the bucket first, which affects the cost but never the result.
    """
    postings = postings.withColumn("weight", lit(1))
    bucket_sizes = materialize_and_free_shuffle(
        postings.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            ceil(F.sum("weight") / tile_rows).alias("parts"),
        )
        .filter(col("members") > 1)
        .drop("members")
    )
    tiles = skew_join(postings, bucket_sizes, "bucket").withColumns(
        {
            "tile": xxhash64("bucket", _assign_part("parts")),
            "probes": lit(True),
            "root": col("node"),
        }
    )
    roots = find_connected_groups(_find_edges(tiles, predicate))

    def get_members(buckets: DataFrame) -> DataFrame:
        return _with_root(skew_join(postings, buckets, "bucket"), roots, "node", "root")

    oversized = bucket_sizes.filter(col("parts") > 1)
    if (
        oversized.isEmpty()
        or (
            multi_group := materialize_and_free_shuffle(
                _multi_group_buckets(get_members(oversized), tile_rows)
            )
        ).isEmpty()
    ):
        return roots
    unresolved = materialize_and_free_shuffle(get_members(multi_group))
    if split:
        unresolved = _split_costly_buckets(unresolved, split, tile_rows)
    return _merged(roots, _find_edges(_crossing_tiles(unresolved), predicate))


def find_verified_groups(
    postings: DataFrame,
    predicate: PairPredicate,
    verify: Verify,
    tile_rows: int = TILE_ROWS,
    turns: int = 1,
    tile_verifier: TileVerifier | None = None,
) -> DataFrame:
    """Like `find_linked_groups`, but pairs must also pass a costly `verify` that fetches its own data.

    A pair is verified at most once, however many buckets it shares, and is skipped once its nodes
    are known to be connected. Each node tries two of its candidates first, then the rest, which
    connects a large cluster of near duplicates in linear time. A final pass checks all cross-group
    pairs that pass `predicate`, so that no edge is missed. Postings are shuffled in `turns` rounds.

    The final pass is quadratic in the size of a cluster of similar but non-matching nodes. With
    `tile_verifier`, a tile with more such pairs than nodes emits none of them: it fetches each
    node's data once and verifies its pairs locally, even if they also occur in another tile.
    """
    candidates = materialize_and_free_shuffle(
        _candidate_pairs(postings, predicate, tile_rows, turns).distinct()
    )
    min_max_partners = candidates.groupBy("a").agg(
        array_distinct(array(F.min("b"), F.max("b"))).alias("b")
    )
    seed_pairs = min_max_partners.withColumn("b", explode("b"))
    roots = find_connected_groups(verify(seed_pairs))
    roots = _merge_verified_pairs(
        roots, candidates.join(seed_pairs, ["a", "b"], "anti"), verify
    )

    unresolved = _cross_group_candidates(
        postings, roots, predicate, tile_rows, turns, tile_verifier is not None
    )
    dense_rows = unresolved.filter(isnull("partner")).drop("partner")
    if not dense_rows.isEmpty():
        tiles = skew_join(dense_rows, tile_verifier.data, "node")
        roots = _merged(
            roots,
            _find_edges(
                tiles, _all_of(_is_cross_group_pair, predicate, tile_verifier.test)
            ),
        )
    paired_rows = unresolved.filter(isnotnull("partner"))
    remaining_pairs = paired_rows.selectExpr(
        "greatest(node, partner) AS a", "least(node, partner) AS b"
    ).distinct()
    return _merge_verified_pairs(
        roots, remaining_pairs.join(candidates, ["a", "b"], "anti"), verify
    )


def _candidate_pairs(
    postings: DataFrame, predicate: PairPredicate, tile_rows: int, turns: int
) -> DataFrame:
    """Pair each node `a` with the first and last smaller `b` in its tile that passes `predicate`.

    A large cluster of near duplicates shares dozens of buckets. Using a power-of-two number of parts
    and only a few tilings makes those buckets produce the same pairs instead of new ones each.
    """
    log2_parts = ceil(log2(count("*") / tile_rows))
    oversized = materialize_and_free_shuffle(
        postings.groupBy("bucket")
        .agg(F.pow(2, log2_parts).cast("long").alias("parts"))
        .filter(col("parts") > 1)
    )
    part = pmod(xxhash64(pmod("bucket", lit(_TILING_ROUNDS)), "node"), col("parts"))

    def generate_pairs(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            for pairs in _screened_pairs(batch, np.ones(len(batch), bool), predicate):
                is_boundary = np.diff(pairs[0], prepend=-1, append=-1) != 0
                yield record_batch(*nodes[pairs[:, is_boundary[:-1] | is_boundary[1:]]])

    def build_candidates(turn_filter: Column) -> DataFrame:
        tiles = skew_join(
            postings.filter(turn_filter), oversized, "bucket", "left"
        ).select(
            *postings.drop("bucket").columns, xxhash64("bucket", part).alias("tile")
        )
        partitioned = tiles.repartition("tile").sortWithinPartitions(
            "tile", desc("node")
        )
        return map_batches(partitioned, generate_pairs, "a long, b long").distinct()

    return settle_in_turns(build_candidates, "bucket", turns)


def _cross_group_candidates(
    postings: DataFrame,
    roots: DataFrame,
    predicate: PairPredicate,
    tile_rows: int,
    turns: int,
    keep_dense: bool,
) -> DataFrame:
    """Pair each row of a tile with every `partner` from another group that passes `predicate`.

    With `keep_dense`, a tile in which such pairs outnumber the rows involved emits those rows
    instead, once each with a null partner, so that no tile emits more rows than it contains.
    """

    def generate_pairs(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            probes = batch["probes"].to_numpy(zero_copy_only=False)
            pairs = np.hstack(
                list(
                    _screened_pairs(
                        batch, probes, _all_of(_is_cross_group_pair, predicate)
                    )
                )
            )
            tile_indices = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
            degrees = np.bincount(pairs.ravel(), minlength=len(batch))
            excess_pairs = np.bincount(tile_indices, degrees / 2 - (degrees > 0))
            is_dense = keep_dense & (degrees > 0) & (excess_pairs[tile_indices] > 0)
            left, right = pairs[:, ~is_dense[pairs[0]]]
            yield batch.take(left).append_column("partner", batch["node"].take(right))
            yield batch.filter(is_dense).append_column(
                "partner", pa.nulls(is_dense.sum(), pa.int64())
            )

    def build_candidates(turn_filter: Column) -> DataFrame:
        members = _with_root(postings.filter(turn_filter), roots, "node", "root")
        multi_group = materialize_and_free_shuffle(
            _multi_group_buckets(members.withColumn("weight", lit(1)), tile_rows)
        )
        unresolved = skew_join(postings.filter(turn_filter), multi_group, "bucket")
        tiles = _crossing_tiles(_with_root(unresolved, roots, "node", "root"))
        tiles = tiles.drop("bucket", "parts", "outer_parts", "copy")
        return map_batches(
            _partition_by_tile(tiles),
            generate_pairs,
            f"{tiles.schema.toDDL()}, partner long",
        )

    return settle_in_turns(build_candidates, "bucket", turns)


def _is_cross_group_pair(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether a probe is paired with a row of another group, keeping symmetric pairs once."""
    root = batch["root"].to_numpy()
    main_root = batch["main"].to_numpy()
    probes = batch["probes"].to_numpy(zero_copy_only=False)
    return ~probes[right] & ((root == main_root)[right] | (root[left] < root[right]))


def _all_of(*predicates: PairPredicate) -> PairPredicate:
    """Combine predicates with AND, evaluating each only on the pairs that passed the earlier ones."""

    def passes_all(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        mask = np.ones(len(left), bool)
        for predicate in predicates:
            mask[mask] = predicate(batch, left[mask], right[mask])
        return mask

    return passes_all


def _merge_verified_pairs(
    roots: DataFrame, pairs: DataFrame, verify: Verify
) -> DataFrame:
    """Verify the pairs that span two groups, and merge the groups of those that pass."""
    for endpoint in ("a", "b"):
        pairs = _with_root(pairs, roots, endpoint, f"root_{endpoint}")
    cross_group_pairs = materialize_and_free_shuffle(pairs.filter("root_a != root_b"))
    if cross_group_pairs.isEmpty():
        return roots
    return _merged(
        roots, verify(cross_group_pairs).select("root_a", "root_b").toDF("a", "b")
    )


def _with_root(rows: DataFrame, roots: DataFrame, node: str, root: str) -> DataFrame:
    """Add the `root` of each `node`, defaulting to the node itself if it is in no group."""
    joined = skew_join(rows, roots.toDF(node, root), node, "left")
    return joined.withColumn(root, coalesce(root, node))


def _merged(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups whose roots are connected by `edges`."""
    root_mapping = find_connected_groups(edges)
    return materialize_and_free_shuffle(
        remap_roots(roots, root_mapping).unionByName(root_mapping).distinct()
    )


def _multi_group_buckets(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return multi-group buckets with their largest group (`main`) and the `outer_parts` the rest fill."""
    return (
        members.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            ceil(F.sum("weight") / tile_rows).alias("parts"),
            F.max(struct("weight", "root"))["root"].alias("main"),
            ceil((F.sum("weight") - F.max("weight")) / tile_rows).alias("outer_parts"),
        )
        .filter(col("outer_parts") > 0)
    )


def _split_costly_buckets(
    members: DataFrame, split: Split, tile_rows: int
) -> DataFrame:
    """Recursively split costly buckets as long as that halves their `_crossing_tiles` row count.

    Sub-buckets that contain a single group have nothing left to merge and are dropped.
    """
    costly = members.filter(col("outer_parts") > _MAX_COPIES)
    if costly.isEmpty():
        return members
    rebucketed = materialize_and_free_shuffle(
        split(costly.drop("parts", "main", "outer_parts"))
        .withColumnRenamed("bucket", "wider")
        .withColumnRenamed("narrower", "bucket")
    )
    sub_bucket_members = materialize_and_free_shuffle(
        skew_join(rebucketed, _multi_group_buckets(rebucketed, tile_rows), "bucket")
    )

    num_copies = col("outer_parts") + when(
        expr("root != main"), col("parts")
    ).otherwise(0)
    cost = F.sum(col("weight").cast("double") * num_copies)
    buckets_to_split = materialize_and_free_shuffle(
        costly.groupBy(col("bucket").alias("wider"))
        .agg(cost.alias("whole"))
        .join(
            sub_bucket_members.groupBy("wider").agg(cost.alias("apart")),
            "wider",
            "left",
        )
        .filter("2 * coalesce(apart, 0) < whole")
        .select("wider")
    )
    unsplit_members = skew_join(
        members, buckets_to_split.toDF("bucket"), "bucket", "left_anti"
    )
    split_members = skew_join(
        sub_bucket_members, buckets_to_split, "wider", "left_semi"
    ).drop("wider")
    return unsplit_members.unionByName(
        _split_costly_buckets(split_members, split, tile_rows)
    )


def _crossing_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each pair some members outside the main group with one part of the bucket."""

    def replicate(
        rows: DataFrame, count_col: str, tile: Column, probes: bool
    ) -> DataFrame:
        copy_index = explode(sequence(lit(0).cast("long"), col(count_col) - 1))
        return rows.withColumn("copy", copy_index).withColumns(
            {"tile": tile, "probes": lit(probes)}
        )

    non_main_members = members.filter(col("root") != col("main"))
    probe_side = replicate(
        non_main_members,
        "parts",
        xxhash64("bucket", _assign_part("outer_parts"), "copy"),
        True,
    )
    build_side = replicate(
        members, "outer_parts", xxhash64("bucket", "copy", _assign_part("parts")), False
    )
    return probe_side.unionByName(build_side)


def _assign_part(parts_col: str) -> Column:
    """Hash each node to a part, salting by bucket so that a duplicate cluster's tiles overlap."""
    return pmod(xxhash64("bucket", "node"), col(parts_col))


def _find_edges(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return edges (`a`, `b`) from each current `root` to the smallest connected root in its batch."""

    def generate_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            nodes, node_indices = np.unique(
                batch["root"].to_numpy(), return_inverse=True
            )
            root = np.arange(len(nodes))
            probes = batch["probes"].to_numpy(zero_copy_only=False)
            for pairs in _screened_pairs(batch, probes, predicate):
                root = union_edges(root, node_indices[pairs])
            has_parent = root != np.arange(len(nodes))
            yield record_batch(nodes[has_parent], nodes[root[has_parent]])

    return map_batches(_partition_by_tile(tiles), generate_edges, "a long, b long")


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile", desc("probes"))


def _screened_pairs(
    batch: pa.RecordBatch, probes: np.ndarray, predicate: PairPredicate
) -> Iterator[np.ndarray]:
    """Pair each probe row with the later rows of its tile, yielding matches in bounded chunks."""
    tiles = batch["tile"].to_numpy()
    rows = np.arange(len(batch))
    pair_counts = (np.searchsorted(tiles, tiles, "right") - rows - 1) * probes
    for span in slices_within_budget(pair_counts, _PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                np.repeat(rows[span], pair_counts[span]),
                concat_ranges(rows[span] + 1, pair_counts[span]),
            ]
        )
        yield pairs[:, predicate(batch, *pairs)]


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending

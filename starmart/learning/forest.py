"""Random forest training on pre-aggregated rows, instead of passing every row through every tree.

Spark bootstraps by sampling each row Poisson(1) times per tree. For rows with the same feature bins
and label, a tree depends only on their total sample count, which is Poisson(n) for n rows. Sampling
that total directly is an equivalent bootstrap of all rows, with the same thresholds. The random
numbers differ, so the forest differs from Spark's as it would with another seed.

Spark's estimator does not support per-tree weights, so the trees are grown here, with one shuffle
per level. The result is a standard Spark model.
"""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Row
from pyspark.sql.functions import array, col, concat

from starmart.learning import SEED, trees
from starmart.learning.counting import ROWS_PER_TASK, count_rows
from starmart.learning.models import Model, TrainingSet
from starmart.learning.trees import (
    Histogram,
    Tree,
    split_leaves,
    gini_impurity,
    init_tree,
    build_histogram,
)
from starmart.schema import literal_df
from starmart.storage.files import Location
from starmart.storage.scratch import materialize, passing_folder

# Pickle by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(trees)

# Below this size, aggregating costs more than it saves.
MIN_ROWS_TO_AGGREGATE = 200_000

_TREES_PER_TASK = 25

_TREE_COLUMNS = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class _BootstrapSamples(NamedTuple):
    """Bootstrap samples as tiles: blocks of aggregated rows with one tree group's sample counts."""

    tiles: RDD
    groups: int
    thresholds: list[list[float]]


def fit_forest(training: TrainingSet, size: int, depth: int) -> Model:
    """Fit `size` trees, each on a bootstrap of all `training` rows, with balanced class weights."""
    classifier = RandomForestClassifier(
        numTrees=size, maxDepth=depth, weightCol="weight", seed=SEED, cacheNodeIds=True
    )
    if training.size < MIN_ROWS_TO_AGGREGATE or not training.encoding.numeric_features:
        return training.fit(classifier)

    samples = training.shared(_draw_bootstrap_samples, size, classifier.getMaxBins())
    num_features = len(training.encoding.inputs())
    class_weights = np.array([training.weight(0), training.weight(1)])
    num_candidates = math.ceil(math.sqrt(num_features)) if size > 1 else num_features
    forest = [
        init_tree(tree_id, num_features, num_candidates) for tree_id in range(size)
    ]
    for _ in range(depth):
        forest = _grow_next_level(forest, samples, class_weights)

    nodes = [
        node
        for tree in forest
        for node in _serialize_nodes(tree, samples.thresholds, class_weights)
    ]
    with passing_folder(training.rows.sparkSession) as folder:
        return Model(
            training.encoding, _to_spark_model(classifier, nodes, num_features, folder)
        )


@contextmanager
def _draw_bootstrap_samples(
    training: TrainingSet, size: int, max_bins: int
) -> Iterator[_BootstrapSamples]:
    """Yield cached bootstrap samples for `size` trees.

    Partitioning and sort order depend only on the data, so samples are identical on any cluster.
    """
    bin_counts_df, thresholds = count_rows(training, max_bins, balanced=True)
    num_flags = len(training.encoding.inputs()) - len(thresholds)
    bins = concat(array(*thresholds), col("flags").cast("array<int>")).alias("bins")
    num_groups = math.ceil(size / _TREES_PER_TASK)

    def downcast(values: ArrayLike) -> np.ndarray:
        int_values = np.asarray(values, np.int64)
        return int_values.astype(np.min_scalar_type(int_values.max()))

    def replicate_block(
        block_id: int, rows: Iterable[Row]
    ) -> Iterator[tuple[int, tuple]]:
        if arrays := list(map(downcast, zip(*rows))):
            for group_id in range(num_groups):
                yield block_id * num_groups + group_id, (block_id, group_id, *arrays)

    def sample_tile(
        tile: tuple,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        (block_id, group_id, bins, labels, row_counts), sample_counts = tile, {}
        for tree_id in range(group_id, size, num_groups):
            seed = np.random.SeedSequence(SEED, spawn_key=(tree_id, block_id))
            sample_counts[tree_id] = downcast(
                np.random.default_rng(seed).poisson(row_counts)
            )
        return bins, labels, sample_counts

    with passing_folder(bin_counts_df.sparkSession) as folder:
        weighted_df = materialize(bin_counts_df.select(bins, "label", "weight"), folder)
        num_blocks = math.ceil(weighted_df.count() / ROWS_PER_TASK)
        partitioned_df = weighted_df.repartition(
            num_blocks, "bins", "label"
        ).sortWithinPartitions("bins", "label")
        tiles = partitioned_df.rdd.mapPartitionsWithIndex(replicate_block).partitionBy(
            num_blocks * num_groups, int
        )
        tiles = tiles.values().map(sample_tile).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield _BootstrapSamples(
                tiles, num_groups, [*thresholds.values(), *[[0.5]] * num_flags]
            )
        finally:
            tiles.unpersist()


def _grow_next_level(
    forest: list[Tree], samples: _BootstrapSamples, class_weights: np.ndarray
) -> list[Tree]:
    """Build histograms for every tile, then group them by tree to split each tree's leaves."""
    # Serialize trees as plain tuples: classes are pickled by value only in closures, not in data.
    broadcast_trees = samples.tiles.context.broadcast(list(map(tuple, forest)))
    num_features = len(samples.thresholds)
    # Spark may return a few more thresholds than maxBins allows.
    num_bins = max(map(len, samples.thresholds)) + 1

    def build_tile_histograms(tile: tuple) -> Iterator[tuple[int, Histogram]]:
        bins, labels, sample_counts = tile
        for tree_id, counts in sample_counts.items():
            yield tree_id, build_histogram(
                Tree(*broadcast_trees.value[tree_id]), bins, labels, counts, num_bins
            )

    def grow_tree(tree_histograms: tuple[int, Iterable[Histogram]]) -> tuple:
        return tuple(
            split_leaves(
                Tree(*broadcast_trees.value[tree_histograms[0]]),
                tree_histograms[1],
                class_weights,
                num_features,
                num_bins,
            )
        )

    try:
        updated_trees = (
            samples.tiles.flatMap(build_tile_histograms)
            .groupByKey(samples.groups, int)
            .map(grow_tree)
            .collect()
        )
    finally:
        broadcast_trees.destroy()
    return sorted(map(Tree._make, updated_trees), key=lambda tree: tree.number)


def _serialize_nodes(
    tree: Tree, thresholds: list[list[float]], class_weights: np.ndarray
) -> Iterator[tuple]:
    """Yield `_NODE_SCHEMA` rows. As in Spark, a subtree predicting one class is pruned to a leaf."""
    class_counts = tree.nodes["drawn"]
    weighted_counts = class_counts * class_weights
    impurities = gini_impurity(class_counts, class_weights).tolist()
    splits = tree.nodes[["feature", "last_bin", "left", "gain"]].tolist()
    predictions = weighted_counts.argmax(axis=1).astype(float).tolist()
    subtree_predictions = predictions.copy()
    for node, (_, _, left, _) in reversed(list(enumerate(splits))):
        if left != node:
            subtree_predictions[node] = (
                subtree_predictions[left]
                if subtree_predictions[left] == subtree_predictions[left + 1]
                else None
            )

    output_nodes = [0]
    raw_counts = class_counts.sum(axis=1).tolist()
    for output_id, node in enumerate(output_nodes):
        feature, last_bin, left, gain = splits[node]
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if subtree_predictions[node] is None:
            split_fields = (
                gain,
                len(output_nodes),
                len(output_nodes) + 1,
                (feature, [thresholds[feature][last_bin]], -1),
            )
            output_nodes += [left, left + 1]
        node_stats = (
            predictions[node],
            impurities[node],
            weighted_counts[node].tolist(),
            raw_counts[node],
        )
        yield tree.number, (output_id, *node_stats, *split_fields)


def _to_spark_model(
    classifier: RandomForestClassifier,
    nodes: list[tuple],
    num_features: int,
    folder: Location,
) -> RandomForestClassificationModel:
    """Write the nodes to `folder` in Spark's random forest format and load them as a model."""
    spark = folder.spark
    num_trees = classifier.getNumTrees()

    def build_metadata(model_type: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": classifier.uid,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": num_features,
                "numClasses": 2,
                "numTrees": num_trees,
            }
        )

    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    (folder / "metadata" / "part-00000").write_text(
        build_metadata("RandomForest", params)
    )
    tree_metadata = [
        (tree_id, build_metadata("DecisionTree", {}), 1.0)
        for tree_id in range(num_trees)
    ]
    literal_df(spark, _TREE_COLUMNS, tree_metadata).write.parquet(
        (folder / "treesMetadata").uri
    )
    nodes_df = spark.createDataFrame(nodes, _NODE_SCHEMA, verifySchema=False)
    nodes_df.write.parquet((folder / "data").uri)
    return RandomForestClassificationModel.load(folder.uri)

"""Aggregate and score rows by their combination of feature bins.

Spark picks each numeric feature's split thresholds before the first tree and uses only bin indices
afterwards. Rows with the same bins, one-hot flags and label follow the same path through every
tree. The number of combinations is bounded by the thresholds and flags, regardless of row count.
"""

import math
import re
from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from starmart.functions.numbers import is_finite
from starmart.learning import SEED
from starmart.learning.models import Model, TrainingSet
from starmart.storage.scratch import materialize

# Scanning this many aggregated rows for one tree level takes a few times the task startup overhead.
ROWS_PER_TASK = 100_000

Thresholds = Mapping[str, list[float]]


def count_rows(
    training: TrainingSet, max_bins: int, balanced: bool = False
) -> tuple[DataFrame, Thresholds]:
    """Return the distinct binned rows with their count as `weight`, and the thresholds by column.

    Each row has `flags`, a `label` and, per numeric feature, a bin index: the number of thresholds
    below the value. Thresholds match a fit with `max_bins` bins, with class weights if `balanced`.
    """
    inputs = col("inputs")
    numeric_cols = [
        f"number_{i}" for i in range(len(training.encoding.numeric_features))
    ]
    num_flags = len(training.encoding.inputs()) - len(numeric_cols)
    df = training.rows.withColumn("inputs", vector_to_array(col("features"))).select(
        *(inputs[i].alias(name) for i, name in enumerate(numeric_cols)),
        F.slice(inputs, len(numeric_cols) + 1, num_flags).alias("flags"),
        "label",
    )
    thresholds = _usable_thresholds(
        df,
        dict(zip(numeric_cols, _find_candidate_splits(training, max_bins, balanced))),
    )

    for name, splits in thresholds.items():
        df = _bucketize(df, name, splits)
    return (
        df.groupBy(*numeric_cols, "flags", "label").agg(count("*").alias("weight")),
        thresholds,
    )


def score_by_bin_combination(model: Model, df: DataFrame) -> DataFrame:
    """Score a large DataFrame like `model.score`, reading it twice and not preserving row order.

    Traversing a forest's deep trees costs far more than a join, so each combination is scored once.
    """
    if not isinstance(model.classifier, RandomForestClassificationModel):
        return model.score(df)

    numeric_cols = model.encoding.numeric_features
    splits = set(
        re.findall(r"feature (\d+) <= (\S+)\)", model.classifier.toDebugString)
    )
    join_keys = {
        name: f"_kind_{name}" for name in (*model.encoding.vocabularies, *numeric_cols)
    }
    keyed_df = df.withColumns({key: col(name) for name, key in join_keys.items()})
    for i, name in enumerate(numeric_cols):
        key = join_keys[name]
        thresholds = sorted(
            float(threshold) for feature, threshold in splits if int(feature) == i
        )
        finite_df = keyed_df.withColumn(key, when(is_finite(name), col(name)))
        bin_value = when(
            is_finite(name), lit(representative_values(thresholds))[col(key)]
        )
        keyed_df = _bucketize(finite_df, key, thresholds).withColumn(key, bin_value)

    combinations_df = keyed_df.select(*join_keys.values()).toDF(*join_keys).distinct()
    # Combinations are few but expensive to score; sorting improves cache locality in the trees.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = combinations_df.repartition(
        num_partitions, *join_keys
    ).sortWithinPartitions(*join_keys)
    scores_df = materialize(model.score(partitioned_df))
    scored_keys = {name: f"_scored_{name}" for name in join_keys}
    join_condition = [
        col(join_keys[name]).eqNullSafe(col(scored_keys[name])) for name in join_keys
    ]
    joined_df = keyed_df.join(
        scores_df.withColumnsRenamed(scored_keys), join_condition, "left"
    )
    return joined_df.drop(*join_keys.values(), *scored_keys.values())


def representative_values(thresholds: list[float]) -> list[float]:
    """Return one value per bin: just below each threshold, and just above the last."""
    return [
        *adjacent_floats(thresholds, -math.inf),
        *adjacent_floats(thresholds[-1:], math.inf),
    ] or [0.0]


def adjacent_floats(values: list[float], towards: float) -> list[float]:
    """Return the next representable float after each value in the direction of `towards`."""
    return [math.nextafter(value, towards) for value in values]


def _bucketize(df: DataFrame, col_name: str, thresholds: list[float]) -> DataFrame:
    """Replace each value with its bin index: the number of ascending `thresholds` below it."""
    if not thresholds:
        return df.withColumn(col_name, lit(0))
    splits = [-math.inf, *adjacent_floats(thresholds, math.inf), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=col_name, outputCol="_span")
    return (
        bucketizer.transform(df)
        .withColumn(col_name, col("_span").cast("int"))
        .drop("_span")
    )


def _usable_thresholds(df: DataFrame, candidates: Thresholds) -> Thresholds:
    """Return the thresholds a tree can use: the first in each gap between a feature's values."""
    for name, splits in candidates.items():
        df = _bucketize(df, name, splits)
    nonempty_bins = df.agg(
        *(collect_set(name).alias(name) for name in candidates)
    ).first()
    return {
        name: [splits[bin_index] for bin_index in sorted(nonempty_bins[name])[:-1]]
        for name, splits in candidates.items()
    }


def _find_candidate_splits(
    training: TrainingSet, max_bins: int, balanced: bool
) -> list[list[float]]:
    """Return Spark's candidate thresholds per feature for these partitions, weights, bins and seed.

    Every tree fit begins with this step, but only the JVM API exposes it separately. Recovering the
    thresholds from a fitted tree would take a full scan per numeric feature and tree level.
    """
    jvm = training.rows.sparkSession._jvm
    object_names = (
        "util.DatasetUtils",
        "tree.impl.DecisionTreeMetadata",
        "tree.impl.RandomForest",
    )
    dataset_utils, tree_metadata, random_forest = (
        getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")
        for name in object_names
    )
    tree = DecisionTreeRegressor(maxBins=max_bins, weightCol="weight")
    weighted_df = (
        training.rows if balanced else training.rows.withColumn("weight", lit(1.0))
    )
    instances = dataset_utils.extractInstances(
        tree._to_java(), weighted_df._jdf, jvm.scala.Option.empty()
    )
    continuous_strategy = tree._to_java().getOldStrategy(jvm.PythonUtils.toScalaMap({}))
    feature_splits = random_forest.findSplits(
        instances, tree_metadata.buildMetadata(instances, continuous_strategy), SEED
    )
    return [[split.threshold() for split in splits] for splits in feature_splits]

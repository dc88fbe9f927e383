"""Gradient boosting on pre-aggregated training rows, avoiding a full scan for every tree level.

Rows with the same feature bins and label have the same residual in every iteration. Replacing them
with one row weighted by their count gives the same trees, with the same thresholds on the unscaled
features. Only floating-point rounding differs, which may break ties between splits differently.
"""

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, concat, lit

from starmart.learning import SEED
from starmart.learning.counting import (
    ROWS_PER_TASK,
    Thresholds,
    count_rows,
    adjacent_floats,
    representative_values,
)
from starmart.learning.models import Model, TrainingSet
from starmart.schema import literal_df
from starmart.storage.scratch import materialize, passing_folder

# Below this size, job startup dominates the runtime and aggregating would only add more jobs.
MIN_ROWS_TO_AGGREGATE = 100_000


def fit_boosted_trees(
    training: TrainingSet, num_trees: int, depth: int, rate: float, bins: int
) -> Model:
    """Fit Spark's gradient-boosted trees on all rows of `training`, without class weights."""
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=depth, stepSize=rate, maxBins=bins, seed=SEED
    )
    if training.size < MIN_ROWS_TO_AGGREGATE or not training.encoding.numeric_features:
        return training.fit(classifier)

    spark = training.rows.sparkSession
    bin_counts_df, thresholds = count_rows(training, bins)
    numeric_cols = list(thresholds)
    num_flags = len(training.encoding.inputs()) - len(numeric_cols)
    bin_values = {
        name: lit(representative_values(thresholds[name]))[col(name)]
        for name in numeric_cols
    }
    weighted_df = bin_counts_df.withColumns(bin_values).unionByName(
        _threshold_marker_rows(spark, thresholds, num_flags)
    )

    with passing_folder(spark) as folder:
        weighted_df = materialize(weighted_df, folder)
        num_rows = weighted_df.count()
        partitioned_df = weighted_df.repartition(
            math.ceil(num_rows / ROWS_PER_TASK), *numeric_cols, "flags", "label"
        )
        train_df = partitioned_df.sortWithinPartitions(*weighted_df.columns).select(
            array_to_vector(concat(array(*numeric_cols), "flags")).alias("features"),
            "label",
            "weight",
        )
        for name in ("features", "label"):
            train_df = train_df.withMetadata(name, training.rows.schema[name].metadata)
        # With this many bins, Spark skips sampling and can split between any two adjacent values.
        # The minimum weight fraction prevents leaves that contain only marker rows.
        classifier.setParams(
            maxBins=max(2 * bins, math.isqrt(num_rows) + 1),
            minWeightFractionPerNode=0.5 / training.size,
            weightCol="weight",
        )
        return Model(training.encoding, classifier.fit(train_df))


def _threshold_marker_rows(
    spark: SparkSession, thresholds: Thresholds, num_flags: int
) -> DataFrame:
    """Build zero-weight rows just above each threshold, making it a midpoint of adjacent values."""
    columns = [
        adjacent_floats(splits, math.inf) or [0.0] for splits in thresholds.values()
    ]
    num_rows = max(map(len, columns))
    rows = [
        tuple(column[i % len(column)] for column in columns) for i in range(num_rows)
    ]
    return literal_df(spark, dict.fromkeys(thresholds, "double"), rows).withColumns(
        {
            "flags": array_repeat(lit(0.0), num_flags),
            "label": lit(0.0),
            "weight": lit(0),
        }
    )

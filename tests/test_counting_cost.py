"""Test that `count_rows` finds Spark's tree split thresholds in a few passes over the training data."""

import re

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, lit

from starmart.learning import SEED
from starmart.learning.counting import count_rows
from starmart.learning.models import TrainingSet


@pytest.fixture(scope="module")
def training(spark):
    """Yield a training set with duplicates, nulls, zeros, a gap around zero and a constant feature."""
    df = spark.range(15_000).selectExpr(
        "id",
        "if(id % 50 = 0, NULL, sinh(hash(id) / 3e8)) AS amount",
        "1 + pmod(hash(id, 1), 5) AS positive",
        "if(id % 3 = 0, -4, 6) AS either_sign",
        "if(id % 9 = 0, id % 4, 0) AS mostly_zero",
        "7 AS constant",
        "nullif(string(id % 3), '0') AS kind",
        "int(id % 7 < 2) AS y",
    )
    with TrainingSet(df.union(df), df.columns[1:-1], "y", ["id"]) as training_set:
        training_set.rows.count()
        yield training_set


def test_thresholds_do_not_require_a_job_per_feature_or_tree_level(spark, training):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "thresholds")
    try:
        count_rows(training, 128)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("thresholds")) <= 8


@pytest.mark.parametrize(("bins", "balanced"), [(16, True), (128, False)])
def test_thresholds_match_fully_grown_tree_splits(training, bins, balanced):
    aggregated_df, thresholds = count_rows(training, bins, balanced)
    assert aggregated_df.agg(F.sum("weight")).first()[0] == training.size == 29_400

    tree = DecisionTreeRegressor(
        maxDepth=30, maxBins=bins, seed=SEED, weightCol="weight"
    )
    for feature_index, feature_thresholds in enumerate(thresholds.values()):
        feature_col = vector_to_array(col("features"))[feature_index]
        monotonic_df = training.rows.select(
            array_to_vector(array(feature_col)).alias("features"),
            asinh(feature_col).alias("label"),
            (col("weight") if balanced else lit(1.0)).alias("weight"),
        )
        tree_thresholds = re.findall(
            r"<= (\S+)\)", tree.fit(monotonic_df).toDebugString
        )
        assert feature_thresholds == sorted(map(float, tree_thresholds))

"""Fit classifiers on encoded rows and score data with the fitted models."""

import math
from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from threading import Lock
from typing import TypeVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.errors import EmptyInputError
from starmart.learning.encoding import (
    Encoding,
    fit_encoding,
    has_valid_numeric_features,
    split_by_type,
)
from starmart.storage.scratch import checkpoint_root

# A fit runs hundreds of short jobs, so tasks must be neither too small nor too few. Task count and
# size grow together from the minimum size up to the maximum, which still caches well.
MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 1_000_000

# Declare two classes so that models output two probabilities even when trained on a single class.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Prepared = TypeVar("Prepared")


@dataclass(frozen=True)
class Model:
    """A fitted classifier together with the encoding that it was fitted on."""

    encoding: Encoding
    classifier: ProbabilisticClassificationModel

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> "Model":
        *stages, classifier = pipeline.stages
        return cls(Encoding(stages), classifier)

    def to_pipeline(self) -> PipelineModel:
        return PipelineModel([*self.encoding.stages, self.classifier])

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `scored`, `probability` (of class 1) and `prediction` columns.

        No rows are dropped: those with a missing or infinite numeric feature get null scores.
        """
        is_valid = has_valid_numeric_features(self.encoding.numeric_features)
        probability = when(is_valid, vector_to_array(col("probability"))[1])
        return (
            self.classifier.transform(self.encoding.encode(df))
            .select(
                *df.columns, is_valid.alias("scored"), probability.alias("probability")
            )
            .withColumn("prediction", (col("probability") > 0.5).cast("int"))
        )


class TrainingSet:
    """Labelled rows, encoded once and cached for the fits inside a `with` block.

    `rows` has the columns `features`, `label` and `weight` (balanced class weights). Rows with a
    missing numeric feature are excluded and counted. The rest are partitioned and sorted by `key`,
    so that seeded sampling is reproducible on any cluster and after an executor is lost.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], label: str, key: Sequence[str]
    ):
        is_valid = has_valid_numeric_features(split_by_type(df, features)[0])
        self.class_sizes = dict(
            df.groupBy(when(is_valid, col(label))).count().collect()
        )
        self.left_out = self.class_sizes.pop(None, 0)
        self.size = sum(self.class_sizes.values())

        valid_df = df.filter(is_valid)
        self.encoding = fit_encoding(valid_df, features)
        partitioned_df = valid_df.repartition(
            partition_count(self.size), *key
        ).sortWithinPartitions(*key)
        class_weight = when(col(label) == 1, self.weight(1)).otherwise(self.weight(0))
        self.rows = self.encoding.encode(partitioned_df).select(
            "features",
            col(label).cast("double").alias("label", metadata=_BINARY_LABEL),
            class_weight.alias("weight"),
        )
        self._prepared = {}
        self._preparing = Lock()
        self._exits = ExitStack()

    def __enter__(self) -> "TrainingSet":
        # Boosting truncates its growing lineage only if the session has a checkpoint directory.
        checkpoint_root(self.rows.sparkSession)
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()
        self._prepared.clear()
        self._exits.close()

    def shared(
        self, factory: Callable[..., AbstractContextManager[Prepared]], *args: Hashable
    ) -> Prepared:
        """Enter `factory(self, *args)` once and share it across fits until the `with` block exits."""
        cache_key = factory, args
        with self._preparing:
            if cache_key not in self._prepared:
                self._prepared[cache_key] = self._exits.enter_context(
                    factory(self, *args)
                )
            return self._prepared[cache_key]

    def fit(self, classifier: Estimator) -> Model:
        if not self.size:
            raise EmptyInputError("no training row has all its numeric features")
        return Model(self.encoding, classifier.fit(self.rows))

    def predict(self, classifier: Estimator, df: DataFrame) -> DataFrame:
        """Fit and add `probability` to `df`, using a smoothed base rate if a class is missing."""
        if len(self.class_sizes) < 2:
            base_rate = (self.class_sizes.get(1, 0) + 1) / (self.size + 2)
            return df.withColumn("probability", lit(base_rate))
        return self.fit(classifier).score(df).drop("scored", "prediction")

    def weight(self, label: int) -> float:
        """Return the balanced class weight for `label`, or 0 if the class is absent."""
        if label not in self.class_sizes:
            return 0.0
        return self.size / (len(self.class_sizes) * self.class_sizes[label])


def partition_count(num_rows: int) -> int:
    """Return the number of partitions for an iterative fit on `num_rows` rows.

    Spark seeds its sampling per partition, so the count must not depend on the cluster size.
    """
    sqrt_partitions = math.ceil(math.sqrt(num_rows / MIN_ROWS_PER_TASK))
    return max(1, sqrt_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK))

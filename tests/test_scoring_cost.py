"""Tests that a random forest scores each feature bin combination once and matches per-row scoring."""

import math
import re

import pytest

from starmart.learning.counting import score_by_bin_combination
from starmart.learning.models import Model, TrainingSet
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.features import NUMERIC_FEATURES, TEXT_FEATURES
from starmart.repurchase.labels import LABEL
from starmart.repurchase.scoring import score_requests
from starmart.repurchase.training import fit_random_forest, training_set
from starmart.repurchase.tuning import cross_validate_depths
from starmart.warehouse.slice import SLICE_KEY
from tests.shop import create_dataframe

EXAMPLE_SCHEMA = "id int; x double; constant int; kind string; y int"


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Record the input row count of each `Model.score` call."""
    original_score, row_counts = Model.score, []

    def count_and_score(model, df):
        row_counts.append(df.count())
        return original_score(model, df)

    monkeypatch.setattr(Model, "score", count_and_score)
    return row_counts


@pytest.fixture
def two_kinds(spark):
    return spark.range(600).selectExpr(
        *(f"id AS {name}" for name in ("id", *SLICE_KEY)),
        *(f"int(id % 2) AS {name}" for name in (*NUMERIC_FEATURES, LABEL)),
        *(f"'A' AS {name}" for name in TEXT_FEATURES),
    )


def test_tuning_scores_each_bin_combination_once_per_fold(two_kinds, sizes):
    trials = cross_validate_depths(two_kinds, depths=[1], folds=2, trees=3).collect()
    assert [trial.roc_auc for trial in trials] == [1, 1] and sizes == [2, 2]


def test_forest_scores_requests_once_per_bin_combination(two_kinds, sizes, folder):
    registry = ModelRegistry(folder)
    with training_set(two_kinds) as training:
        registry.save(
            "random_forest", fit_random_forest(training, trees=3, max_depth=1)
        )
    registry.publish_selection("random_forest", [])
    predictions = (
        score_requests(two_kinds, registry).select("id", "prediction").collect()
    )
    assert sorted(predictions) == [(n, n % 2) for n in range(600)] and sizes == [2]


def test_binned_scoring_deduplicates_inputs_and_matches_per_row_scoring(spark, sizes):
    train_rows = [
        (n, n % 5 - 2.0, 7, ("a", None)[n % 2], int(n % 5 + n % 2 > 2))
        for n in range(200)
    ]
    features = ["x", "constant", "kind"]
    with TrainingSet(
        create_dataframe(spark, EXAMPLE_SCHEMA, train_rows), features, "y", ["id"]
    ) as training:
        model = fit_random_forest(training, trees=5, max_depth=3)

    thresholds = set(
        map(float, re.findall(r"<= (\S+)\)", model.classifier.toDebugString))
    )
    boundary_values = [
        math.nextafter(threshold, toward)
        for threshold in thresholds
        for toward in (-9, threshold, 9)
    ]
    values = [
        *boundary_values,
        None,
        math.nan,
        math.inf,
        -0.0,
        *(n / 100 for n in range(-300, 300)),
    ]
    input_rows = [(x, 7, kind) for x in values for kind in ("a", "new", None)] + [
        (1.0, None, "a")
    ]
    input_df = create_dataframe(
        spark, EXAMPLE_SCHEMA, [(n, *row, None) for n, row in enumerate(input_rows)] * 2
    )
    actual_df = score_by_bin_combination(model, input_df)
    expected_df = model.score(input_df)
    assert thresholds and sizes[0] < 25 and actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )

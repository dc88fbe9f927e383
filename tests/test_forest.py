import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from starmart.learning import forest
from starmart.learning.counting import count_rows
from starmart.learning.models import TrainingSet
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.training import fit_random_forest

ROWS = 200_000


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(ROWS).selectExpr(
        "id",
        "sinh(hash(id) / 3e8) AS amount",
        "if(id % 20 = 0, pmod(hash(id, 1), 36), id % 3) AS installment",
        "7 AS constant",
        "nullif(string(pmod(hash(id, 2), 3)), '0') AS kind",
    )
    signal = "asinh(amount) + if(installment > 20, 30, 0) + if(kind IS NULL, 4, 0)"
    return df.selectExpr("*", f"int({signal} > hash(id, 3) / 2e8) AS y")


@pytest.fixture(scope="module")
def training(examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "ROWS_PER_TASK", 2000)
        patch.setattr(forest, "_TREES_PER_TASK", 10)
        with TrainingSet(examples, examples.columns[1:-1], "y", ["id"]) as training_set:
            yield training_set


def predict_probabilities(model, examples) -> list[float]:
    return [
        row.probability for row in model.score(examples.filter("id < 5000")).collect()
    ]


def test_large_training_set_builds_forest_without_mllib_fit(
    training, examples, folder, monkeypatch
):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    model = fit_random_forest(training, trees=20, max_depth=3)
    registry = ModelRegistry(folder)
    registry.save("forest", model)
    loaded = registry.load("forest")
    assert (loaded.classifier.getNumTrees, loaded.classifier.getMaxDepth()) == (20, 3)
    assert predict_probabilities(loaded, examples) == predict_probabilities(
        model, examples
    )
    importances = loaded.classifier.featureImportances.toArray()
    assert (
        importances.sum() == pytest.approx(1)
        and importances.argmax() == 0
        and importances[2] == 0
    )


def test_row_counts_are_reused_across_max_depths(training, monkeypatch):
    shallow = fit_random_forest(training, trees=20, max_depth=1)
    monkeypatch.delattr(forest, "count_rows")
    deeper = fit_random_forest(training, trees=20, max_depth=2)
    assert deeper.classifier.totalNumNodes > shallow.classifier.totalNumNodes


def test_grouped_bootstrap_matches_per_row_sampling_distribution(training):
    tiles = training.shared(forest._draw_bootstrap_samples, 20, 32).tiles.collect()
    draws_by_group = {}
    for bins, labels, draws in tiles:
        for features, label, *tree_draws in zip(
            map(tuple, bins), labels, *draws.values()
        ):
            draws_by_group.setdefault((*features, label), []).extend(tree_draws)
    groups = count_rows(training, 32, balanced=True)[0].collect()
    counts = np.array([[row.weight] for row in groups])
    draws = np.array(
        [draws_by_group[(*row[:3], *row.flags, row.label)] for row in groups], float
    )
    assert (
        len(tiles) >= 4
        and counts.sum() == ROWS
        and draws.shape == (len(draws_by_group), 20)
    )

    residuals = (draws - counts) / np.sqrt(counts)
    assert residuals.mean() == pytest.approx(0, abs=0.02)
    assert np.cov(residuals.T) == pytest.approx(np.eye(20), abs=0.12)


def test_tree_without_resampling_matches_mllib_tree(
    spark, training, examples, monkeypatch
):
    counts_df, thresholds = count_rows(training, 40, balanced=True)
    rows = np.array(
        [(*row[:3], *row.flags, row.label, row.weight) for row in counts_df.collect()],
        int,
    )
    tiles = [
        (chunk[:, :-2], chunk[:, -2], {0: chunk[:, -1]})
        for chunk in np.array_split(rows, 2)
    ]
    split_thresholds = [*thresholds.values(), *[[0.5]] * 3]
    samples = forest._BootstrapSamples(
        spark.sparkContext.parallelize(tiles, 2), 1, split_thresholds
    )
    monkeypatch.setattr(training, "shared", lambda *_: samples)
    actual = fit_random_forest(training, trees=1, max_depth=5)
    mllib_tree = DecisionTreeClassifier(
        maxDepth=5, maxBins=40, weightCol="weight", seed=42
    )
    expected = training.fit(mllib_tree)
    assert actual.classifier.totalNumNodes == expected.classifier.numNodes > 10
    assert predict_probabilities(actual, examples) == pytest.approx(
        predict_probabilities(expected, examples), abs=1e-9
    )
    importances = [
        model.classifier.featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-9)


def test_pure_root_node_is_not_split():
    tree = forest.init_tree(0, 2, 2)
    bins = np.array([[0, 1], [3, 0]], np.uint8)
    for _ in range(3):
        histograms = [
            forest.build_histogram(
                tree, bins, np.ones(2, np.uint8), np.array([2, 5]), 4
            )
        ]
        tree = forest.split_leaves(tree, histograms, np.array([0.0, 1.0]), 2, 4)
    assert tree.nodes["drawn"].tolist() == [[0, 7]]

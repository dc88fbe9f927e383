import random
from collections import Counter

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from starmart.errors import EmptyInputError, MissingOutputError
from starmart.learning.encoding import fit_encoding
from starmart.learning.metrics import evaluate, threshold_table
from starmart.learning.models import TrainingSet
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.training import fit_gradient_boosting, fit_random_forest
from tests.comparing import assert_same_rows, roc_auc
from tests.shop import create_dataframe

EXAMPLE_SCHEMA = "id int; x double; kind string; y int"


def make_training_set(spark, rows):
    return TrainingSet(
        create_dataframe(spark, EXAMPLE_SCHEMA, rows), ["x", "kind"], "y", ["id"]
    )


def test_one_hot_encoding_matches_exact_values_and_zeroes_unseen_categories(spark):
    categories = [
        "",
        "A",
        "a",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{GHOST}",
        None,
    ]
    schema = "kind string; n int"
    encoding = fit_encoding(
        create_dataframe(spark, schema, [(kind, 0) for kind in categories[::-1]]),
        ["kind", "n"],
    )
    feature_names = [
        "num__n",
        *(f"cat__kind_{kind}" for kind in categories[:-1]),
        "cat__kind___NULL__",
    ]
    assert [name for name, _ in encoding.inputs()] == feature_names

    encoded_df = encoding.encode(
        create_dataframe(
            spark, schema, [(kind, 7) for kind in [*categories, "__NULL__"]]
        )
    )
    for kind, vector, unknown in encoded_df.select(
        "kind", "features", encoding.unknown_values()
    ).collect():
        assert list(vector.toArray()) == [7, *(kind == value for value in categories)]
        assert unknown == (kind not in categories)


def test_metrics_match_brute_force_computation(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0.5, 0.5, None, rng.random()]), rng.randint(0, 1))
        for _ in range(400)
    ]
    result = evaluate(
        create_dataframe(spark, "probability double; y int", rows), "y"
    ).first()

    scored = [(score, y) for score, y in rows if score is not None]
    confusion = Counter((score > 0.5, y) for score, y in scored)
    tp = confusion[True, 1]
    fp = confusion[True, 0]
    tn = confusion[False, 0]
    fn = confusion[False, 1]
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    f1 = 2 * precision * recall / (precision + recall)
    expected = (
        tp,
        fp,
        tn,
        fn,
        (tp + tn) / len(scored),
        precision,
        recall,
        f1,
        roc_auc(scored),
    )
    assert tuple(result) == pytest.approx(expected)


def test_no_positive_labels_gives_zero_precision_recall_and_null_auc(spark):
    result = evaluate(
        create_dataframe(spark, "probability double; y int", [(0.1, 0)]), "y"
    ).first()
    assert tuple(result) == (0, 0, 1, 0, 1.0, 0.0, 0.0, 0.0, None)


def test_probability_thresholds_are_inclusive(spark):
    rows = [(percent / 100, percent % 2) for percent in range(101)] + [
        (0.28999, 1),
        (0.575, 0),
    ]
    table = threshold_table(
        create_dataframe(spark, "probability double; y int", rows), "y"
    ).collect()
    assert sorted(row.threshold_pct for row in table) == list(range(101))
    for row in table:
        confusion = Counter((score >= row.threshold_pct / 100, y) for score, y in rows)
        assert row[1:5] == (
            confusion[True, 1],
            confusion[True, 0],
            confusion[False, 1],
            confusion[False, 0],
        )
        assert row.lift == pytest.approx(row.precision / (51 / 103))


def test_class_weights_are_balanced_over_valid_rows(spark):
    rows = [
        (1, 1.0, "a", 1),
        (2, 2.0, "a", 1),
        (3, 3.0, None, 1),
        (4, 4.0, "b", 0),
        (5, None, "c", 0),
    ]
    with make_training_set(spark, rows) as training:
        assert (training.size, training.left_out) == (4, 1)
        assert dict(training.rows.groupBy("label").sum("weight").collect()) == {
            0: 2,
            1: 2,
        }
        assert "cat__kind_c" not in dict(training.encoding.inputs())


def test_empty_and_single_class_training_sets(spark):
    request_df = create_dataframe(spark, EXAMPLE_SCHEMA, [(1, 1.0, "a", None)])
    with make_training_set(spark, []) as empty_set, pytest.raises(EmptyInputError):
        empty_set.fit(LogisticRegression())
    with make_training_set(spark, [(1, 1.0, "a", 0), (2, 2.0, "a", 0)]) as single_class:
        assert (
            single_class.predict(LogisticRegression(), request_df).first().probability
            == 0.25
        )
        assert (
            single_class.fit(DecisionTreeClassifier())
            .score(request_df)
            .first()
            .probability
            == 0
        )


def test_gradient_boosting_splits_between_rare_installment_values(spark):
    installments = [1, 2, 3] * 600 + [*range(4, 37)] * 2
    rows = [(n, float(x), "a", int(x > 20)) for n, x in enumerate(installments)]
    with make_training_set(spark, rows) as training:
        model = fit_gradient_boosting(training, trees=3)
    requests_df = create_dataframe(
        spark, EXAMPLE_SCHEMA, [(0, 20.0, "a", None), (1, 21.0, "a", None)]
    )
    assert [row.prediction for row in model.score(requests_df).collect()] == [0, 1]


def test_random_forest_is_deterministic_across_core_counts(spark, monkeypatch):
    df = spark.range(9000).selectExpr(
        "id",
        "double(hash(id)) AS x",
        "string(id % 3) AS kind",
        "pmod(hash(id, 1), 2) AS y",
    )

    def fit_and_score(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with TrainingSet(df.repartition(cores), ["x", "kind"], "y", ["id"]) as training:
            model = fit_random_forest(training, trees=5, max_depth=4)
        return model.score(df.limit(200)).collect()

    assert fit_and_score(1) == fit_and_score(64)


def test_reloaded_model_gives_same_scores_and_preserves_all_rows(spark, folder):
    rows = [(n, float(n), "ab"[n % 2], int(n % 7 > 2)) for n in range(40)]
    with make_training_set(spark, rows) as training:
        model = training.fit(LogisticRegression(regParam=0.1))
    registry = ModelRegistry(folder)
    registry.save("model", model)

    edge_cases = [
        (50, None, "a", 0),
        (51, float("inf"), "a", 0),
        (52, 1.0, "new", 0),
        (53, 1.0, None, 0),
    ]
    requests_df = create_dataframe(spark, EXAMPLE_SCHEMA, rows + edge_cases)
    scores = registry.load("model").score(requests_df).collect()
    assert_same_rows(scores, model.score(requests_df).collect())
    assert [row[-3:] for row in scores[40:42]] == [(False, None, None)] * 2
    assert scores[42].scored and scores[42].probability == scores[43].probability


def test_empty_registry_errors_name_the_missing_artifact(folder):
    registry = ModelRegistry(folder)
    with pytest.raises(MissingOutputError, match="best_model.txt"):
        registry.best_name()
    with pytest.raises(MissingOutputError, match="metrics.json"):
        registry.metrics()
    with pytest.raises(MissingOutputError, match="no model 'random_forest'"):
        registry.load("random_forest")

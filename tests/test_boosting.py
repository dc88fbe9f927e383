import re

import pytest
from pyspark.ml.classification import GBTClassifier

from starmart.learning.models import TrainingSet
from starmart.learning.registry import ModelRegistry
from starmart.repurchase.training import fit_gradient_boosting


def test_boosting_on_aggregated_rows_matches_training_on_all_rows(
    spark, folder, monkeypatch
):
    df = spark.range(100_000).selectExpr(
        "id",
        "sinh(hash(id) / 3e8) AS amount",
        "if(id % 40 = 0, pmod(hash(id, 1), 36), id % 3) AS installment",
        "7 AS constant",
        "nullif(string(pmod(hash(id, 2), 3)), '0') AS kind",
    )
    features = df.columns[1:]
    score_expr = "asinh(amount) + if(installment > 20, 30, 0) + if(kind IS NULL, 4, 0)"
    df = df.selectExpr("*", f"int({score_expr} > hash(id, 3) / 2e8) AS y")
    original_fit = GBTClassifier.fit
    row_counts = []
    registry = ModelRegistry(folder)

    def spy_fit(classifier, train_df):
        row_counts.append(train_df.count())
        return original_fit(classifier, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    with TrainingSet(df, features, "y", ["id"]) as training_set:
        registry.save("boosted", fit_gradient_boosting(training_set, trees=4))
        reference_model = training_set.fit(
            GBTClassifier(maxIter=4, maxDepth=3, maxBins=128, seed=42)
        )
    assert row_counts[0] < row_counts[1] / 10

    models = [registry.load("boosted"), reference_model]
    actual, expected = (
        re.findall(r"If \(.*\)", model.classifier.toDebugString) for model in models
    )
    assert actual == expected and len({split.split()[2] for split in actual}) >= 3
    actual, expected = (
        model.classifier.featureImportances.toArray() for model in models
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    scoring_df = df.filter("id < 5000")
    actual, expected = (
        [row.probability for row in model.score(scoring_df).collect()]
        for model in models
    )
    assert actual == pytest.approx(expected, abs=1e-9)

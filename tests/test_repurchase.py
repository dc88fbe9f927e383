import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, desc, lit, upper

from starmart.errors import EmptyInputError
from starmart.learning.metrics import METRICS
from starmart.learning.registry import ModelRegistry
from starmart.repurchase import backtest, diagnostics, explain, queries, scoring, tuning
from starmart.repurchase.features import (
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    held_out_rows,
    train_rows,
)
from starmart.repurchase.labels import GAP, LABEL, SALE_ORDER, label_rows
from starmart.repurchase.training import CANDIDATES, select_best, train_models
from starmart.sources.extract import parquet_source
from starmart.sources.tables import PEDIDO_PREVISAO
from starmart.streaming.job import FileStreamSource
from starmart.streaming.scoring import RequestStream
from tests.comparing import assert_same_rows, roc_auc
from tests.faults import restart_after_every_commit
from tests.shop import append_source_file, create_dataframe

SALE_SCHEMA = (
    "numero_nf string; id_dim_cliente bigint; id_dim_vendedor bigint; data_venda date"
)


def date_from_offset(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return parquet_source(spark, small_dir).current(PEDIDO_PREVISAO)


def test_repurchase_window_includes_day_90_and_excludes_day_91(spark):
    sales = [
        (None, 1, 1, date_from_offset(0)),
        ("z", 1, 1, date_from_offset(0)),
        ("a", 1, 1, date_from_offset(90)),
        ("b", 1, 1, date_from_offset(181)),
    ]
    labelled_df = label_rows(
        create_dataframe(
            spark, SALE_SCHEMA, [*sales, ("c", 2, 1, date_from_offset(1))]
        ),
        SALE_ORDER,
    )
    expected = [
        ("z", 0, 1),
        (None, 90, 1),
        ("a", 91, 0),
        ("b", None, 0),
        ("c", None, 0),
    ]
    assert_same_rows(labelled_df.select("numero_nf", GAP, LABEL).collect(), expected)


class TestFeatureStore:

    def test_train_test_split_is_deterministic(self, spark, finished_run, small_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        rerun_df = queries.prepare_feature_store(session, small_dir)
        assert_same_rows(rerun_df.collect(), finished_run.features.read().collect())

    def test_percentiles_are_observed_values_within_rank_tolerance(self, finished_run):
        features_df = finished_run.features.read()
        rows = features_df.collect()
        estimates = diagnostics.feature_quantiles(features_df).collect()
        assert len(estimates) == 4 * 2 * 7
        for feature, label, percentile, count, estimate in estimates:
            non_null_values = [
                row[feature]
                for row in rows
                if row[LABEL] == label and row[feature] is not None
            ]
            values = sorted(map(float, non_null_values))
            tolerance = 0.001 * count + 1
            assert count == len(values) and estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
            )


class TestTraining:
    @pytest.mark.parametrize("name", CANDIDATES)
    def test_saved_model_reproduces_stored_metrics_on_test_set(
        self, finished_run, name
    ):
        scored_df = finished_run.models.load(name).score(
            held_out_rows(finished_run.features)
        )
        rows = (
            scored_df.filter("scored")
            .select("probability", LABEL, "prediction")
            .collect()
        )
        stored_metrics = (
            finished_run.models.metrics().filter(col("model_name") == name).first()
        )
        confusion = Counter(row[1:] for row in rows)
        assert stored_metrics[1:5] == (
            confusion[1, 1],
            confusion[0, 1],
            confusion[0, 0],
            confusion[1, 0],
        )
        assert stored_metrics.roc_auc == pytest.approx(roc_auc(row[:2] for row in rows))
        assert len(rows) > 1000 and stored_metrics.roc_auc >= 0.6

    def test_ensembles_have_expected_tree_count_and_depth(self, finished_run):
        forest, gbt = (
            finished_run.models.load(name).classifier for name in explain.TREE_MODELS
        )
        assert (forest.getNumTrees, gbt.getNumTrees, gbt.getMaxDepth()) == (150, 150, 3)
        assert forest.getMaxDepth() == 12

    def test_best_model_has_highest_auc(self, finished_run):
        best_metrics = finished_run.models.metrics().orderBy(desc("roc_auc")).first()
        assert finished_run.models.best_name() == best_metrics.model_name

    def test_select_best_picks_first_model_on_tie_and_rejects_empty_metrics(
        self, folder
    ):
        results = [
            {"model_name": name, "roc_auc": auc}
            for name, auc in zip("abc", (None, 0.7, 0.7))
        ]
        assert select_best(results, ModelRegistry(folder)) == "b"
        with pytest.raises(EmptyInputError):
            select_best([], ModelRegistry(folder))

    def test_tuning_groups_folds_by_customer_and_training_uses_best_depth(
        self, finished_run, folder
    ):
        train_df = train_rows(finished_run.features)
        registry = ModelRegistry(folder)
        folds_df = train_df.select("id_dim_cliente", tuning.customer_fold(3)).distinct()
        assert folds_df.count() == train_df.select("id_dim_cliente").distinct().count()

        trials = tuning.tune_forest(
            train_df, registry, depths=(1, 4), trees=5
        ).collect()
        complete_count = train_df.dropna(subset=list(NUMERIC_FEATURES)).count()
        assert {trial.fit_rows + trial.held_out_rows for trial in trials} == {
            complete_count
        }
        best_trials = [trial for trial in trials if trial.is_best]
        assert sum(trial.held_out_rows for trial in best_trials) == complete_count
        assert best_trials[0].mean_roc_auc == pytest.approx(
            np.mean([trial.roc_auc for trial in best_trials])
        )
        assert best_trials[0].mean_roc_auc == max(
            trial.mean_roc_auc for trial in trials
        )

        train_models(finished_run.features, registry, ["random_forest"])
        assert (
            registry.load("random_forest").classifier.getMaxDepth()
            == best_trials[0].max_depth
        )


class TestModelQueries:
    """End-to-end tests of the standalone queries, reusing full-size models from `finished_run`."""

    @pytest.fixture(autouse=True)
    def shared_fits(self, finished_run, monkeypatch):
        complete_count = (
            train_rows(finished_run.features)
            .dropna(subset=list(NUMERIC_FEATURES))
            .count()
        )

        def load_fitted_model(name: str, training):
            assert training.size == complete_count
            return finished_run.models.load(name)

        for name in explain.TREE_MODELS:
            monkeypatch.setitem(CANDIDATES, name, partial(load_fitted_model, name))

    @pytest.mark.parametrize("name", CANDIDATES)
    def test_training_scores_every_complete_row(
        self, spark, finished_run, small_dir, name
    ):
        examples = (
            finished_run.features.read().dropna(subset=list(NUMERIC_FEATURES)).collect()
        )
        scores = {
            row[:5]: row
            for row in getattr(queries, f"train_{name}")(spark, small_dir).collect()
        }
        assert len(scores) == len(examples)
        probability_by_features = {}
        for example in examples:
            row = scores[example[:5]]
            assert (row[LABEL], row.split) == (example[LABEL], example.split)
            assert 0 <= row.probability <= 1 and row.prediction == (
                row.probability > 0.5
            )
            assert (
                probability_by_features.setdefault(example[5:12], row.probability)
                == row.probability
            )
        test_scores = [
            (row.probability, row[LABEL])
            for row in scores.values()
            if row.split == "test"
        ]
        assert len(test_scores) > 1000 and roc_auc(test_scores) >= 0.6

    def test_selects_one_best_model_on_shared_test_set(self, spark, small_dir):
        rows = queries.train_and_select_model(spark, small_dir).collect()
        assert [row.model_name for row in rows] == list(CANDIDATES)
        assert len({(row.tp + row.fn, row.tn + row.fp) for row in rows}) == 1
        assert [row for row in rows if row.is_best] == [
            max(rows, key=lambda row: row.roc_auc)
        ]

    def test_predicted_positives_do_not_increase_with_threshold(
        self, spark, finished_run, small_dir
    ):
        rows = sorted(queries.model_threshold_table(spark, small_dir).collect())
        test_count = (
            held_out_rows(finished_run.features)
            .dropna(subset=list(NUMERIC_FEATURES))
            .count()
        )
        assert [row.threshold_pct for row in rows] == list(range(101))
        assert {row.tp + row.fp + row.fn + row.tn for row in rows} == {test_count}
        assert rows[0].fn + rows[0].tn == 0
        assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in pairwise(rows))

    def test_tuning_evaluates_three_depths_on_three_folds(self, spark, tiny_dir):
        trials = queries.tune_repurchase_model(spark, tiny_dir, trees=3).collect()
        assert sorted(trial[:2] for trial in trials) == list(
            product((4, 8, 12), (1, 2, 3))
        )
        assert len({trial[1:4] for trial in trials}) == 3
        best_trial = max(
            trials, key=lambda trial: (trial.mean_roc_auc, -trial.max_depth)
        )
        assert all(
            trial.is_best == (trial.max_depth == best_trial.max_depth)
            for trial in trials
        )


class TestExplaining:
    def test_comparison_flags_ties_and_trims_best_model_name(self, folder):
        registry = ModelRegistry(folder)
        tied_metrics = dict.fromkeys(METRICS, 0.75)
        results = [
            {"model_name": "random_forest", **tied_metrics, "roc_auc": 0.750049},
            {"model_name": "b", **tied_metrics},
        ]
        registry.publish_selection(" random_forest\n", results)
        comparison_df = explain.comparison_table(registry)
        assert_same_rows(
            comparison_df.filter("metric IN ('recall', 'roc_auc')")
            .drop("model_name", "metric_value")
            .collect(),
            [
                ("recall", "Random Forest", "0.7500", True, True),
                ("recall", "B", "0.7500", True, False),
                ("roc_auc", "Random Forest", "0.7500", True, True),
                ("roc_auc", "B", "0.7500", False, False),
            ],
        )

    def test_importances_cover_all_features_and_sum_to_one(self, finished_run):
        train_df = train_rows(finished_run.features).dropna(
            subset=list(NUMERIC_FEATURES)
        )
        expected_features = {f"num__{name}" for name in NUMERIC_FEATURES} | {
            f"cat__{name}_{row[name]}"
            for row in train_df.fillna("__NULL__").collect()
            for name in TEXT_FEATURES
        }
        rows = (
            explain.feature_importance(finished_run.models)
            .orderBy("importance_rank")
            .collect()
        )
        for name in explain.TREE_MODELS:
            importances = [row.importance for row in rows if row.model_name == name]
            assert {
                row.feature for row in rows if row.model_name == name
            } == expected_features
            assert importances == sorted(importances, reverse=True) and sum(
                importances
            ) == pytest.approx(1)

    def test_logistic_objective_matches_newton_method_minimum(self, finished_run):
        features_df = finished_run.features.read()
        terms = explain.logistic_coefficients(features_df).collect()
        rows = (
            features_df.dropna(subset=list(NUMERIC_FEATURES))
            .fillna("__NULL__")
            .collect()
        )

        def encode_features(row) -> list[float]:
            values = {f"num__{name}": float(row[name]) for name in NUMERIC_FEATURES}
            values |= {f"cat__{name}_{row[name]}": 1 for name in TEXT_FEATURES} | {
                "intercept": 1
            }
            return [values.get(term.feature, 0) for term in terms]

        x = np.array([encode_features(row) for row in rows])
        y = np.array([row[LABEL] for row in rows])
        weights = (len(y) / (2 * np.bincount(y)))[y]
        l2_mask = np.array([term.feature != "intercept" for term in terms], dtype=float)

        def compute_objective(beta) -> float:
            return (
                weights @ np.logaddexp(0, (1 - 2 * y) * (x @ beta))
                + l2_mask @ beta**2 / 2
            )

        newton_beta = np.zeros(len(terms))
        for _ in range(30):
            probabilities = 1 / (1 + np.exp(-x @ newton_beta))
            hessian = x.T * (
                weights * probabilities * (1 - probabilities)
            ) @ x + np.diag(l2_mask)
            newton_beta -= np.linalg.solve(
                hessian, x.T @ (weights * (probabilities - y)) + l2_mask * newton_beta
            )

        actual_objective = compute_objective(
            np.array([term.coefficient for term in terms])
        )
        assert terms[0].objective == pytest.approx(actual_objective)
        assert actual_objective <= compute_objective(newton_beta) * 1.001


class TestScoring:
    def test_returns_one_result_per_request_ignoring_case_and_whitespace(
        self, finished_run, requests
    ):
        results = scoring.score_requests(requests, finished_run.models).collect()
        complete_ids = {
            row.id for row in requests.dropna(subset=list(NUMERIC_FEATURES)).collect()
        }
        assert (
            len(results) == len({result.id for result in results}) == requests.count()
        )
        for result in results:
            assert (
                result.scored
                == (result.id in complete_ids)
                == (result.probability is not None)
            )
            assert result.prediction == (
                result.probability > 0.5 if result.scored else None
            )

        unnormalized_df = requests.withColumn(
            "tipo_cliente", concat(upper("tipo_cliente"), lit("\t"))
        )
        assert_same_rows(
            scoring.score_requests(unnormalized_df, finished_run.models).collect(),
            results,
        )

    def test_stream_scores_each_request_exactly_once_and_matches_batch(
        self, spark, finished_run, requests, small_dir, tmp_path, folder, monkeypatch
    ):
        request_rows = pq.read_table(f"{small_dir}/pedido_previsao.parquet").to_pylist()
        job = RequestStream(
            folder, finished_run.models, finished_run.models.best_name()
        )
        source = FileStreamSource(spark, str(tmp_path), files_per_batch=1)
        append_source_file(tmp_path, "pedido_previsao", request_rows[:600])
        assert (
            restart_after_every_commit(lambda: job.catch_up(source), monkeypatch) == 1
        )
        append_source_file(tmp_path, "pedido_previsao", request_rows[300:])
        batch_df = scoring.score_requests(requests, finished_run.models).drop(
            "tipo_cliente"
        )
        assert_same_rows(
            job.catch_up(source).drop("solicitado_em").collect(), batch_df.collect()
        )


class TestBacktest:
    def test_future_and_same_day_sales_do_not_leak_into_features(self, spark):
        def compute_features(*offsets):
            rows = [
                (str(n), 1, 1, date_from_offset(offset), 10, 1)
                for n, offset in enumerate(offsets)
            ]
            sales_df = create_dataframe(
                spark,
                f"{SALE_SCHEMA}; valor_total_venda int; quantidade_total_itens int",
                rows,
            )
            customers_df = create_dataframe(
                spark, "id_dim_cliente bigint; tipo_cliente string", [(1, "Fisica")]
            )
            return (
                backtest.sale_features(sales_df, customers_df)
                .filter("numero_nf = '1'")
                .first()
            )

        assert compute_features(0, 30) == compute_features(0, 30, 30, 31)
        assert compute_features(0, 30).days_since_previous == pytest.approx(
            math.log(31)
        )

"""The insults in these tests are made-up words."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.llm.toxicity import ToxicitySettings, fit_toxicity
from starmart.llm.words import hash_features
from tests.comparing import roc_auc
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, index_by_id, make_documents
from tests.shop import create_dataframe

EDGE = 1


def hashed(words) -> np.ndarray:
    return hash_features(word.encode() for word in words).view(np.int64)


def fit_toxicity_model(spark, texts, labels, **settings):
    labels = create_dataframe(spark, "doc_id bigint; toxic int", labels)
    return fit_toxicity(
        make_documents(spark, texts), labels, ToxicitySettings(**settings)
    )


@pytest.fixture(scope="module")
def examples():
    """Return training texts where every fifth has a toxic word or a toxic bigram of common words."""
    generator = TextGenerator(1, "ka lo mi")
    toxic_phrases = {0: "grobnik up shut", 5: "shut up"}
    phrases = (toxic_phrases.get(n % 10, "up shut") for n in range(300))
    return [
        f"{generator.words(15)} {phrase} {generator.words(15)}" for phrase in phrases
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(n, int(n % 5 == 0)) for n in range(len(examples))]
    return fit_toxicity_model(
        spark, examples, [*labels, (None, 1), (1, None), (2, 7), (0, 0)], max_ngrams=400
    )


def test_probabilities_sum_to_one_per_class_after_pruning(model, examples):
    vocabulary = {word for text in examples for word in text.split()}
    word_hashes = np.append(hashed([*vocabulary, "unseen"]), EDGE)
    assert len(model.bigrams.ngrams) == 400
    for context in [*hashed(["shut", "ka", "grobnik", "unseen"]), EDGE]:
        probabilities = model.chances(np.full(len(word_hashes), context), word_hashes)
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_prediction_depends_on_words_and_order_not_rare_words_or_length(spark, model):
    generator = TextGenerator(2, "ka lo mi")
    filler = generator.words(12)
    toxic_texts = [
        f"{filler} GROBNIK!",
        f"{filler} shut up",
        f"{filler} grobnik " * 20_000,
    ]
    non_toxic_texts = [
        f"{filler} up shut",
        "never seen before",
        generator.words(200_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = index_by_id(
        model.score(make_documents(spark, toxic_texts + non_toxic_texts))
    )
    scores = [rows[doc_id].score for doc_id in range(len(rows))]
    assert all(0.9 < score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:])


def test_stems_rare_words_but_not_common_words(spark):
    generator = TextGenerator(3, "ka lo mi")
    keywords = (
        f"zorbl{n}" if n % 5 == 0 else "zorblet" if n % 7 == 0 else ""
        for n in range(200)
    )
    texts = [
        f"{generator.words(15)} {keyword} {generator.words(15)}" for keyword in keywords
    ]
    model = fit_toxicity_model(
        spark, texts, [(n, int(n % 5 == 0)) for n in range(len(texts))]
    )
    test_texts = [
        f"{generator.words(20)} {word}"
        for word in ("Zorblécrat", "zorblet", "zorbl", "zorro")
    ]
    rows = index_by_id(model.score(make_documents(spark, test_texts)))
    assert [rows[doc_id].score >= 0.5 for doc_id in range(4)] == [
        True,
        False,
        False,
        False,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    rows = model.score(
        make_documents(spark, [(None, "ka"), (1, "ka"), (1, "ka")])
    ).collect()
    assert len(rows) == 3 and len({row.score for row in rows}) == 1
    assert not model.score(make_documents(spark, [])).collect()


def test_both_classes_reduce_to_kneser_ney_without_discriminative_ngrams(spark):
    model = fit_toxicity_model(
        spark, ["a b", "a b.", "A b", "b", "B"], [(n, n % 2) for n in range(5)]
    )
    a, b = hashed("ab")
    # Two of the four distinct bigrams end in b. The vocabulary has three tokens plus an unknown token.
    continuation_prob = (2 - 0.75) / 4 + 0.75 * 3 / 4 / 4
    expected = [
        (3 - 0.75) / 3 + 0.75 / 3 * continuation_prob,
        (2 - 0.75 + 1.5 * continuation_prob) / 5,
    ]
    probabilities = model.chances(np.array([a, EDGE]), np.array([b, b]))
    assert probabilities.T.tolist() == [pytest.approx(expected)] * 2


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    scores = (
        fit_toxicity_model(spark, [], [])
        .score(make_documents(spark, EDGE_CASE_TEXTS))
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [1 / 3] * len(EDGE_CASE_TEXTS)
    )


def test_sample_corpus_held_out_auc_recall_and_precision(spark, medium_dir):
    rows = index_by_id(queries.toxicity_scores(spark, medium_dir))
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = [
        (rows[x["doc_id"]], x["toxic"]) for x in labels if rows[x["doc_id"]].held_out
    ]
    true_positives = sum(row.predicted and toxic for row, toxic in held_out)
    assert roc_auc((row.score, toxic) for row, toxic in held_out) > 0.95
    assert true_positives > 0.9 * sum(toxic for _, toxic in held_out)
    assert true_positives > 0.9 * sum(row.predicted for row, _ in held_out)

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.llm.language_model import MarkovSettings, fit_language_model
from starmart.llm.markov import Chain
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, index_by_id, make_documents

SEQUENCES = [[0, 2], [3, 1, 1, 0, 2], [1], [2, 2, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.cumsum([0, *map(len, SEQUENCES)])

SMALL = MarkovSettings(states=4, symbol_words=20, shards=2, passes=1, segment_tokens=50)


def path_probabilities(chain: Chain, sequence: list[int]) -> dict[tuple, float]:
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        path: chain.initial[path[0]]
        * math.prod(chain.moves[transition] for transition in pairwise(path))
        * math.prod(chain.emissions[pair] for pair in zip(sequence, path))
        for path in product(range(len(chain.initial)), repeat=len(sequence))
    }


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_base_score(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize(text)
    smoothed_total = total + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def test_forward_backward_matches_sum_over_all_paths():
    chain = Chain.random(np.arange(1.0, 5), states=3, seed=1)
    likelihoods = []
    expected = np.zeros((4 + 3 + 1, 3))
    for sequence in SEQUENCES:
        joint = path_probabilities(chain, sequence)
        likelihoods.append(sum(joint.values()))
        for path, probability in joint.items():
            cells = [
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (7, path[0]),
            ]
            for cell in cells:
                expected[cell] += probability / likelihoods[-1]
    assert chain.log10_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(
        np.log10(likelihoods)
    )
    assert chain.expected_counts(SYMBOLS, BOUNDS) == pytest.approx(expected)


def test_training_learns_alternating_states():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 3, 2000) + 3 * (np.arange(2000) % 2)
    bounds = np.arange(0, 2001, 20)
    frequencies = np.bincount(symbols).astype(float)
    chain = Chain.random(frequencies, states=8, seed=42)
    for _ in range(60):
        chain = Chain.estimated(chain.expected_counts(symbols, bounds), frequencies)
    log_likelihood = chain.log10_likelihoods(symbols, bounds).sum()
    assert log_likelihood / 2000 == pytest.approx(math.log10(1 / 3), abs=0.02)
    assert (
        chain.log10_likelihoods(rng.permutation(symbols), bounds).sum()
        < 1.5 * log_likelihood
    )


def test_listed_words_limit_preserves_scores_for_edge_case_long_and_duplicate_rows(
    spark,
):
    generator = TextGenerator(3)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generator.words(120) for _ in range(30)),
        "x" * 99,
        "x" * 99,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[-3],
        "x" * 99 + " unseen",
        generator.words(40_000),
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    docs = make_documents(spark, [*enumerate(texts), (None, "a"), (None, "a")])

    def fit_and_score(settings: MarkovSettings) -> list:
        model = fit_language_model(make_documents(spark, train_texts), settings)
        assert (model.train_tokens, model.vocabulary_size) == (
            counts.total(),
            len(counts),
        )
        return model.score(docs).orderBy("doc_id").collect()

    rows = fit_and_score(SMALL)
    expected = [
        reference_base_score(text, counts, counts.total())
        for text in ["a", "a", *texts]
    ]
    assert [row[1:4] for row in rows] == expected
    assert all(-math.inf < row.score < 0 for row in rows)
    for row, rescored in zip(
        rows, fit_and_score(replace(SMALL, listed_words=20)), strict=True
    ):
        assert rescored[1:] == pytest.approx(row[1:], rel=1e-5)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(make_documents(spark, []), SMALL)
    row = model.score(make_documents(spark, ["two words"])).first()
    assert row[1:4] == (3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert not model.score(make_documents(spark, [])).collect()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1
    }
    counts = Counter(
        t
        for doc in docs
        if doc["doc_id"] not in held_out
        for t in tokenize(doc["text"])
    )
    rows = index_by_id(queries.language_model_scores(spark, small_dir))
    total = counts.total()
    for doc in docs:
        row = rows[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, total)
        assert (row.n_tokens, row.n_known, row.base_score) == reference_base_score(
            doc["text"], counts, total
        )
    assert sum(rows[n].score > rows[n].base_score for n in held_out) > 0.9 * len(
        held_out
    )

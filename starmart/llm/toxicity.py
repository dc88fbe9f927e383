"""Toxicity scoring using the likelihood ratio of two interpolated Kneser-Ney bigram models.

One model is trained on toxic documents and the other on ordinary documents. If trained
independently, they would differ mostly by sampling noise: which rare words and languages happen to
appear in the few toxic examples. They therefore share backoff counts, and an n-gram gets per-class
counts only if its document frequency differs significantly between the classes. All other n-grams
use the pooled count in both models.

Abusive terms have many inflections and spellings, each too rare to learn. Rare words therefore
share the counts of their stem, which also covers forms not seen in training.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.batches import (
    Batches,
    sizes_to_offsets,
    rebatch_by_bytes,
    map_batches,
    map_texts,
    parent_indices,
    record_batch,
    to_strings,
)
from starmart.llm.documents import select_texts
from starmart.llm.steps import materialize_and_free_shuffle
from starmart.llm.words import normalize_to_bytes, hash_features, rehash
from starmart.operators.joins import skew_join

CLASSES = ("ordinary", "toxic")

# Sentinels used in place of a word hash: the empty (unigram) context, and a text's start or end.
_NO_CONTEXT = 0
_BOUNDARY_TOKEN = 1

# Prefix truncation serves as a language-independent stemmer.
_STEM_CHARACTERS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity models.

    Training samples at most `max_examples` labelled documents per class, taking those with the
    smallest id hashes. Each order stores at most `max_ngrams` n-grams that occur in at least two
    documents; the remaining counts go to the backoff. An n-gram is distinctive if its G-test
    statistic is at least `min_evidence`. The score is the posterior probability for a text of
    `reference_words` words with the document's mean log-likelihood ratio.

    A word is stemmed unless it occurs in at least `min_word_documents` examples and is among the
    top `max_ngrams` words by document frequency.
    """

    max_examples: int = 20_000
    max_ngrams: int = 500_000
    discount: float = 0.75
    min_evidence: float = 10.83
    reference_words: int = 100
    min_word_documents: int = 5


@dataclass(frozen=True)
class NgramOrder:
    """Probability tables for one n-gram order, with one column per class.

    A word's probability is its n-gram's entry in `direct`, plus its context's `backoff` weight
    times its lower-order probability.
    """

    ngrams: pd.Index
    direct: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    def chances(
        self, contexts: np.ndarray, words: np.ndarray, lower_probs
    ) -> np.ndarray:
        """Return interpolated probabilities. Unknown keys use the last row of each table."""
        direct = self.direct.take(
            self.ngrams.get_indexer(_ngram_keys(contexts, words)), axis=0
        )
        return (
            direct
            + self.backoff.take(self.contexts.get_indexer(contexts), axis=0)
            * lower_probs
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Language models for both classes. Size is bounded by `max_ngrams` (about 100 bytes each)."""

    common_words: pd.Index
    unigrams: NgramOrder
    bigrams: NgramOrder
    vocabulary_size: int
    prior_log_odds: float
    reference_words: int

    def chances(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each hashed word given its hashed context."""
        uniform = 1 / (self.vocabulary_size + 1)
        continuation = self.unigrams.chances(np.full(1, _NO_CONTEXT), words, uniform)
        return self.bigrams.chances(contexts, words, continuation)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, and each class's mean log-likelihood per token.

        Scoring uses only the text, without truncation, and needs no shuffle. Each input row yields
        one output row, including duplicates and rows with a null id. Null and empty texts are
        scored as just the end token. Empty input yields no rows, and other columns are dropped.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_schema = (
            "score double, ordinary_likelihood double, toxic_likelihood double"
        )
        return map_texts(
            select_texts(docs), lambda: broadcast_model.value._scores, score_schema
        )

    def _scores(self, batch: pa.Array) -> list[np.ndarray]:
        contexts, words, offsets = _tokenize(batch, self.common_words)
        log_likelihoods = np.add.reduceat(
            np.log(self.chances(contexts, words)), offsets[:-1]
        )
        ordinary, toxic = log_likelihoods.T / np.diff(offsets)
        log_odds = self.prior_log_odds + self.reference_words * (toxic - ordinary)
        return [np.exp(-np.logaddexp(0, -log_odds)), ordinary, toxic]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Other label values are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
    If either class has no examples, every text scores the smoothed proportion of toxic labels.
    """
    labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(labels.groupBy("toxic").count().collect())
    examples = materialize_and_free_shuffle(
        _select_training_examples(docs, labels, settings.max_examples)
    )
    common_words = _common_words(examples, settings)
    counts = materialize_and_free_shuffle(_ngram_counts(examples, common_words))

    is_bigram = col("context") != _NO_CONTEXT
    totals = counts.where(is_bigram).agg(
        *(F.sum(name).alias(name) for name in CLASSES),
        *(
            F.sum(when(col("word") == _BOUNDARY_TOKEN, col(c))).alias(f"{c}_docs")
            for c in CLASSES
        ),
    )
    totals = {name: value or 0 for name, value in totals.first().asDict().items()}
    is_distinctive = _g_statistic(totals) >= settings.min_evidence

    # Unigrams use continuation counts: the number of distinct contexts that a word follows.
    unigrams = materialize_and_free_shuffle(
        counts.groupBy("word").agg(
            lit(_NO_CONTEXT).cast("long").alias("context"),
            count_if(is_bigram).alias("pooled"),
            *(count_if(is_bigram & (col(name) > 0)).alias(name) for name in CLASSES),
            F.max("documents").alias("documents"),
            bool_or(~is_bigram & is_distinctive).alias("distinctive"),
        )
    )
    marker_words = materialize_and_free_shuffle(
        unigrams.where("distinctive").select("word", lit(True).alias("marker"))
    )
    bigrams = skew_join(
        counts.where(is_bigram), marker_words, "word", "left"
    ).withColumn("distinctive", is_distinctive | col("marker").isNotNull())
    return ToxicityModel(
        common_words=common_words,
        unigrams=_fit_ngram_order(unigrams, totals, settings),
        bigrams=_fit_ngram_order(bigrams, totals, settings),
        vocabulary_size=unigrams.count(),
        prior_log_odds=math.log(
            (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 2)
        ),
        reference_words=settings.reference_words,
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    class_samples = (
        labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast(reduce(DataFrame.unionByName, class_samples))
    return (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _common_words(examples: DataFrame, settings: ToxicitySettings) -> pd.Index:
    """Return the hashes of words that are frequent enough to skip stemming."""

    def count_documents(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            word_sets = (
                set(normalize_to_bytes(text).split())
                for text in to_strings(batch["text"])
            )
            words = hash_features(chain.from_iterable(word_sets)).view(np.int64)
            yield record_batch(*np.unique(words, return_counts=True))

    top_words = (
        map_batches(examples, count_documents, "word long, documents long")
        .groupBy("word")
        .agg(F.sum("documents").alias("documents"))
        .where(col("documents") >= settings.min_word_documents)
        .orderBy(desc("documents"), "word")
        .limit(settings.max_ngrams)
    )
    return pd.Index(top_words.toArrow()["word"].to_numpy())


def _ngram_counts(examples: DataFrame, common_words: pd.Index) -> DataFrame:
    """Compute per-class term and document frequencies for every bigram and unigram."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            contexts, words, offsets = _tokenize(batch["text"], common_words)
            row_indices = parent_indices(offsets)
            tokens = {
                "word": words,
                "label": batch["toxic"].take(row_indices),
                "row": row_indices,
            }
            for context in (contexts, np.full_like(words, _NO_CONTEXT)):
                groups = pa.table({"context": context, **tokens}).group_by(
                    ["context", "word", "label"], use_threads=False
                )
                partial_counts = groups.aggregate(
                    [("row", "count"), ("row", "count_distinct")]
                )
                yield from partial_counts.to_batches()

    def sum_for_label(column: str, label: int) -> Column:
        return F.sum(when(col("label") == label, col(column)).otherwise(0))

    schema = "context long, word long, label int, uses long, users long"
    return (
        map_batches(examples, count_ngrams, schema)
        .groupBy("context", "word")
        .agg(
            F.sum("uses").alias("pooled"),
            F.sum("users").alias("documents"),
            *(
                sum_for_label("uses", label).alias(name)
                for label, name in enumerate(CLASSES)
            ),
            *(
                sum_for_label("users", label).alias(f"{name}_docs")
                for label, name in enumerate(CLASSES)
            ),
        )
    )


def _g_statistic(totals: dict[str, int]) -> Column:
    """Return the G-test statistic comparing an n-gram's document frequency between classes."""

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        observed = (doc_freq, num_docs - doc_freq)
        return sum(when(n > 0, n * log(n / num_docs)).otherwise(0) for n in observed)

    sizes = {name: totals[f"{name}_docs"] for name in CLASSES}
    if not all(sizes.values()):
        return lit(-1.0)
    unpooled = sum(
        log_likelihood(col(f"{name}_docs"), size) for name, size in sizes.items()
    )
    return 2 * (unpooled - log_likelihood(col("documents"), sum(sizes.values())))


def _fit_ngram_order(
    ngrams: DataFrame, totals: dict[str, int], settings: ToxicitySettings
) -> NgramOrder:
    """Fit one n-gram order, assigning discounted and pruned probability mass to the backoff.

    Both classes share the backoff weights. Otherwise the toxic model, which has seen a toxic word's
    usual contexts, would penalize an unseen context enough to cancel the evidence from the word.
    """
    num_tokens = sum(totals[name] for name in CLASSES)

    def discounted_count(name: str) -> Column:
        scaled_count = (
            greatest(col(name) - settings.discount, lit(0))
            * num_tokens
            / max(totals[name], 1)
        )
        return when(col("distinctive"), scaled_count).otherwise(col("kept")).alias(name)

    top_ngrams = materialize_and_free_shuffle(
        ngrams.where(col("documents") > 1)
        .orderBy(desc("distinctive"), desc("pooled"), "context", "word")
        .limit(settings.max_ngrams)
        .withColumn("kept", col("pooled") - settings.discount)
        .select("context", "word", "kept", *map(discounted_count, CLASSES))
    )
    contexts = materialize_and_free_shuffle(
        top_ngrams.groupBy("context")
        .agg(*(F.sum(name).alias(f"{name}_total") for name in ("kept", *CLASSES)))
        .join(ngrams.groupBy("context").agg(F.sum("pooled").alias("pooled")), "context")
    )
    direct_mass = col("kept_total") / col("pooled")

    def direct_probability(name: str) -> Column:
        class_prob = try_divide(name, f"{name}_total")
        return (
            direct_mass * coalesce(class_prob, col("kept") / col("kept_total"))
        ).alias(name)

    backoff = contexts.select(
        "context", *((1 - direct_mass).alias(name) for name in CLASSES)
    )
    direct = skew_join(top_ngrams, contexts, "context").select(
        "context", "word", *map(direct_probability, CLASSES)
    )
    backoff = backoff.toArrow()
    direct = direct.toArrow()

    def to_class_matrix(table: pa.Table, default: float) -> np.ndarray:
        return np.stack(
            [np.append(table[name].to_numpy(), default) for name in CLASSES], axis=1
        )

    return NgramOrder(
        ngrams=pd.Index(
            _ngram_keys(direct["context"].to_numpy(), direct["word"].to_numpy())
        ),
        direct=to_class_matrix(direct, 0.0),
        contexts=pd.Index(backoff["context"].to_numpy()),
        backoff=to_class_matrix(backoff, 1.0),
    )


def _tokenize(
    batch: pa.Array, common_words: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return context hashes, token hashes (words, stems and end tokens) and per-text offsets."""
    words_by_text = [normalize_to_bytes(text).split() for text in to_strings(batch)]
    words = list(chain.from_iterable(words_by_text))
    offsets = sizes_to_offsets(list(map(len, words_by_text)))
    hashes = hash_features(words).view(np.int64)
    rare_indices = np.flatnonzero(common_words.get_indexer(hashes) < 0)
    hashes[rare_indices] = hash_features(
        _stem(words[i]) for i in rare_indices.tolist()
    ).view(np.int64)
    hashes = np.insert(hashes, offsets[1:], _BOUNDARY_TOKEN)
    return np.roll(hashes, 1), hashes, offsets + np.arange(len(offsets))


def _stem(word: bytes) -> bytes:
    """Truncate a long word, adding a hyphen so the stem cannot collide with a normalized word."""
    decoded = word.decode()
    return (
        f"{decoded[:_STEM_CHARACTERS]}-".encode()
        if len(decoded) > _STEM_CHARACTERS
        else word
    )


def _ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return rehash(contexts.view(np.uint64)).view(np.int64) ^ words

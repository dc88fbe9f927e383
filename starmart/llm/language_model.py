"""Score documents with a hidden Markov language model (HMM) trained on the corpus.

Each hidden state emits a symbol. Frequent words have dedicated symbols. Any other word is emitted
as its suffix bucket's symbol, then drawn from that bucket in proportion to its count. This keeps
the HMM small enough to broadcast, while the unbounded word counts stay in a DataFrame.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
)

from starmart.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    list_array,
    map_batches,
    map_texts,
    concat_ranges,
    raw_bytes,
    record_batch,
)
from starmart.llm.documents import text, select_texts
from starmart.llm.markov import Chain
from starmart.llm.steps import materialize_and_free_shuffle
from starmart.operators.joins import skew_join
from starmart.storage.scratch import scratch_folder

# Additive smoothing: added to every word count, and used as the count of unseen words.
SMOOTHING = 0.5

SUFFIX_BUCKETS = 509

_MIN_SYMBOL_COUNT = 5
_MAX_LISTED_BYTES = 64

# Batches need many sequences to amortize the cost of each forward-backward step.
_TEXT_BATCH_BYTES = 12 << 20
_SYMBOL_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class MarkovSettings:
    """Training settings for the language model.

    The `listed_words` most frequent words of up to 64 bytes form the broadcast lexicon, and the
    first `symbol_words` of them get dedicated symbols. Counts for all other words come from a join,
    so `listed_words` does not affect scores.

    Training first updates the HMM after each of `shards` disjoint shards, which speeds up
    convergence in the first scan, then runs `passes` full passes. All tokens are used, but texts
    are split every `segment_tokens` tokens to bound memory. Scoring never splits a text.
    """

    states: int = 16
    symbol_words: int = 16_000
    listed_words: int = 250_000
    shards: int = 6
    passes: int = 2
    segment_tokens: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not self.symbol_words <= min(self.listed_words, 2**16 - SUFFIX_BUCKETS):
            raise ValueError(
                "symbol words must be listed, and all symbols must fit 16 bits"
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `words`, their `counts`, and the smoothed count of each symbol."""

    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index in `words`, or -1 if it is absent."""
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        has_symbol = (word_ids >= 0) & (
            word_ids < len(self.symbol_counts) - SUFFIX_BUCKETS
        )
        return (
            np.where(
                has_symbol, SUFFIX_BUCKETS + word_ids, _suffix_buckets(tokens)
            ).astype("<u2"),
            word_ids,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. `counts` holds every training `word` with its `count`."""

    chain: Chain
    lexicon: Lexicon
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each full text.

        Tokens are the ASCII-lowercased words plus one end-of-text token. `score` is the text's
        log10 probability under the HMM, and `base_score` is that under a smoothed unigram model.

        Returns one row per input row, including duplicates and rows with a null id. Null and empty
        texts have only the end token, empty input returns no rows, and other columns are dropped.
        Only words outside the lexicon are shuffled, so frequent words cannot skew the join.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.chain, self.lexicon)
        )
        score_schema = "n_tokens long, listed_logs double, chain_log double, unlisted array<string>"
        scored = map_texts(
            select_texts(docs),
            lambda: partial(_score_texts, *broadcast_model.value),
            score_schema,
            _TEXT_BATCH_BYTES,
        )
        scored = materialize_and_free_shuffle(
            scored.withColumn("row", monotonically_increasing_id())
        )
        unlisted_words = scored.select("row", explode("unlisted").alias("word"))
        unlisted_scores = (
            skew_join(unlisted_words, self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") + SMOOTHING)).alias("found_logs"),
            )
        )
        joined = scored.withColumn("unlisted", size("unlisted")).join(
            unlisted_scores, "row", "left"
        )
        num_unknown = col("unlisted") - col("n_found")
        log_count_sum = (
            col("listed_logs") + col("found_logs") + num_unknown * math.log10(SMOOTHING)
        )
        smoothed_total = self.train_tokens + SMOOTHING * (self.vocabulary_size + 1)
        return joined.fillna(0, ["n_found", "found_logs"]).select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - num_unknown).alias("n_known"),
            (log_count_sum - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_count_sum + col("chain_log")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> LanguageModel:
    """Train a language model on every token in `text`, counting duplicate rows each time.

    If the input is empty, all tokens are unknown and equally likely.
    """
    texts = docs.select(text().alias("text"))
    word_counts = materialize_and_free_shuffle(
        map_batches(texts, _count_words, "word string, ending int, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    token_counts, vocab_sizes = np.zeros((2, SUFFIX_BUCKETS), np.int64)
    for bucket, *totals in (
        word_counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[bucket], vocab_sizes[bucket] = totals
    lexicon = _build_lexicon(
        word_counts, token_counts + SMOOTHING * (vocab_sizes + 1), settings
    )

    segments = _store_segments(texts, lexicon, settings)
    shards = [
        segments.filter(col("shard") == shard) for shard in range(settings.shards)
    ]
    chain = Chain.random(lexicon.symbol_counts, settings.states, settings.seed)
    for train_segments in [*shards, *[segments] * settings.passes]:
        expected_counts = _expected_counts(train_segments, chain)
        if expected_counts.any():
            chain = Chain.estimated(expected_counts, lexicon.symbol_counts)
    return LanguageModel(
        chain,
        lexicon,
        word_counts.drop("ending"),
        int(token_counts.sum()),
        int(vocab_sizes.sum()),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
        words, counts = _tokenize(batch["text"])[0].value_counts().flatten()
        yield record_batch(words, _suffix_buckets(words), counts)


def _build_lexicon(
    word_counts: DataFrame, suffix_counts: np.ndarray, settings: MarkovSettings
) -> Lexicon:
    top_words = (
        word_counts.filter(octet_length("word") <= _MAX_LISTED_BYTES)
        .orderBy(desc("count"), "word")
        .limit(settings.listed_words)
        .toArrow()
    )
    top_counts = top_words["count"].to_numpy()
    symbol_word_counts = (
        top_counts[top_counts >= _MIN_SYMBOL_COUNT][: settings.symbol_words] + SMOOTHING
    )
    promoted_counts = np.bincount(
        top_words["ending"].to_numpy()[: len(symbol_word_counts)],
        symbol_word_counts,
        SUFFIX_BUCKETS,
    )
    symbol_counts = np.concatenate(
        [suffix_counts - promoted_counts, symbol_word_counts]
    )
    return Lexicon(top_words["word"].combine_chunks(), top_counts, symbol_counts)


def _store_segments(
    texts: DataFrame, lexicon: Lexicon, settings: MarkovSettings
) -> DataFrame:
    """Encode the corpus as 16-bit symbols, write it partitioned by `shard`, and read it back."""
    spark = texts.sparkSession
    max_tokens = settings.segment_tokens
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def encode(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            segment_counts = -(-np.diff(offsets) // max_tokens)
            starts = np.repeat(
                offsets[:-1], segment_counts
            ) + max_tokens * concat_ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            symbols, _ = broadcast_lexicon.value.look_up(tokens)
            yield record_batch(binary_array(symbols, np.append(starts, offsets[-1])))

    shard = pmod(F.hash("symbols"), lit(settings.shards))
    segments = map_batches(texts, encode, "symbols binary").withColumn("shard", shard)
    output_dir = scratch_folder(spark, "symbols") / "data"
    segments.write.partitionBy("shard").parquet(output_dir.uri)
    return spark.read.schema(segments.schema).parquet(output_dir.uri)


def _expected_counts(segments: DataFrame, chain: Chain) -> np.ndarray:
    """Run the E-step. Each task computes partial counts, which Spark sums by matrix row."""
    state_cols = [f"state_{state}" for state in range(len(chain.initial))]
    shape = (len(chain.emissions) + len(state_cols) + 1, len(state_cols))
    broadcast_chain = segments.sparkSession.sparkContext.broadcast(
        chain.in_single_precision()
    )

    def accumulate_counts(batches: Batches) -> Batches:
        totals = np.zeros(shape)
        for batch in rebatch_by_bytes(batches, _SYMBOL_BATCH_BYTES, "symbols"):
            data, offsets = raw_bytes(batch["symbols"])
            totals += broadcast_chain.value.expected_counts(
                data.view("<u2"), offsets // 2
            )
        row_indices = np.flatnonzero(totals.any(axis=1))
        yield record_batch(row_indices, *totals[row_indices].T)

    schema = ", ".join(["row long", *(f"{state} double" for state in state_cols)])
    partial_counts = map_batches(segments.select("symbols"), accumulate_counts, schema)
    row_indices, *columns = (
        partial_counts.groupBy("row").sum(*state_cols).toArrow().columns
    )
    broadcast_chain.destroy()
    totals = np.zeros(shape)
    totals[row_indices.to_numpy()] = np.stack(
        [column.to_numpy() for column in columns], axis=1
    )
    return totals


def _score_texts(chain: Chain, lexicon: Lexicon, batch: pa.Array) -> list:
    """Compute each text's score components, using P(word | symbol) = word count / symbol count."""
    tokens, offsets = _tokenize(batch)
    symbols, word_ids = lexicon.look_up(tokens)
    word_log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
    symbol_log_sums = np.add.reduceat(
        np.log10(lexicon.symbol_counts)[symbols], offsets[:-1]
    )
    return [
        np.diff(offsets),
        np.add.reduceat(word_log_counts[word_ids], offsets[:-1]),
        chain.log10_likelihoods(symbols, offsets) - symbol_log_sums,
        list_array(
            tokens.filter(word_ids < 0), sizes_to_offsets(word_ids < 0)[offsets]
        ),
    ]


def _tokenize(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flat tokens and per-text offsets. An appended space yields the empty end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(batch.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.flatten(), token_lists.offsets.to_numpy().astype(np.int64)


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Bucket each word by its last two bytes, a rough signal of language and part of speech."""
    data, offsets = raw_bytes(words)
    data, sizes = np.append(data, np.zeros(2, np.uint8)), np.diff(offsets)
    last_byte, prev_byte = (
        data[offsets[1:] - from_end] * (sizes >= from_end) for from_end in (1, 2)
    )
    return (prev_byte.astype(np.int32) * 131 + last_byte) % SUFFIX_BUCKETS

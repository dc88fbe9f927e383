"""Run each corpus operator with production settings on a data directory's `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from starmart.llm import byte_bpe
from starmart.llm.documents import read_table
from starmart.llm.language_model import fit_language_model
from starmart.llm.line_dedup import dedup_lines
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.packing import pack_pieces, token_pieces
from starmart.llm.personal_data import find_personal_data
from starmart.llm.quality import apply_quality_rules
from starmart.llm.token_counts import count_tokens
from starmart.llm.tokenizing import vocabulary_file
from starmart.llm.toxicity import fit_toxicity

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 1024
CORE_KINDS = ("email", "ip", "card", "phone")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four labeled folds with fold 0 held out."""
    docs = read_table(spark, sf_dir)
    held_out = _fold() == 0
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_likelihood",
        "ordinary_likelihood",
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning the SHA-256 of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    tokenizer = byte_bpe.tokenizer_from_ranks(ranks)
    return byte_bpe.round_trip(read_table(spark, sf_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences and listing removed lines."""
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return dedup_lines(read_table(spark, sf_dir)).select(
        "doc_id", "text", n_removed, "removed_lines"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts and filter result."""
    return apply_quality_rules(read_table(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "n_removed_lines", "n_removed_words"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, without its token ids."""
    return pack_pieces(
        training_pieces(read_table(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 4,096 tokens, each with the CRC-32 of its ids."""
    tokenizer_file = vocabulary_file("word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the 1,024-token context limit."""
    counts = count_tokens(
        read_table(spark, sf_dir), vocabulary_file("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood, training on four folds with fold 1 held out."""
    docs = read_table(spark, sf_dir)
    held_out = _fold() == 1
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's spans as `kind:start:end`, with counts and a digest of core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return find_personal_data(read_table(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _fold() -> Column:
    """Hash `doc_id` into one of five folds. Null ids get -1 (no fold)."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5, lit(-1))

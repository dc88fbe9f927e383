"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared checkpoint directory, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py SOURCE OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from starmart.llm.documents import WORD, read_table
from starmart.llm.line_dedup import dedup_lines
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.personal_data import mask_personal_data
from starmart.llm.quality import apply_quality_rules
from starmart.llm.queries import SEQUENCE_TOKENS, training_pieces
from starmart.llm.steps import materialize_and_free_shuffle
from starmart.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy documents."""
    valid_docs = apply_quality_rules(docs).filter("kept")
    return _to_documents_schema(valid_docs.withColumn("text", col("clean_text")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Documents whose text was already null or empty are retained.
    """
    is_emptied = (size("removed_lines") > 0) & ~col("text").rlike(WORD)
    return _to_documents_schema(dedup_lines(docs).filter(~is_emptied))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, by lowest id. Null and empty texts form a single group."""
    return _to_documents_schema(drop_near_duplicates(docs))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    return _to_documents_schema(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, one row per piece. Null text is treated as empty."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces no rows."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one Parquet row per padded training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(build_session(), args.source), SEQUENCE_TOKENS
    ).write.parquet(args.output)


def _to_documents_schema(docs: DataFrame) -> DataFrame:
    """Select only the `documents` columns, recomputing `n_chars` from the current text."""
    n_chars = length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    main()

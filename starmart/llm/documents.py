"""Definitions shared by all corpus operators: the input table, word pattern and document key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching Python's `bytes.split()`.
WORD = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(
    spark: SparkSession, base_path: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text() -> Column:
    """Return the `text` column, with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `extra_cols` and `text`, to avoid name collisions and moving unused data."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), *extra_cols, text().alias("text")
    )


def document_key() -> Column:
    """Return a key that identifies and orders documents, even if ids are null or duplicated.

    Rows with the same id and text are duplicates of one document. Rows with a null id sort last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64("text").alias("content"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the `doc_id` from a `document_key`."""
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

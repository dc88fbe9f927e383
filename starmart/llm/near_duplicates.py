"""Detect near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance k share at least 8 - k of their eight bytes. The index maps
each (position, byte) to a posting list of fingerprints. Candidate pairs from the same list are
discarded if they match at fewer than 8 - k positions, and the rest are verified bit by bit.

A single-byte posting list holds 1/256 of the corpus, so larger corpora use composite keys that
pre-intersect the lists. A key is the bytes at two, three or four positions, chosen so that any
8 - k shared positions contain a complete key. Key width does not affect the resulting groups.

Pages from the same template can skew a posting list without being near duplicates. Such a list is
split further on blocks of the bits that vary among its members, also without losing any matches.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.llm.batches import map_texts
from starmart.llm.buckets import TILE_ROWS, find_linked_groups
from starmart.llm.documents import (
    document_key,
    doc_id_from_key,
    unique_column_name,
    select_texts,
)
from starmart.llm.steps import materialize_and_free_shuffle
from starmart.llm.words import majority_bits, shingles
from starmart.operators.joins import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42

# Keys are widened until a typical posting list is no longer than this.
_TYPICAL_POSTING_LIST_SIZE = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, its 64-bit `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components formed by linking fingerprints that differ in at most
    `max_distance` bits. A bit is set if it is set in over half of the XXH64 hashes of the text's
    ASCII-lowercased word shingles. A text shorter than `shingle_words` is a single shingle.

    Returns one row per input row, including duplicates. Null and empty texts have fingerprint 0 and
    are matched normally. Rows with a null id are grouped too, but `component_id` is null only if
    every id in the group is. Empty input returns no rows, and other columns are dropped. Text is
    never shuffled, and exact duplicates share one index entry.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", doc_id_from_key(col("first")).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id from each of the `near_duplicate_groups`.

    Ties on id are broken by row content, and identical rows are kept only once.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "turn")
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representatives = grouped.select(col("first").alias(key_col)).distinct()
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    deduplicated = (
        docs.withColumns({key_col: document_key(), rank_col: tiebreaker})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, rank_col
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_bytes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each matched `fingerprint` to its component's `root`. Input values must be distinct."""
    if not 0 <= max_distance < 8:
        raise ValueError("only up to 7 differing bits leave a byte in common")
    min_shared_bytes = 8 - max_distance
    if key_bytes is None:
        target_buckets = fingerprints.count() / _TYPICAL_POSTING_LIST_SIZE
        key_bytes = next(width for width in range(1, 9) if 256**width >= target_buckets)

    def are_within_distance(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Prefilter pairs by shared byte count, then check their Hamming distance."""
        nodes = batch["node"].to_numpy().view(np.uint64)
        diff_bits = nodes[left] ^ nodes[right]
        candidates = np.flatnonzero(_count_zero_bytes(diff_bits) >= min_shared_bytes)
        is_match = np.zeros(len(diff_bits), bool)
        is_match[candidates] = np.bitwise_count(diff_bits[candidates]) <= max_distance
        return is_match

    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in map(
            _byte_mask,
            key_positions(min_shared_bytes, min(key_bytes, min_shared_bytes)),
        )
    ]
    index = fingerprints.select(explode(array(bucket_keys)), "fingerprint").toDF(
        "bucket", "node"
    )
    split_buckets = partial(_split_by_varying_bits, blocks=max_distance + 1)
    components = find_linked_groups(
        index, are_within_distance, tile_rows=tile_rows, split=split_buckets
    )
    return components.withColumnRenamed("node", "fingerprint")


def key_positions(shared_bytes: int, key_bytes: int) -> list[set[int]]:
    """Greedily pick sets of `key_bytes` positions so any `shared_bytes` positions contain one."""
    uncovered = [set(positions) for positions in combinations(range(8), shared_bytes)]
    candidates = [set(positions) for positions in combinations(range(8), key_bytes)]
    keys = []
    while uncovered:
        keys.append(
            max(
                candidates,
                key=lambda key: sum(key <= positions for positions in uncovered),
            )
        )
        uncovered = [positions for positions in uncovered if not keys[-1] <= positions]
    return keys


def _split_by_varying_bits(postings: DataFrame, blocks: int) -> DataFrame:
    """Assign each bucket's varying bits to blocks round-robin, and index postings by each block.

    Two fingerprints that differ in fewer bits than there are blocks must match on a whole block.
    """
    bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("unequal")) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = array_distinct(transform(lit(list(range(blocks))), build_mask))
    bucket_masks = (
        postings.groupBy("bucket")
        .agg(bit_or("node").bitwiseXOR(bit_and("node")).alias("unequal"))
        .select("bucket", explode(masks).alias("mask"))
    )
    sub_bucket = xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask")))
    return (
        skew_join(postings, bucket_masks, "bucket")
        .withColumn("narrower", sub_bucket)
        .drop("mask")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def make_hasher():
        return lambda batch: [_simhashes(batch, shingle_words).view(np.int64)]

    keyed_docs = select_texts(docs, document_key().alias("document"))
    fingerprinted = materialize_and_free_shuffle(
        map_texts(keyed_docs, make_hasher, "fingerprint long")
    )
    distinct = materialize_and_free_shuffle(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = link_fingerprints(distinct, max_distance)
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = members.groupBy("root").agg(F.min("document").alias("first"))
    representative_lookup = skew_join(members, representatives, "root").select(
        "fingerprint", "first"
    )
    return skew_join(fingerprinted, representative_lookup, "fingerprint")


def _simhashes(batch: pa.Array, shingle_words: int) -> np.ndarray:
    shingle_hashes = []
    for content in batch.cast(pa.large_binary()).to_pylist():
        words = content.lower().split()
        features = shingles(words, min(shingle_words, len(words)))
        shingle_hashes.append(
            np.fromiter(map(xxh64_intdigest, features, repeat(_SEED)), np.uint64)
        )
    return majority_bits(
        np.concatenate(shingle_hashes),
        np.array([len(hashes) for hashes in shingle_hashes]),
    )


def _count_zero_bytes(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count((values.view(np.uint8) == 0).view(np.uint64))


def _byte_mask(positions: set[int]) -> int:
    mask_bytes = bytes(0xFF * (position in positions) for position in range(8))
    return int.from_bytes(mask_bytes, "little", signed=True)

"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is built
from the length histogram alone, so its size depends on the capacity and not on the corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from os import PathLike
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from starmart.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    map_batches,
    parent_indices,
    concat_ranges,
    record_batch,
)
from starmart.llm.documents import select_texts
from starmart.llm.tokenizing import broadcast_encoder
from starmart.schema import literal_df
from starmart.storage.scratch import materialize

# Number of salt buckets for ranking equal-length pieces, so a common length cannot skew one task.
RANK_GROUPS = 1024

_SLOT_COLUMNS = dict.fromkeys(
    ["length", "first_rank", "end_rank", "repeats", "first_sequence", "first_offset"],
    "bigint",
)


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences of `used` tokens, as `runs` of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def with_one_more(self, length: int, packs: int) -> "Pattern":
        *earlier, (last, repeats) = self.runs
        runs = (
            (*earlier, (last, repeats + 1))
            if last == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, packs)


def token_pieces(
    docs: DataFrame, tokenizer_file: str | PathLike, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids`, encoded as little-endian unsigned 32-bit integers.

    Every row is treated as a document, including duplicates and rows with a null id. Null or empty
    text yields only `end_id`, empty input returns no rows, and other columns are dropped.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, Tokenizer.from_file(str(tokenizer_file))
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = get_encoder()
        for batch in rebatch_by_bytes(batches):
            ids, offsets = encoder.encode(batch["text"])
            tokens = np.insert(ids, offsets[1:], end_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            row = parent_indices(sizes_to_offsets(piece_counts))
            start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            length = np.minimum(sizes[row] - start, capacity)
            piece_ids = binary_array(tokens, sizes_to_offsets(length))
            yield record_batch(
                batch["doc_id"].take(row), start, length, sizes[row], piece_ids
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_texts(docs), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing `sequence_id` and `offset`.

    Sequences are numbered from 0 and filled without gaps. Ties on `length` are broken by the other
    columns, so the result does not depend on input order or partitioning. Duplicate rows each get
    their own position, and empty input returns no rows. Raises ValueError if a length is null or
    outside 1 to `capacity`. Only the histogram, at most `capacity` counts, is collected.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_len = when(col("length").between(1, capacity), col("length"))
    histogram = dict(
        pieces.select(valid_len.alias("length")).groupBy("length").count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    patterns = plan_patterns(histogram, capacity)
    slots = literal_df(pieces.sparkSession, _SLOT_COLUMNS, _slots(patterns))
    return (
        _rank_within_length(pieces)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build a packing plan, assigning pieces longest first to the shortest pack if they fit.

    Identical packs are stored as one pattern with a count. The plan size is bounded: each length
    adds at most two patterns, and each pattern has fewer than sqrt(2 * `capacity`) runs.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.with_one_more(length, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            remaining -= assigned
        # No existing pack has room, so fill each new pack with this length before opening another.
        max_repeats = capacity // length
        for repeats, packs in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and packs:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), packs)
                )
    return sorted(patterns, reverse=True)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, padded `ids` and `segments`.

    A sequence is padded to `capacity` unless its length is a power of two. `segments` lists each
    piece's offset, length, document id and start, which a trainer uses to build its attention mask.
    """
    segment = struct("offset", "length", "doc_id", "start")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(segment.alias("segment"), "ids"))).alias(
            "pieces"
        ),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    width = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padded = rpad(ids, (4 * width).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("pieces.segment").alias("segments"),
    )


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern run, with the range of within-length ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.packs
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.packs


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each row as a `piece` struct, with its `length` and 0-based `rank` in that length."""
    row_hash = xxhash64(struct("*"))
    salted = pieces.select(
        struct("*").alias("piece"),
        "length",
        pmod(row_hash, lit(RANK_GROUPS)).alias("group"),
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - col(
        "count"
    )
    bucket_offsets = (
        salted.groupBy("length", "group").count().withColumn("before", offset)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "group").orderBy("piece")
    )
    return (
        salted.withColumn("within", rank_in_bucket)
        .join(bucket_offsets, ["length", "group"])
        .select("piece", "length", (col("before") + col("within") - 1).alias("rank"))
    )

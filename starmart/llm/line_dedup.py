"""Remove exact and near-duplicate lines across a corpus.

Distinct lines are joined on the locality-sensitive hash (LSH) bands of their sketches. Hash rounds
run sequentially, so only one round's bands are on disk at a time. Only colliding lines get a
SimHash, which is used with line length to filter out false positives. The texts of the remaining
candidate pairs are then fetched and verified by edit similarity. Where many lines are similar, each
text is fetched once per tile rather than once per pair.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from starmart.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    list_array,
    map_batches,
    raw_bytes,
    record_batch,
    to_strings,
)
from starmart.llm.buckets import TILE_ROWS, TileVerifier, find_verified_groups
from starmart.llm.documents import document_key, unique_column_name, text
from starmart.llm.edit_distance import are_similar
from starmart.llm.line_sketches import Sketches, may_be_similar, sketch_lines
from starmart.llm.lines import remove_lines
from starmart.llm.meetings import Postings, find_colliding_postings
from starmart.llm.steps import materialize_and_free_shuffle, settle_in_turns
from starmart.llm.words import normalize_to_bytes, hash_features, rehash
from starmart.operators.joins import skew_join
from starmart.storage.files import Location
from starmart.storage.scratch import passing_folder

_ZEROED_DIGITS = bytes.maketrans(b"123456789", b"000000000")

_LINES_PER_SHARD = 5_000

# Pairs of similar length are verified together, so a batch should hold many of each length.
_VERIFIED_BYTES = 8 << 20

# Large shuffles are split into passes, based on the line count, to bound disk usage.
_LINES_PER_PASS = 100_000
_MAX_PASSES = 3


@dataclass(frozen=True)
class LineMatchSettings:
    """Criteria for matching two normalized lines.

    Lines match if they share an LSH band of `block_bits` bits and have close SimHashes in any of
    the `deals` hash rounds, and their edit similarity is at least `min_similarity`.

    The sketches are tuned for a similarity of 0.8. Each extra round improves recall for lines with
    typos in most of their words, and a lower `min_similarity` needs more rounds.
    """

    min_similarity: float = 0.8
    deals: int = 8
    block_bits: int = 64

    def __post_init__(self):
        if self.deals < 1 or not 1 <= self.block_bits <= 64:
            raise ValueError(
                "lines are sketched in at least one deal, in blocks of 1 to 64 bits"
            )

    def normalized(self, content: str) -> bytes:
        """Normalize a text, zeroing a line's digits if they fit within the edit tolerance."""

        def mask_digits(line: bytes) -> bytes:
            masked = line.translate(_ZEROED_DIGITS)
            nonspace_length = len(b"".join(line.split()))
            return (
                masked
                if masked.count(b"0") <= (1 - self.min_similarity) * nonspace_length
                else line
            )

        normalized_text = normalize_to_bytes(content)
        if normalized_text == normalized_text.translate(_ZEROED_DIGITS):
            return normalized_text
        return b"\n".join(map(mask_digits, normalized_text.split(b"\n")))

    def hashed(
        self, normalized_text: bytes
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the line number, hash and whitespace-collapsed text of each non-blank line."""
        collapsed = [b" ".join(line.split()) for line in normalized_text.split(b"\n")]
        lines = list(filter(None, collapsed))
        return (
            np.flatnonzero(list(map(len, collapsed))),
            hash_features(lines).view(np.int64),
            lines,
        )

    def buckets(self, sketch: Sketches, hash_round: int) -> np.ndarray:
        """Return the bucket key for each band of each sketched line."""
        bands = sketch.blocks()
        salts = rehash(
            np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(hash_round << 32)
        )
        return ((bands >> 64 - self.block_bits) + salts).view(np.int64)

    def postings(
        self, nodes: np.ndarray, lines: list[str], hash_round: int
    ) -> pa.RecordBatch:
        """Build one posting per line and band in this round, with the columns `screen` needs."""
        lengths = np.fromiter(map(len, lines), np.int32, len(lines))
        batches = []
        for sketch in sketch_lines(lines, hash_round):
            rows = sketch.rows
            buckets = self.buckets(sketch, hash_round)
            simhashes = sketch.checks()
            columns = {
                "node": nodes[rows],
                "length": lengths[rows],
                "width": np.full(len(rows), sketch.check_width, np.int8),
                "check": binary_array(
                    simhashes.ravel(), np.arange(len(rows) + 1) * simhashes.shape[1]
                ),
            }
            exploded = pa.record_batch(columns).take(
                np.arange(len(rows)).repeat(buckets.shape[1])
            )
            batches.append(exploded.append_column("bucket", buckets.ravel()))
        return pa.concat_batches(batches)

    def screen(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lengths = batch["length"].to_numpy()
        ngram_sizes = batch["width"].to_numpy()
        simhashes = raw_bytes(batch["check"])[0].view(np.uint64).reshape(len(batch), -1)
        max_edits = (1 - self.min_similarity) * np.maximum(
            lengths[left], lengths[right]
        ) + 1e-9
        is_candidate = abs(lengths[left] - lengths[right]) <= max_edits
        left = left[is_candidate]
        right = right[is_candidate]
        shared_fraction = float(self.min_similarity) ** ngram_sizes[left]
        is_candidate[is_candidate] = may_be_similar(
            simhashes.take(left, 0), simhashes.take(right, 0), shared_fraction
        )
        return is_candidate

    def verify(self, left_lines: list[str], right_lines: list[str]) -> np.ndarray:
        return are_similar(left_lines, right_lines, self.min_similarity)

    def verify_rows(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lines = batch["line"].to_numpy(zero_copy_only=False)
        return self.verify(lines[left].tolist(), lines[right].tolist())


def dedup_lines(
    docs: DataFrame,
    match: LineMatchSettings = LineMatchSettings(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate lines, keeping each connected component's first line in its smallest `doc_id`.

    Replaces `text`, adds or replaces `removed_lines` (zero-based line numbers, ascending) and
    passes other columns through. Lines are split on line feeds and compared ignoring case,
    punctuation and spacing. Exact duplicates are detected by a 64-bit hash. Lines with no words are
    left unchanged.

    Returns one row per input row, with an empty text if all its lines are removed. Null and empty
    texts are unchanged, long lines are compared in full, and empty input returns no rows. Rows with
    the same id and text count as one document and get the same result. Null ids sort last, and
    other ties on id are broken by a hash of the text.
    """
    keyed_docs = docs.select(document_key().alias("document"), text().alias("text"))
    with passing_folder(docs.sparkSession) as scratch_dir:
        removals = materialize_and_free_shuffle(
            _find_duplicate_lines(
                _line_occurrences(keyed_docs, match), match, tile_rows, scratch_dir
            )
            .groupBy("place.document")
            .agg(sort_array(collect_set("place.number")).alias("numbers"))
        )

    key_col = unique_column_name(docs, "document")
    numbers_col = unique_column_name(docs, "numbers")
    joined = skew_join(
        docs.withColumn(key_col, document_key()),
        removals.toDF(key_col, numbers_col),
        key_col,
        "left",
    )
    line_numbers = coalesce(col(numbers_col), array().cast("array<int>"))
    updated_cols = {
        "text": remove_lines(col("text"), line_numbers),
        "removed_lines": line_numbers,
    }
    return joined.withColumns(updated_cols).drop(key_col, numbers_col)


def _line_occurrences(keyed_docs: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return each non-blank normalized `line` with its position (`place`) and hash (`node`)."""
    key_type = keyed_docs.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, number int, node long, line string"
    hashed_lines = map_batches(keyed_docs, partial(_hash_lines, match), schema)
    return hashed_lines.select(
        struct("document", "number").alias("place"), "node", "line"
    )


def _hash_lines(match: LineMatchSettings, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        texts = [match.normalized(content) for content in to_strings(batch["text"])]
        doc_offsets = sizes_to_offsets([content.count(b"\n") + 1 for content in texts])
        line_indices, nodes, lines = match.hashed(b"\n".join(texts))
        doc_indices = np.searchsorted(doc_offsets, line_indices, "right") - 1
        line_numbers = (line_indices - doc_offsets[doc_indices]).astype(np.int32)
        yield record_batch(
            batch["document"].take(doc_indices),
            line_numbers,
            nodes,
            pa.array(lines, pa.utf8()),
        )


def _find_duplicate_lines(
    occurrences: DataFrame,
    match: LineMatchSettings,
    tile_rows: int,
    scratch_dir: Location,
) -> DataFrame:
    """Return the position (`place`) of each exact or near duplicate of an earlier line.

    The result reads from files in `scratch_dir`.
    """
    by_node = occurrences.groupBy("node").agg(
        any_value("line").alias("line"),
        F.min("place").alias("first"),
        count("*").alias("copies"),
    )
    with passing_folder(scratch_dir.spark) as search_dir:
        distinct = materialize_and_free_shuffle(by_node, search_dir)
        num_lines = max(1, distinct.count())
        num_shards = math.ceil(num_lines / _LINES_PER_SHARD)
        num_passes = min(math.ceil(num_lines / _LINES_PER_PASS), _MAX_PASSES)
        round_collisions = (
            _find_bucket_collisions(distinct, match, hash_round, num_shards)
            for hash_round in range(match.deals)
        )
        collisions = reduce(
            DataFrame.unionByName,
            (materialize_and_free_shuffle(df, search_dir) for df in round_collisions),
        )
        get_candidates = partial(_colliding_lines, distinct, collisions, match)
        candidates = settle_in_turns(get_candidates, "node", num_passes, scratch_dir)
        repeated_lines = materialize_and_free_shuffle(
            distinct.filter(col("copies") > 1).select("node", "first"), scratch_dir
        )
    exact_duplicates = (
        skew_join(occurrences, repeated_lines, "node")
        .filter("place != first")
        .select("place")
    )
    return exact_duplicates.unionByName(
        _find_near_duplicates(candidates, match, tile_rows, num_passes)
    )


def _find_bucket_collisions(
    distinct: DataFrame, match: LineMatchSettings, hash_round: int, num_shards: int
) -> DataFrame:
    """Return each `node` with every `bucket` it shares with another node in this hash round."""

    def build_postings(batches: Batches) -> Postings:
        for batch in rebatch_by_bytes(batches, column="line"):
            nodes = batch["node"].to_numpy()
            for sketch in sketch_lines(to_strings(batch["line"]), hash_round):
                buckets = match.buckets(sketch, hash_round)
                posting_nodes = nodes[sketch.rows].repeat(buckets.shape[1])
                yield np.column_stack([posting_nodes, buckets.ravel()])

    collisions = find_colliding_postings(
        distinct.select("node", "line"), build_postings, num_shards
    )
    return collisions.withColumn("deal", lit(hash_round))


def _colliding_lines(
    distinct: DataFrame, meetings: DataFrame, match: LineMatchSettings, in_turn: Column
) -> DataFrame:
    """Return each colliding `node` with its `line`, first `place` and colliding `postings`.

    `meetings` holds the bucket collisions, and `in_turn` selects the nodes of the current pass.
    """

    def attach_postings(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, column="line"):
            lines, round_postings = to_strings(batch["line"]), []
            parent_rows = np.arange(len(batch)).repeat(
                batch["met"].value_lengths().to_numpy()
            )
            hash_rounds, buckets = batch["met"].flatten().flatten()
            for hash_round in hash_rounds.unique().to_pylist():
                rows = np.unique(parent_rows[hash_rounds.to_numpy() == hash_round])
                round_postings.append(
                    match.postings(
                        rows, [lines[row] for row in rows.tolist()], hash_round
                    )
                )
            flat_postings = pa.concat_batches(round_postings)
            flat_postings = flat_postings.filter(
                pc.is_in(flat_postings["bucket"], buckets)
            ).sort_by("node")
            offsets = np.searchsorted(
                flat_postings["node"].to_numpy(), np.arange(len(batch) + 1)
            )
            postings = list_array(
                flat_postings.drop_columns("node").to_struct_array(), offsets
            )
            yield record_batch(batch["node"], batch["line"], batch["first"], postings)

    collision_list = collect_list(struct("deal", "bucket")).alias("met")
    node_collisions = meetings.filter(in_turn).groupBy("node").agg(collision_list)
    schema = (
        f"node long, line string, place {distinct.schema['first'].dataType.simpleString()}, "
        "postings array<struct<length int, width tinyint, check binary, bucket long>>"
    )
    return map_batches(
        node_collisions.join(distinct.filter(in_turn).drop("copies"), "node"),
        attach_postings,
        schema,
    )


def _filter_similar_pairs(
    lines: DataFrame, match: LineMatchSettings, pairs: DataFrame
) -> DataFrame:
    """Keep the node pairs (`a`, `b`) whose lines meet the edit similarity threshold."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _VERIFIED_BYTES, "line_a"):
            is_similar = match.verify(
                to_strings(batch["line_a"]), to_strings(batch["line_b"])
            )
            yield batch.drop_columns(["line_a", "line_b"]).filter(is_similar)

    # Pairs are skewed on `b`, so join on `a` last to spread them across tasks.
    line_pairs = pairs
    for join_key in ("b", "a"):
        line_pairs = skew_join(
            line_pairs,
            lines.select("node", "line").toDF(join_key, f"line_{join_key}"),
            join_key,
        )
    return map_batches(line_pairs, verify_batches, pairs.schema)


def _find_near_duplicates(
    lines: DataFrame, match: LineMatchSettings, tile_rows: int, num_passes: int
) -> DataFrame:
    """Return the first `place` of each distinct line that is not the earliest in its component."""
    postings = lines.select("node", inline("postings"))
    verify_pairs = partial(_filter_similar_pairs, lines, match)
    tile_verifier = TileVerifier(lines.select("node", "line"), match.verify_rows)
    components = find_verified_groups(
        postings, match.screen, verify_pairs, tile_rows, num_passes, tile_verifier
    )
    members = lines.join(components, "node").select("place", "root")
    representatives = members.groupBy("root").agg(F.min("place").alias("first"))
    return (
        skew_join(members, representatives, "root")
        .filter("place != first")
        .select("place")
    )

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_patterns,
    token_pieces,
)
from starmart.llm.tokenizing import vocabulary_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def build_token_pieces(docs, capacity):
    return token_pieces(docs, vocabulary_file("word_bpe_49k.json"), capacity, end_id=2)


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if packs and min(packs) + length <= 32:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)

    pack_counts, piece_counts = Counter(), Counter()
    for pattern in plan_patterns(histogram, 32):
        pack_counts[pattern.used] += pattern.packs
        for length, repeats in pattern.runs:
            piece_counts[length] += repeats * pattern.packs
    assert (pack_counts, piece_counts) == (Counter(packs), histogram)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    patterns = plan_patterns(
        {length: 10**12 // length**2 + 1 for length in range(1, 513)}, 512
    )
    assert len(patterns) <= 2 * 512


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(1).words(3000), "a " * 63, "a " * 64]
    sequences = assemble_sequences(
        pack_pieces(build_token_pieces(make_documents(spark, texts), 64), 64),
        64,
        pad_id=7,
    ).collect()
    parts_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        for offset, length, doc_id, start in sequence.segments:
            parts_by_doc[doc_id].append((start, ids[offset : offset + length]))
    rebuilt = {
        doc_id: sum((ids for _, ids in sorted(parts)), [])
        for doc_id, parts in parts_by_doc.items()
    }
    assert rebuilt == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}


def test_packing_is_deterministic_with_skewed_lengths_and_duplicate_or_null_ids(spark):
    rows = [(i % 50 or None, "a b c") for i in range(403)]
    packed = pack_pieces(
        build_token_pieces(make_documents(spark, rows), 16), 16
    ).collect()
    assert sorted(sequence_lengths(packed)) == [12] + [16] * 100
    assert_same_rows(
        pack_pieces(
            build_token_pieces(make_documents(spark, rows[::-1], 5), 16), 16
        ).collect(),
        packed,
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    df = spark.range(4).selectExpr(
        "id AS length", "'x' AS rank", "'y' AS piece", "9 AS offset"
    )
    assert_same_rows(
        pack_pieces(df.filter("length > 0"), 4).collect(),
        [(3, "x", "y", 0, 0), (2, "x", "y", 1, 0), (1, "x", "y", 1, 2)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(df, 2)


def test_handles_empty_input(spark):
    assert not assemble_sequences(
        pack_pieces(build_token_pieces(make_documents(spark, []), 8), 8), 8
    ).collect()


def test_packs_sample_corpus_with_minimal_padding(spark, small_dir, ids_of):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (doc["doc_id"], start, len(part), zlib.crc32(np.array(part, "<u4")), len(ids))
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
        for ids in [ids_of(doc["text"])]
        for start in range(0, len(ids), 4096)
        for part in [ids[start : start + 4096]]
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)

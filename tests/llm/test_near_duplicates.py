import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from starmart.llm import buckets, queries
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    key_positions,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    normalize_components,
    make_documents,
    brute_force_components,
)
from tests.shop import create_dataframe


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    ngrams = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(ngram), 42) for ngram in ngrams], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(first: int, second: int) -> bool:
    return ((first ^ second) % 2**64).bit_count() <= 4


def reference_duplicate_groups(texts: dict) -> list[tuple]:
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(
        simhashes, lambda a, b: close(simhashes[a], simhashes[b])
    )
    return [(doc_id, simhashes[doc_id], components[doc_id]) for doc_id in simhashes]


def test_every_set_of_shared_positions_contains_a_blocking_key():
    for n_shared in range(1, 9):
        for width in range(1, n_shared + 1):
            keys = key_positions(n_shared, width)
            assert all(
                any(key <= set(p) for key in keys)
                for p in combinations(range(8), n_shared)
            )


@pytest.mark.parametrize(("key_bytes", "tile_rows"), [(1, 3), (2, 256), (4, 8)])
def test_components_match_brute_force_across_key_and_tile_sizes(
    spark, key_bytes, tile_rows
):
    rng = random.Random(key_bytes)

    def flip_bits(value: int, n_bits: int, bit_width: int = 63) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    values = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    values += [flip_bits(value, rng.choice([4, 5])) for value in values]
    values += [
        flip_bits(values[0], rng.randint(1, 9), bit_width=24) for _ in range(120)
    ]
    for _ in range(12):
        values.append(flip_bits(values[-1], 4))

    distinct_df = create_dataframe(
        spark, "fingerprint bigint", [[value] for value in set(values)]
    )
    roots = link_fingerprints(distinct_df, key_bytes=key_bytes, tile_rows=tile_rows)
    actual = normalize_components(roots)
    expected = brute_force_components(set(values), close)
    assert {value: actual.get(value, value) for value in values} == expected


def test_splits_skewed_bucket_without_losing_matches(spark, monkeypatch):
    tile_rows = 8
    crossing_tiles = buckets._crossing_tiles
    replicated_counts = []

    def crossing_tiles_spy(members):
        replicated_counts.append(crossing_tiles(members).count())
        return crossing_tiles(members)

    monkeypatch.setattr(buckets, "_crossing_tiles", crossing_tiles_spy)
    # All fingerprints share the four low bytes, and the varying bits include the sign bit.
    values = np.unique(np.random.default_rng(1).integers(-(2**31), 2**31, 4000) << 32)
    unsigned = values.view(np.uint64)
    matched = values[
        (np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4).sum(axis=1) > 1
    ].tolist()
    distinct_df = spark.createDataFrame(pa.table({"fingerprint": values}))

    actual = normalize_components(
        link_fingerprints(distinct_df, key_bytes=4, tile_rows=tile_rows)
    )
    assert len(matched) > 100 and actual == brute_force_components(matched, close)
    unsplit_count = 2 * len(values) ** 2 / tile_rows
    assert 0 < sum(replicated_counts) < unsplit_count / 5


def test_groups_match_reference_for_edge_case_long_and_near_duplicate_texts(spark):
    generator = TextGenerator(1)
    original = generator.words(1500)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.replace("k", "K").replace(" ", "\t "),
        generator.words(100_000),
    ]
    texts += [generator.edited(original) for _ in range(10)]
    actual = near_duplicate_groups(make_documents(spark, texts)).collect()
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert_same_rows(
        [(a, fingerprint % 2**64, b) for a, fingerprint, b in actual], expected
    )
    assert sum(row.component_id == len(EDGE_CASE_TEXTS) for row in actual) >= 10


def test_keeps_one_complete_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (9, "C"),
        (None, "d"),
        (None, "d"),
    ]
    docs = make_documents(spark, [*rows, (3, None), (2, "")])
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    expected = [(None, 7), *[(7, 7)] * 3, (9, 7), *[(None, None)] * 2, (3, 2), (2, 2)]
    assert_same_rows(groups.collect(), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [(7, "a b"), (7, "c"), (None, "d"), (2, "")],
    )


def test_handles_empty_input(spark):
    assert not drop_near_duplicates(make_documents(spark, [])).collect()


def test_groups_match_reference_on_sample_corpus(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = reference_duplicate_groups({doc["doc_id"]: doc["text"] for doc in docs})
    actual = queries.simhash_groups(spark, small_dir).collect()
    assert_same_rows(
        actual, [(a, f"{fingerprint:016x}", b) for a, fingerprint, b in expected]
    )

"""Compare encoding, decoding and token counts with the tokenizer libraries run on unsplit text."""

import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm import byte_bpe, queries, tokenizing
from starmart.llm.token_counts import count_tokens
from starmart.llm.tokenizing import Encoder, vocabulary_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, index_by_id, make_documents

TEXTS = [
    *EDGE_CASE_TEXTS,
    TextGenerator(1).words(30_000),
    "x" * 20_000,
    " " * 3000 + "y",
]

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c'.,<|>aZs0é東́\N{GHOST}",
    "<|endoftext|>",
    "'ll",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def load(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def converted(ranks):
    return byte_bpe.tokenizer_from_ranks(ranks)


@pytest.fixture(scope="module")
def by_ranks(ranks):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_batching_and_cache_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_TOKENS", 50)
    tokenizer = load(name)
    encoder = Encoder(tokenizer, batch_bytes=16)
    assert len(encoder._fragments(pa.array(["one two, three"]))[1]) == 5

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unicode_words_match_unsplit_encoding(name):
    tokenizer = load(name)
    letters = [
        chr(codepoint) for codepoint in range(0x3100) if chr(codepoint).isalpha()
    ]
    text = "".join(f" {a} {b}{a}x" for a, b in zip(letters, reversed(letters)))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert Encoder(tokenizer).encode(pa.array([text]))[0].tolist() == expected


def test_skips_splitting_for_incompatible_tokenizer():
    tokenizer = load("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two\nthree."
    assert (
        Encoder(tokenizer).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_byte_characters_match_byte_level_alphabet():
    assert set(byte_bpe.byte_characters()) == set(pre_tokenizers.ByteLevel.alphabet())


def test_tokenizer_from_ranks_matches_tiktoken(converted, by_ranks):
    encoder = Encoder(converted)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    )
    def assert_matches_tiktoken(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == by_ranks(text)

    assert_matches_tiktoken()


def test_ids_and_offsets_match_reference_and_decoding_restores_text(
    spark, converted, by_ranks
):
    rows = index_by_id(
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, TEXTS), converted), converted
        )
    )
    for doc_id, text in enumerate(text or "" for text in TEXTS):
        row = rows[doc_id]
        assert row.ids == by_ranks(text)
        assert list(zip(row.starts, row.ends)) == converted.encode(text).offsets
        assert (row.decoded_bytes, row.decoded_text) == (text.encode(), text)


def test_single_pass_round_trip_matches_encode_then_decode(spark, converted):
    docs_df = make_documents(
        spark, [*enumerate(TEXTS), (None, "no id"), (1, "twice"), (1, "twice")]
    )
    two_pass_df = byte_bpe.decode(byte_bpe.encode(docs_df, converted), converted).drop(
        "decoded_text"
    )
    actual = byte_bpe.round_trip(docs_df, converted).collect()
    expected = [
        (*row, struct.pack(f"<{len(row.ids)}I", *row.ids))
        for row in two_pass_df.collect()
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_decode_handles_partial_characters_and_invalid_ids(spark, converted, by_ranks):
    emoji_ids = by_ranks("\N{GHOST}")
    assert len(emoji_ids) > 1
    id_lists = [emoji_ids[:1], emoji_ids[1:], None, [], [0, None, -1, 10**6, 0]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    results = index_by_id(byte_bpe.decode(ids_df, converted))
    assert results[0].decoded_bytes + results[1].decoded_bytes == "\N{GHOST}".encode()
    assert [results[n].decoded_text for n in (0, 2, 3, 4)] == ["�", "", "", "!���!"]


def test_count_tokens_handles_edge_cases_long_texts_and_duplicates(spark):
    tokenizer = load("byte_bpe_50k.json")
    rows = [*enumerate(TEXTS), (None, "no id"), (1, "twice"), (1, "twice")]
    counts_df = count_tokens(
        make_documents(spark, rows), vocabulary_file("byte_bpe_50k.json"), 4096
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text).ids))
        for doc_id, text in texts
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        count_tokens(invalid_df, vocabulary_file("byte_bpe_50k.json")).first().n_bytes
        == 5
    )


def test_handles_empty_input(spark, converted):
    empty_df = make_documents(spark, [])
    assert not byte_bpe.decode(
        byte_bpe.encode(empty_df, converted), converted
    ).collect()
    assert not byte_bpe.round_trip(empty_df, converted).collect()
    assert not count_tokens(empty_df, vocabulary_file("byte_bpe_50k.json")).collect()


def test_sample_corpus_digests_and_counts_match_tiktoken(spark, tiny_dir, by_ranks):
    digests = index_by_id(queries.byte_bpe_round_trip(spark, tiny_dir))
    counts = index_by_id(queries.token_counts(spark, tiny_dir))
    for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids, text_bytes = by_ranks(doc["text"]), doc["text"].encode()
        hashes = (
            hashlib.sha256(x).hexdigest()
            for x in (struct.pack(f"<{len(ids)}I", *ids), text_bytes)
        )
        assert digests[doc["doc_id"]][1:] == (len(ids), *hashes)
        assert counts[doc["doc_id"]][1:] == (len(text_bytes), len(ids), len(ids) > 1024)

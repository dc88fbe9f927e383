"""Byte-level BPE: encode texts to token ids with offsets, and decode ids to bytes and text."""

import base64
from collections.abc import Callable, Iterator, Mapping
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from starmart.llm.batches import (
    BATCH_BYTES,
    slices_within_budget,
    binary_array,
    sizes_to_offsets,
    list_array,
    map_texts,
    raw_bytes,
    ship_library,
)
from starmart.llm.documents import select_texts
from starmart.llm.tokenizing import broadcast_encoder

# Pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED = "ids array<int>, starts array<int>, ends array<int>"


def byte_characters() -> list[str]:
    """Map each byte to a visible character: its Latin-1 one, or else the next unused from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    visible_flags = (
        chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
    )
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_flags)
    ]


def read_ranks(path: str | PathLike) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokenizer_from_ranks(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair forming the lowest-ranked token."""
    byte_to_char = byte_characters()
    vocabulary = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_at in range(1, len(token))
        if token[:split_at] in vocabulary and token[split_at:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id`, the token `ids`, and each token's `starts` and `ends` in code points.

    A token that covers only some bytes of a character spans that whole character, so adjacent spans
    may overlap. The tokenizer must be byte-level and must not alter the text. Requires no shuffle.

    Each input row produces one output row, including duplicates and rows with a null id. Null and
    empty texts produce empty arrays, long texts are not truncated, empty input produces no rows,
    and other columns are dropped.
    """
    encode_batch = _make_batch_encoder(docs.sparkSession, tokenizer)
    return map_texts(select_texts(docs), lambda: encode_batch, _ENCODED)


def decode(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded_bytes` and `decoded_text`, decoded from the id arrays in `ids_col`.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. If the ids start or end mid-character, the bytes are still exact and the text contains
    U+FFFD. A null array is treated as empty; null and unknown ids become U+FFFD.
    """
    ship_library(df.sparkSession)
    token_table = df.sparkSession.sparkContext.broadcast(_token_bytes(tokenizer))

    @arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in slices_within_budget(_list_sizes(batch), BATCH_BYTES):
                yield _concat_token_bytes(token_table.value, batch[span])

    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decode_to_bytes(ids_col)).withColumn(
        "decoded_text", decoded_text
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the output of `encode`, plus `decoded_bytes` and the ids packed as `id_bytes`.

    Ids are packed as little-endian uint32, the format that trainers memory-map. Unlike `encode`
    followed by `decode`, this needs one Python worker per task and transfers the ids only once.
    """
    encode_batch = _make_batch_encoder(docs.sparkSession, tokenizer)
    token_table = docs.sparkSession.sparkContext.broadcast(_token_bytes(tokenizer))

    def round_trip_batch(batch: pa.Array) -> list[pa.Array]:
        ids, starts, ends = encode_batch(batch)
        packed_ids = binary_array(
            ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(_list_sizes(ids))
        )
        return [
            ids,
            starts,
            ends,
            _concat_token_bytes(token_table.value, ids),
            packed_ids,
        ]

    added_schema = f"{_ENCODED}, decoded_bytes binary, id_bytes binary"
    return map_texts(select_texts(docs), lambda: round_trip_batch, added_schema)


def _make_batch_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[pa.Array], list[pa.Array]]:
    """Return a function that tasks call to encode a batch of texts into ids, starts and ends."""
    get_encoder = broadcast_encoder(spark, tokenizer)
    token_lengths = pc.binary_length(_token_bytes(tokenizer)).to_numpy()

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        ids, list_offsets = get_encoder().encode(batch)
        starts, ends = _offsets(batch, token_lengths[ids], list_offsets)
        return [list_array(values, list_offsets) for values in (ids, starts, ends)]

    return encode_batch


def _concat_token_bytes(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_range = (flat_ids >= 0) & (flat_ids < len(tokens))
    data, offsets = raw_bytes(
        tokens.take(np.where(in_range, flat_ids, len(tokens) - 1))
    )
    return binary_array(data, offsets[sizes_to_offsets(_list_sizes(id_lists))])


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table. Unused ids and one extra final entry map to U+FFFD."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_characters())}
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    bytes_by_id |= {
        token_id: token.content.encode() for token_id, token in added_tokens.items()
    }
    tokens = pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )
    return tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())


def _offsets(
    batch: pa.Array, token_lengths: np.ndarray, list_offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute token spans in code points. The tokens must cover their texts' bytes without gaps."""
    data, text_offsets = raw_bytes(batch)
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=cumulative_chars[1:])
    byte_offsets = sizes_to_offsets(token_lengths)
    text_starts = np.repeat(cumulative_chars[text_offsets[:-1]], np.diff(list_offsets))
    return [
        cumulative_chars[1:][byte_offsets[:-1]] - 1 - text_starts,
        cumulative_chars[byte_offsets[1:]] - text_starts,
    ]


def _list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()

"""Tokenize Arrow string arrays with the `tokenizers` library.

Texts are split into fragments, roughly words, at boundaries that no token can span. Results are
cached per worker, so the library only encodes the distinct fragments (under 10% of the total) and
never a whole long text.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmart.llm.batches import (
    BATCH_BYTES,
    slices_within_budget,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    to_strings,
)

# The flattened token ids of a batch of fragments, and the token count of each fragment.
Encoded = tuple[np.ndarray, np.ndarray]

# An encoder clears its fragment cache at this many tokens (about 150 MB).
MAX_REMEMBERED_TOKENS = 3_000_000

# Limit the input per tokenizer call, since the result takes about 1 KB per fragment.
_BYTES_PER_CALL = 16 << 10

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_PLAIN_WORD = r"^ \pL+$"

# The character that byte-level tokenizers use to represent a space.
_SPACE_BYTE = "Ġ"

_PROBE_TEXT = "It's one, two...  3.5 \n\n'll É.\n(x)\n\t y  z  <s> 東京。\nend. "


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return a file's path in `folder`, which defaults to the TOKENIZER_DIR env variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer (sized by its vocabulary) and return an encoder getter for tasks."""
    broadcast = spark.sparkContext.broadcast(_BroadcastTokenizer(tokenizer.to_str()))
    return lambda: broadcast.value.encoder


@dataclass
class _BroadcastTokenizer:
    """A serialized tokenizer. Workers reuse broadcasts, so the encoder's cache outlives a task."""

    description: str

    @cached_property
    def encoder(self) -> "Encoder":
        return Encoder(Tokenizer.from_str(self.description))


class Encoder:
    """Encodes whole texts as token ids, without added special tokens, truncation or padding.

    Splitting is safe for tokenizers that split before whitespace and after letters, as byte-level
    and word-level BPE do. It is disabled if it changes the token ids of a probe text.
    """

    def __init__(self, tokenizer: Tokenizer, batch_bytes: int = BATCH_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._batch_bytes = batch_bytes
        self._opens_word, self._closes_word = _word_boundary_flags(tokenizer)
        self._forget()
        self._may_cut = True
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        data, splits, text_offsets = self._fragments(texts)
        ids = [self._ids[:0]]
        sizes = np.zeros(len(splits) - 1, np.int64)
        for span, slots in self._look_up(data, splits):
            sizes[span] = self._bounds[slots + 1] - self._bounds[slots]
            ids.append(self._ids[concat_ranges(self._bounds[slots], sizes[span])])
        return np.concatenate(ids), sizes_to_offsets(sizes)[text_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without building its token id array."""
        data, splits, text_offsets = self._fragments(texts)
        sizes = np.zeros(len(splits) - 1, np.int64)
        for span, slots in self._look_up(data, splits):
            sizes[span] = self._bounds[slots + 1] - self._bounds[slots]
        return np.diff(sizes_to_offsets(sizes)[text_offsets])

    def _fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the raw bytes, the fragments' byte offsets and the texts' fragment offsets."""
        data, byte_offsets = raw_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[byte_offsets] = True
        if self._may_cut:
            is_split[safe_split_offsets(data)] = True
        splits = np.flatnonzero(is_split)
        return data, splits, np.searchsorted(splits, byte_offsets)

    def _look_up(
        self, data: np.ndarray, splits: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield byte-limited fragment batches and their cache slots, valid until the next batch."""
        for span in slices_within_budget(np.diff(splits), self._batch_bytes):
            if len(self._ids) + len(self._slots) > MAX_REMEMBERED_TOKENS:
                self._forget()
            dict_array = binary_array(
                data, splits[span.start : span.stop + 1]
            ).dictionary_encode()
            distinct = dict_array.dictionary.view(pa.string())
            cached_slots = map(self._slots.get, to_strings(distinct), repeat(-1))
            slots = np.fromiter(cached_slots, np.int64, len(distinct))
            misses = np.flatnonzero(slots < 0)
            is_word = np.asarray(
                pc.match_substring_regex(distinct.take(misses), _PLAIN_WORD)
            )
            for indices, encode in (
                (misses[is_word], self._in_one_text),
                (misses[~is_word], self._apart),
            ):
                slots[indices] = self._learn(to_strings(distinct.take(indices)), encode)
            yield span, slots[dict_array.indices.to_numpy()]

    def _learn(
        self, fragments: list[str], encode: Callable[[list[str]], Encoded]
    ) -> np.ndarray:
        ids, sizes = [self._ids], [self._bounds[:0]]
        for span in slices_within_budget(
            np.fromiter(map(len, fragments), np.int64), _BYTES_PER_CALL
        ):
            batch_ids, batch_sizes = encode(fragments[span])
            ids.append(batch_ids)
            sizes.append(batch_sizes)
        slots = np.arange(len(self._slots), len(self._slots) + len(fragments))
        self._slots.update(zip(fragments, slots.tolist()))
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.concatenate(sizes).cumsum()
        )
        self._ids = np.concatenate(ids)
        return slots

    def _apart(self, fragments: list[str]) -> Encoded:
        results = self._tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        ids = [result.ids for result in results]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    def _in_one_text(self, words: list[str]) -> Encoded:
        """Encode words as one concatenated string, which is twice as fast as `_apart`.

        Falls back to `_apart` unless the tokens mark exactly one boundary per word.
        """
        ids, _ = self._apart(["".join(words)])
        is_boundary = np.append(self._opens_word[ids], True) | np.append(
            True, self._closes_word[ids]
        )
        sizes = np.diff(np.flatnonzero(is_boundary))
        return (
            (ids, sizes)
            if self._may_cut and len(sizes) == len(words)
            else self._apart(words)
        )

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)


def _word_boundary_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return two flags per token id: whether it starts with a space and whether it ends a word."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    flags = np.zeros((2, max(vocabulary.values()) + 1), bool)
    flags[
        0, [id_ for token, id_ in vocabulary.items() if token.startswith(_SPACE_BYTE)]
    ] = True
    flags[
        1,
        [id_ for token, id_ in vocabulary.items() if suffix and token.endswith(suffix)],
    ] = True
    return flags


def safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where a whitespace run starts or a comma or period ends a word."""
    before, after = data[:-1], data[1:]
    is_space = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    is_punct = (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    splits = np.flatnonzero(is_space | is_punct) + 1

    non_ascii = np.flatnonzero(data[splits - 1] >= 0x80)
    tail = [
        data.take(splits[non_ascii] - lag, mode="clip").astype(np.int32)
        for lag in (3, 2, 1)
    ]
    suffix = tail[0] << 16 | tail[1] << 8 | tail[2]
    spaces = [
        int.from_bytes(chr(code_point).encode(), "big")
        for code_point in _UNICODE_SPACES
    ]
    return np.delete(
        splits, non_ascii[np.isin(suffix, spaces) | np.isin(suffix & 0xFFFF, spaces)]
    )

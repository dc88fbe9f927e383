"""Text normalization, feature hashing and SimHash helpers for Python workers."""

import re
import string
import unicodedata
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import sizes_to_offsets, parent_indices, concat_ranges

_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Latin-1, general and East Asian punctuation; then kana and ideographs, written without spaces.
_UNICODE_PUNCTUATION = "¡«·»¿‐-⁞、-〠"
_CJK_RANGES = "぀-ヿ㐀-鿿"
_PUNCTUATION_OR_CJK = re.compile(f"[{_UNICODE_PUNCTUATION}{_CJK_RANGES}]")

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def normalize_to_bytes(text: str) -> bytes:
    """Return case-folded UTF-8 with punctuation replaced by spaces.

    Each CJK character becomes a separate word. Line breaks are preserved.
    """
    if not text.isascii():
        text = _PUNCTUATION_OR_CJK.sub(
            _replace_punctuation_or_pad_cjk, unicodedata.normalize("NFKC", text)
        )
    return text.casefold().encode().translate(_ASCII_PUNCTUATION_TO_SPACE)


def hash_features(features: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, features), np.uint64)


def shingles(words: list[bytes], size: int) -> Iterable[bytes]:
    """Return every sequence of `size` consecutive words, joined by spaces."""
    return map(b" ".join, zip(*(words[offset:] for offset in range(size))))


def rehash(hashes: np.ndarray) -> np.ndarray:
    """Derive independent hashes by applying one step of the SplitMix64 generator."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each segment's hashes, or 0 for an empty segment."""
    is_majority = bit_counts(hashes, sizes) > sizes[:, None] // 2
    return np.packbits(is_majority, bitorder="little").view("<u8")


def bit_counts(
    hashes: np.ndarray, sizes: np.ndarray, bits_per_byte: int = 8
) -> np.ndarray:
    """Count how often each byte's lowest `bits_per_byte` bits are set, per segment of hashes.

    Each 64-bit sum packs eight one-byte counters, so hashes are summed in chunks of at most 255.
    """
    num_chunks = -(-sizes // 255)
    chunk_indices = concat_ranges(np.zeros_like(num_chunks), num_chunks)
    starts = np.repeat(sizes_to_offsets(sizes)[:-1], num_chunks) + 255 * chunk_indices
    counts = np.empty((len(starts), 8, bits_per_byte), np.uint8)
    for bit in range(bits_per_byte):
        sums = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOWEST_BIT_OF_EACH_BYTE, starts
        )
        counts[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = counts.reshape(-1, 8 * bits_per_byte)
    totals = np.zeros((len(sizes), 8 * bits_per_byte), np.int32)
    segment_ids = parent_indices(sizes_to_offsets(num_chunks))
    totals[sizes > 0] = counts[chunk_indices == 0]
    np.add.at(totals, segment_ids[chunk_indices > 0], counts[chunk_indices > 0])
    return totals


def _replace_punctuation_or_pad_cjk(match: re.Match) -> str:
    return f" {match[0]} " if match[0] >= _CJK_RANGES[0] else " "

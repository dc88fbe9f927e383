"""Line sketches built from character n-grams, so that an edit only affects nearby features.

Lines are sketched in independent hash rounds. Each round gives a line several locality-sensitive
hash (LSH) bands to use as join keys, and a SimHash to filter out false positives. As in MinHash, a
band combines the minimum n-gram hash from each half or third of the line. The probability that it
matches therefore depends on the fraction of the line edited, not on the number of edits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.batches import slices_within_budget, sizes_to_offsets
from starmart.llm.words import rehash

CHECK_BITS = 256

_MIN_BLOCKS = 8
_GOLDEN_RATIO = (1 + 5**0.5) / 2

# Sketching scans a batch's characters many times, so they should fit in the CPU cache.
_CHARACTERS_PER_BATCH = 64 << 10


class Sketches(NamedTuple):
    """Sketches of the lines at `rows`, all in the same length bucket.

    LSH bands (`blocks`) and SimHashes (`checks`) are computed on demand.
    """

    rows: np.ndarray
    rings: "_Rings"
    salts: np.ndarray
    parts: int
    block_width: int
    check_width: int

    def blocks(self) -> np.ndarray:
        return self.rings.blocks(self.block_width, self.parts, self.salts)

    def checks(self) -> np.ndarray:
        return self.rings.simhashes(self.check_width, self.salts[:1].astype(np.uint32))


def sketch_lines(lines: list[str], hash_round: int) -> Iterator[Sketches]:
    """Yield sketches grouped by length bucket. All lines must be non-empty.

    A length bucket is log2 of the length, rounded at a threshold that varies by hash round. No
    length is a boundary in every round, so lines of similar length share a bucket in most rounds.

    Short n-grams are common to all long lines, so the n-gram size grows with length. Larger n-grams
    are more likely to be changed by an edit, which is offset by using more bands.
    """
    offset = hash_round * _GOLDEN_RATIO % 1
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    length_buckets = np.floor(np.log2(lengths) + offset).astype(int)
    for bucket in np.unique(length_buckets).tolist():
        rows, log_length = (
            np.flatnonzero(length_buckets == bucket),
            bucket + 0.5 - offset,
        )
        num_parts, ngram_size = (
            (3, int(0.8 * log_length + 0.4))
            if hash_round % 2
            else (2, int(log_length + 1.5))
        )
        simhash_ngram_size = max(1, int(0.6 * log_length + 0.5))
        num_bands = max(_MIN_BLOCKS, int(2 ** (log_length / 2 - 1)))
        salts = rehash(
            np.arange(num_bands, dtype=np.uint64)
            + np.uint64(hash_round << 40 | bucket << 32)
        )
        for span in slices_within_budget(lengths[rows], _CHARACTERS_PER_BATCH):
            circular_lines = _Rings(
                [lines[row] for row in rows[span].tolist()],
                max(ngram_size, simhash_ngram_size),
            )
            yield Sketches(
                rows[span],
                circular_lines,
                salts,
                num_parts,
                max(ngram_size, 1),
                simhash_ngram_size,
            )


def may_be_similar(
    left: np.ndarray, right: np.ndarray, shared_fraction: np.ndarray
) -> np.ndarray:
    """Check if SimHash pairs are within the Hamming distance expected for this n-gram overlap."""
    distance, left_popcount, right_popcount = (
        sum(np.bitwise_count(bits).T.astype(int))
        for bits in (left ^ right, left, right)
    )
    random_distance = (
        left_popcount + right_popcount - 2 * left_popcount * right_popcount / CHECK_BITS
    )
    # Very short lines set so few bits that a two-bit difference is noise.
    return distance <= random_distance * np.arccos(shared_fraction) / (np.pi / 2) + 2


class _Rings:
    """Lines enclosed in line feeds and circularly padded by `overlap`, so n-grams wrap around."""

    def __init__(self, lines: list[str], overlap: int):
        delimited = [f"\n{line}\n" for line in lines]
        padded_text = "".join(
            [line + (line * (overlap // len(line) + 1))[:overlap] for line in delimited]
        )
        self.characters = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        self.sizes = np.fromiter(map(len, delimited), np.int64, len(delimited))
        self.bounds = sizes_to_offsets(self.sizes + overlap)
        self.overlap = overlap

    def blocks(self, ngram_size: int, num_parts: int, salts: np.ndarray) -> np.ndarray:
        """Return one LSH band per line and salt, combining the MinHash of each part of the line."""
        ngram_hashes = self._runs(ngram_size)
        part_offsets = (
            self.bounds[:-1, None]
            + np.outer(self.sizes, range(num_parts + 1)) // num_parts
        ).ravel()
        multipliers = (salts >> 32).astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(ngram_hashes * multiplier, part_offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        bands = salts
        for part in range(num_parts):
            bands = rehash(bands + minhashes[part :: num_parts + 1])
        return bands

    def simhashes(self, ngram_size: int, salt: np.ndarray) -> np.ndarray:
        """Compute SimHashes with sparse hyperplanes: each distinct n-gram affects only one bit."""
        keyed_hashes = np.repeat(
            np.arange(len(self.sizes)) << 32, self.sizes + self.overlap
        )
        keyed_hashes |= self._runs(ngram_size) * (salt | 1)
        keyed_hashes[self.bounds[1:, None] - 1 - np.arange(self.overlap)] = -1
        keyed_hashes.sort()
        keyed_hashes = keyed_hashes[1:][keyed_hashes[1:] != keyed_hashes[:-1]]
        num_bits = len(self.sizes) * CHECK_BITS
        bit_weights = np.bincount(
            keyed_hashes * CHECK_BITS >> 32, keyed_hashes.astype(np.int16), num_bits
        )
        return np.packbits(bit_weights > 0).view(np.uint64).reshape(len(self.sizes), -1)

    def _runs(self, ngram_size: int) -> np.ndarray:
        """Hash the character n-gram starting at each position."""
        hashes = np.ones_like(self.characters)
        for shift in range(ngram_size):
            hashes[: len(hashes) - shift] ^= self.characters[shift:]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        return hashes

"""Quartile digests: locality-sensitive fingerprints that are similar for similar texts.

Based on Oliver et al., "TLSH: A Locality Sensitive Hash" (2013), but with twice as many buckets and
an arithmetic hash, so these digests are not comparable with TLSH digests.

A digest is 68 bytes, hex-encoded: a two-byte checksum, the logarithm of the length, two quartile
ratios, and two bits per bucket that encode the quartile of its count.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, unhex

from starmart.llm.batches import binary_array, raw_bytes, ship_library
from starmart.llm.documents import text

BUCKETS = 256

# Unrelated texts of equal length score about 400; a 20x length difference adds as much again.
MAX_DIGEST_DISTANCE = 800

_WINDOW = 5
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + BUCKETS // 4
_CHUNK_BYTES = 1 << 16
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)

# Odd multipliers of a multiply-shift hash: one per byte of a triplet, and one for its offset pattern.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column with the `digest` of `text`. Requires no shuffle.

    Rows are hashed independently, so duplicates, null ids, empty input and all other columns pass
    through. Equal texts have equal fingerprints, and a null text is treated as empty.
    """
    return docs.withColumn("fingerprint", digest(text()))


def digest(content: Column) -> Column:
    """Compute the digest of an entire text of any length. A null text is treated as empty."""
    ship_library(SparkSession.active())
    data = coalesce(content.cast("binary"), lit(b""))
    return lower(F.hex(arrow_udf(_compute_digests, "binary")(data)))


def digest_distance(first: Column, second: Column) -> Column:
    """Return the distance from 0 (equal) to `MAX_DIGEST_DISTANCE`, or null if either digest is null."""
    ship_library(SparkSession.active())
    return arrow_udf(_compute_distances, "int")(unhex(first), unhex(second))


def digest_similarity(first: Column, second: Column) -> Column:
    """Rescale `digest_distance` to a similarity between 0 and 1, where 1 means equal."""
    return 1 - digest_distance(first, second) / MAX_DIGEST_DISTANCE


def bucket_counts(data: np.ndarray) -> np.ndarray:
    """Count triplets per hash bucket: each byte with two of the next four, zero-padded at the end."""
    counts = np.zeros(BUCKETS, np.int64)
    triplet_offsets = list(combinations(range(1, _WINDOW), 2))
    for start in range(0, len(data), _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, len(data) - start)
        chunk = np.zeros(size + _WINDOW - 1, np.uint32)
        chunk[: len(data) - start] = data[start : start + len(chunk)]
        first, second, third = chunk * _FACTORS[:3, None]
        hashes = (
            first[:size]
            + np.arange(len(triplet_offsets), dtype=np.uint32)[:, None] * _FACTORS[3]
        )
        for row, (middle, last) in zip(hashes, triplet_offsets):
            row += second[middle : middle + size]
            row += third[last : last + size]
        counts += np.bincount(hashes.ravel() >> 24, minlength=BUCKETS)
    return counts


def _compute_digests(contents: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(contents)
    digests = np.zeros((len(contents), _DIGEST_BYTES), np.uint8)
    counts = np.zeros((len(contents), BUCKETS), np.int64)
    for row in range(len(contents)):
        row_bytes = data[offsets[row] : offsets[row + 1]]
        counts[row] = bucket_counts(row_bytes)
        digests[row, :3] = (
            *divmod(zlib.crc32(row_bytes) & 0xFFFF, 256),
            math.log(len(row_bytes) + 1, 1.1),
        )

    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests[:, 3] = ratios[:, 0] << 4 | ratios[:, 1]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    digests[:, _HEADER_BYTES:] = codes.reshape(len(codes), BUCKETS // 4, 4) @ (
        1 << _CODE_SHIFTS
    )
    return binary_array(digests.ravel(), np.arange(len(contents) + 1) * _DIGEST_BYTES)


def _compute_distances(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    """Score digest pairs. A length, ratio or bucket off by one adds 1; larger differences add far more."""
    first = _as_matrix(firsts)
    second = _as_matrix(seconds)
    score = (first[:, :2] != second[:, :2]).any(axis=1).astype(np.int32)
    for column, shift, mask in ((2, 0, 255), (3, 4, 15), (3, 0, 15)):
        diff = np.abs(
            (first[:, column] >> shift & mask) - (second[:, column] >> shift & mask)
        )
        score += np.where(diff > 1, 12 * (diff - 1), diff)
    for shift in _CODE_SHIFTS:
        diff = np.abs((first >> shift & 3) - (second >> shift & 3))[:, _HEADER_BYTES:]
        score += np.where(diff == 3, 6, diff).sum(axis=1, dtype=np.int32)
    null_mask = np.asarray(firsts.is_null()) | np.asarray(seconds.is_null())
    return pa.array(np.minimum(score, MAX_DIGEST_DISTANCE), mask=null_mask)


def _as_matrix(digests: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(digests.fill_null(bytes(_DIGEST_BYTES)))
    if (np.diff(offsets) != _DIGEST_BYTES).any():
        raise ValueError(f"a digest has {2 * _DIGEST_BYTES} hex digits")
    return data.reshape(-1, _DIGEST_BYTES).astype(np.int16)

"""Find bucket collisions in a large set of postings where most buckets are singletons.

Postings are shuffled as packed binary blobs, 16 bytes per posting and one blob per bucket shard.
Shuffling them as individual rows would take several times the disk space and runtime.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    raw_bytes,
    record_batch,
)
from starmart.llm.words import rehash

# Arrays of int64 with one (node, bucket) row per posting.
Postings = Iterator[np.ndarray]

_POSTINGS_PER_BATCH = 250_000


def find_colliding_postings(
    df: DataFrame, build_postings: Callable[[Batches], Postings], num_shards: int
) -> DataFrame:
    """Return the `node` and `bucket` of each posting from `df` that shares its bucket.

    A task holds one shard in memory at a time. Hot buckets are spread across shards.
    """

    def pack_postings(batches: Batches) -> Batches:
        for postings in _batch_postings(build_postings(batches)):
            yield from _shard_postings(postings, num_shards)

    packed = map_batches(df, pack_postings, "shard long, postings binary")
    return packed.groupBy("shard").applyInArrow(
        _filter_colliding_postings, "node long, bucket long"
    )


def _batch_postings(postings: Postings) -> Postings:
    buffer, num_buffered = [], 0
    for chunk in postings:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= _POSTINGS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _shard_postings(postings: np.ndarray, num_shards: int) -> Batches:
    """Hash-partition postings by bucket and pack them into one blob per shard.

    Two postings per bucket are enough to detect a collision. The rest are known collisions and go
    to an overflow shard with a negative id.
    """
    keys = rehash(postings[:, 1].view(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    postings = postings.take(order, axis=0)
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[2:] = keys[2:] == keys[:-2]
    shard_ids, starts = np.unique(
        (keys[~is_overflow] >> 32) * num_shards >> 32, return_index=True
    )
    packed = postings.compress(~is_overflow, axis=0).ravel()
    offsets = np.append(2 * starts, len(packed))
    yield record_batch(shard_ids.astype(np.int64), binary_array(packed, offsets))
    if is_overflow.any():
        packed = postings[is_overflow].ravel()
        offsets = np.array([0, len(packed)])
        yield record_batch(-1 - packed[:1] % num_shards, binary_array(packed, offsets))


def _filter_colliding_postings(parcels: pa.Table) -> pa.Table:
    packed = np.concatenate(
        [raw_bytes(chunk)[0] for chunk in parcels["postings"].chunks]
    )
    postings = packed.view(np.int64).reshape(-1, 2)
    if parcels["shard"][0].as_py() >= 0:
        postings = postings.take(np.argsort(postings[:, 1]), axis=0)
        matches_next = postings[:-1, 1] == postings[1:, 1]
        postings = postings[
            np.append(matches_next, False) | np.append(False, matches_next)
        ]
    return pa.table({"node": postings[:, 0], "bucket": postings[:, 1]})

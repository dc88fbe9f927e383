"""Utilities for running Python functions over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2 << 20


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Run `mapInArrow`, first shipping this library so executors don't need it installed."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    make_transform: Callable[[], Callable[[pa.Array], Iterable]],
    added_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the `text` column with the columns in `added_schema`, one output row per input row.

    Each task calls `make_transform` once to get the function that maps texts to the new columns.
    """
    passthrough_schema = df.drop("text").schema

    def process_batches(batches: Batches) -> Batches:
        transform = make_transform()
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield record_batch(
                *batch.select(passthrough_schema.names).columns,
                *transform(batch["text"]),
            )

    return map_batches(
        df, process_batches, f"{passthrough_schema.toDDL()}, {added_schema}"
    )


def record_batch(*columns) -> pa.RecordBatch:
    """Build a record batch with placeholder names, since Spark matches columns by position."""
    return pa.record_batch(list(columns), names=[str(i) for i in range(len(columns))])


def rebatch_by_bytes(
    batches: Batches, max_bytes: int = BATCH_BYTES, column: str = "text"
) -> Batches:
    """Split batches to at most `max_bytes` of `column` each; a larger row gets its own batch."""
    for batch in batches:
        for row_slice in slices_within_budget(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size fits `budget`; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_strings(values: pa.Array) -> list[str]:
    """Convert to a list like `to_pylist`, without creating an Arrow scalar for every value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one entry per segment of `values`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip this library into the shared scratch folder and add it to the executors' Python path."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [("starmart", resources.files("starmart"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    folder = scratch_folder(spark, "code")
    target = folder / f"{folder.uri.rpartition('/')[2]}.zip"
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)

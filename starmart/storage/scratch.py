"""Store intermediate results in the cluster's shared checkpoint folder.

Data written there survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Id and amount columns are about a third smaller with this codec than with Snappy.
COMPACT_CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise StarmartError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_root = Location(spark, tempfile.gettempdir())
        root = temp_root.make_temporary_folder(f"starmart-{uuid.uuid4().hex}").uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty shared folder that is deleted when the application exits."""
    root = Location(spark, checkpoint_root(spark))
    return root.make_temporary_folder(f"starmart-{purpose}-{uuid.uuid4().hex}")


def passing_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager that creates an empty shared folder and deletes it on exit."""
    return Location(spark, checkpoint_root(spark)).passing_folder(
        f"starmart-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, below: Location | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and avoid recomputation.

    The data lasts as long as its parent folder `below`, which defaults to a new scratch folder.
    Unlike `checkpoint()`, Parquet allows column pruning and gives the optimizer accurate size
    statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = (
        below / uuid.uuid4().hex if below else scratch_folder(spark, "rows") / "data"
    )
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize with higher compression, for fact table copies where size outweighs speed."""
    folder = scratch_folder(rows.sparkSession, "rows") / "data"
    rows.write.parquet(folder.uri, compression=COMPACT_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

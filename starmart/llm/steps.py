"""Materialize intermediate results of long-running jobs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starmart.storage.files import Location
from starmart.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_free_shuffle(
    df: DataFrame, parent_dir: Location | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark delete its upstream shuffle files.

    These files are never read again, but would otherwise fill the executors' disks until garbage
    collection triggers their cleanup.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, parent_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle_in_turns(
    step: Callable[[Column], DataFrame],
    key: str,
    n_buckets: int,
    parent_dir: Location | None = None,
) -> DataFrame:
    """Materialize `step` one hash bucket of `key` at a time and union the results.

    `step` receives the bucket's filter predicate and must process each key independently. Only one
    bucket's shuffle files are on disk at a time.
    """
    bucket = pmod(xxhash64(key), lit(n_buckets))
    dfs = [
        materialize_and_free_shuffle(step(bucket == i), parent_dir)
        for i in range(n_buckets)
    ]
    return reduce(DataFrame.unionByName, dfs)

"""Spark session helpers.

Jobs run on the session provided by the caller. All timestamps are timezone-naive, so results do not
depend on the session time zone.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Batch loads run many similar plans and streams repeat the same ones, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 * 2**20


def build_session(
    app_name: str = "tillworks", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Master, memory and partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions produced by a shuffle with no explicit partition count."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with zstd, unless the session already has a codec configured."""
    return default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"})


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that a task can sort a decompressed split in memory."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= _SMALL_SPLIT_BYTES
    ):
        yield
        return
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so none can write after a rollback.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

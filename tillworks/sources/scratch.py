"""Intermediate tables in the cluster's shared directory.

Materializing a result to storage computes it once, truncates its lineage, protects it against executor
loss and gives the optimizer accurate size statistics.
"""

import os
from collections.abc import Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import default_settings
from tillworks.sources.files import FileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "TILLWORKS_WORK_DIR"

# Shuffle files are not needed once a table is staged, but would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to the ``TILLWORKS_WORK_DIR`` environment
    variable, then to a subdirectory of ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return (
        os.environ.get(WORK_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tillworks"
    )


class ScratchDir:
    """A private directory for intermediate tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        parent_dir = get_shared_dir(spark)
        self._spark = spark
        self._folder = FileSystem(spark, parent_dir).temporary_folder(
            parent_dir, "scratch"
        )

    def new_location(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder.location}/{uuid4().hex}"

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Eagerly write a DataFrame to Parquet and read it back."""
        location = self.new_location()
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


def stage(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that a lazy result depends on. Its files are kept until the application exits."""
    return ScratchDir(df.sparkSession).stage(df)

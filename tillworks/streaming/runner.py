"""Write a stream to a warehouse with exactly-once semantics.

Spark replays an interrupted micro-batch from its checkpoint. The warehouse commits each batch ID
atomically with its tables, so a replay of an already committed batch is detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import TABLE_SCHEMAS, to_ddl
from tillworks.session import default_settings
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse

# Per-line state outgrows the heap, so use the RocksDB state store with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without ``every`` (e.g. ``"1 minute"``), the stream processes available data and stops."""

    files_per_batch: int = 1000
    every: str | None = None


def read_table_stream(
    spark: SparkSession, source: str, table: str, pace: Pace
) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # Use a glob pattern so that the path matches either a single file or a directory.
    return reader.parquet(f"{source}/{{{table}.parquet}}")


def run_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, ScratchDir], None],
    pace: Pace,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``preprocess`` to each micro-batch, stage the result, and run ``process_batch`` in one transaction.

    Staging evaluates the stateful operators once, however often ``process_batch`` reads the rows. Rerunning
    with the same warehouse and name resumes from the checkpoint.
    """
    spark = warehouse.spark
    last_batch_property = f"{name}.last_batch"
    checkpoint = f"{warehouse.folder}/_streams/{name}"
    if last_batch_property in warehouse.marks and not warehouse.files.exists(
        checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so the stream cannot tell what it has already taken in"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            staged = scratch.stage(preprocess(batch_df))
            if batch_id > warehouse.marks.get(last_batch_property, -1):
                with warehouse.transaction():
                    process_batch(staged, scratch)
                    warehouse.marks[last_batch_property] = batch_id

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

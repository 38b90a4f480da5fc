"""Warehouse maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.frames import create_literal_df
from tillworks.sources.warehouse import Warehouse


def table_folders(spark: SparkSession, source: str) -> DataFrame:
    """List each table's current Parquet directories, for tools that read them directly."""
    warehouse = Warehouse(spark, source)
    rows = [
        {"table": table, "folder": path}
        for table in warehouse.tables()
        for path in warehouse.locations(table)
    ]
    return create_literal_df(spark, rows, {"table": "string", "folder": "string"})


def superseded_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the directories no longer referenced by any table, for a retention policy to delete.

    This includes directories written by running jobs, so only delete those older than the longest job duration.
    """
    rows = [{"folder": path} for path in Warehouse(spark, source).superseded_folders()]
    return create_literal_df(spark, rows, {"folder": "string"})


def compact_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compact unpartitioned tables fragmented by repeated appends, then list the table directories."""
    warehouse = Warehouse(spark, source)
    with warehouse.transaction():
        for table in warehouse.tables():
            if not any(warehouse.partitions(table)):
                warehouse.compact(table)
    return table_folders(spark, source)

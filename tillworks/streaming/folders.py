"""Incremental table writes that keep each micro-batch's write volume proportional to its changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tillworks.session import get_shuffle_partitions
from tillworks.sources.warehouse import PartitionFilter, Warehouse

FOLDER = "folder"

# Fan-in for tiered log compaction: this many writes at one level are merged into one write at the next.
MERGED_WRITES = 8


def append_to_log(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append ``merge(df)`` to a log table and return the written rows.

    The latest writes are periodically compacted with ``merge``. After n micro-batches about log n writes remain,
    and each row has been rewritten about log n times.
    """
    written = warehouse.append(table, merge(df), partition_by)
    append_count = warehouse.marks[f"{table}.appends"] = (
        warehouse.marks.get(f"{table}.appends", 0) + 1
    )
    writes_to_compact = 1
    while append_count % MERGED_WRITES == 0:
        append_count = append_count // MERGED_WRITES
        writes_to_compact = writes_to_compact + MERGED_WRITES - 1
    if writes_to_compact > 1:
        warehouse.rewrite_latest(table, writes_to_compact, merge, partition_by)
    return written


def append_partitioned(
    warehouse: Warehouse, table: str, df: DataFrame, folder: Column, *sort_columns: str
) -> None:
    """Append rows to a log partitioned by ``folder``. Large partitions are split across tasks by ``sort_columns``."""

    def repartition_and_sort(log_df: DataFrame) -> DataFrame:
        repartitioned = log_df.repartitionByRange(
            get_shuffle_partitions(warehouse.spark), FOLDER, *sort_columns
        )
        return repartitioned.sortWithinPartitions(FOLDER, *sort_columns)

    append_to_log(
        warehouse, table, df.withColumn(FOLDER, folder), repartition_and_sort, [FOLDER]
    )


def affected_partition_filter(changes: DataFrame, folder: Column) -> PartitionFilter:
    """Return a filter for the partitions affected by ``changes``; ``folder`` is the integer partition expression."""
    affected_partitions = {
        row[0] for row in changes.select(folder).distinct().collect()
    }
    return lambda partition: int(partition[FOLDER]) in affected_partitions


def overwrite_partitions(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    folder: Column,
    partition_filter: PartitionFilter,
) -> None:
    """Overwrite the partitions matching ``partition_filter`` with ``df``."""
    warehouse.replace(
        table,
        df.withColumn(FOLDER, folder).hint("rebalance", FOLDER),
        [FOLDER],
        partition_filter,
    )

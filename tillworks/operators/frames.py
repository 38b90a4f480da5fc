"""Helpers for building DataFrames and collecting their metrics."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import to_ddl
from tillworks.session import get_shuffle_partitions


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Hash-partition by ``keys`` into the shuffle partition count or ``at_least``, whichever is greater.

    Use before a step that multiplies rows. Without an explicit count, adaptive query execution would
    coalesce the partitions while they are still small.
    """
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), at_least), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed.

    The cache is materialized eagerly, because only then can later query plans rely on its partitioning.
    """
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


def explode_records(*records: dict[str, Any]) -> Column:
    """Return a generator column that expands each input row into one row per record of expressions or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, records: list[dict[str, Any]], columns: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from driver-side records, such as log entries. Missing fields are null."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` during the write, avoiding a second pass.

    Apply it after the last shuffle: only there does Spark count a retried task exactly once.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(aggregates)), observation

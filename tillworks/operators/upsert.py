"""Upserts into keyed tables and surrogate key assignment."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import get_shuffle_partitions

# ``monotonically_increasing_id`` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    update_columns: Collection[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df``, which must have one row per key, into ``existing_df`` and add an ``action`` column.

    New keys are ``inserted``, with null for columns missing from ``incoming_df``. Matched keys are ``updated``
    in ``update_columns`` only, or ``kept`` if that is empty. All other rows are ``kept``.
    The ``offered`` column indicates whether the key is present in ``incoming_df``.
    """
    old = existing_df.alias("old")
    new = incoming_df.alias("new")
    is_existing = F.col(f"old.{key}").isNotNull()
    is_incoming = F.col(f"new.{key}").isNotNull()

    def merge_column(name: str) -> Column:
        if name not in incoming_df.columns:
            return F.col(f"old.{name}")
        use_incoming = is_incoming if name in update_columns else ~is_existing
        return (
            F.when(use_incoming, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    action = (
        F.when(~is_existing, "inserted")
        .when(is_incoming & F.lit(bool(update_columns)), "updated")
        .otherwise("kept")
    )
    joined_df = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    return joined_df.select(
        *map(merge_column, existing_df.columns),
        action.alias("action"),
        is_incoming.alias("offered"),
    )


def assign_surrogate_keys(
    shuffled_df: DataFrame, id_column: str, last_id: int, num_partitions: int = 1
) -> DataFrame:
    """Assign a unique id above ``last_id`` to each row that lacks one, without a count or a sort.

    With P shuffle partitions, partition p uses offsets p, p + P, p + 2P and so on; ids may have gaps.
    Apply this between the last shuffle and the write, so that a retried task renumbers only its own file.
    Pass ``num_partitions`` if that shuffle has more partitions than the session setting.
    """
    stride = max(get_shuffle_partitions(shuffled_df.sparkSession), num_partitions)
    partition_id = F.spark_partition_id()
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    new_id = F.when(
        partition_id < stride, position * stride + partition_id + last_id + 1
    ).otherwise(F.raise_error("ids need rows that were just shuffled"))
    return shuffled_df.withColumn(
        id_column,
        F.coalesce(id_column, new_id) if id_column in shuffled_df.columns else new_id,
    )

"""Skew-resistant many-to-one joins."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import ScratchDir

PIECE = "_piece"

# Fractions of the mean shuffle partition size: the hot key threshold and the maximum size of a salt bucket.
_HOT_LOAD = 1 / 2
_PIECE_LOAD = 1 / 16

# Hot key detection affects only how work is distributed, never the result, so a small sample is enough.
_COUNTED_SHARE = 0.02

# Separating frequent keys from rare ones needs a larger sample. The row size estimates broadcast bytes per key.
_RANKED_SHARE = 0.2
_KEY_ROW_BYTES = 32


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    keys_from: "DataFrame | HotKeys | None" = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (``inner``, ``left``, ``left_semi`` or ``left_anti``).

    A table within the session's broadcast threshold is broadcast. A larger one uses a shuffle join with
    the hot keys salted. Detecting them takes a pass over ``df``, or over ``keys_from``, a cheaper
    DataFrame with the same keys. Pass a :class:`HotKeys` to share that pass between several joins.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    if not isinstance(keys_from, HotKeys):
        keys_from = HotKeys(df if keys_from is None else keys_from, key)
    salt = keys_from.salt(key)
    return salt.join(salt.deal(df, spread_by), table, how)


def lookup_join_hot_keys(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    keys_from: "HotKeys | None" = None,
    scratch: ScratchDir | None = None,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`lookup_join` against a narrow table, for input that is cheaper to rescan than to shuffle.

    If the table exceeds the broadcast threshold, as many of the most frequent keys as fit are broadcast. Only
    rows with other keys are shuffled, and hot key detection runs only if those rows may be skewed.
    Finding the frequent keys takes a pass, unless ``ranked`` lists each key of ``df`` with its count as ``uses``.
    """
    max_broadcast_keys = get_broadcast_threshold(df.sparkSession) // _KEY_ROW_BYTES
    if max_broadcast_keys <= 0 or fits_broadcast(table):
        return lookup_join(df, table, key, spread_by=spread_by, keys_from=keys_from)
    if ranked is None:
        ranked = (
            df.select(key)
            .sample(_RANKED_SHARE, seed=0)
            .groupBy(key)
            .agg(F.count("*").alias("uses"))
        )
        ranked = (scratch or ScratchDir(df.sparkSession)).stage(ranked)
    frequency = F.col("uses")
    histogram_df = ranked.groupBy(frequency).agg(
        F.count("*").alias("key_count"), F.bool_or(F.isnull(key)).alias("has_null")
    )
    histogram = sorted(histogram_df.collect(), reverse=True)
    cumulative_keys = accumulate(row.key_count for row in histogram)
    frequency_cutoff = next(
        (
            row.uses
            for row, total in zip(histogram, cumulative_keys, strict=True)
            if total > max_broadcast_keys
        ),
        0,
    )
    # Null never matches a broadcast key, so null-key rows are shuffled regardless of their frequency.
    max_shuffled_frequency = max(
        [frequency_cutoff, *(row.uses for row in histogram if row.has_null)]
    )
    mean_partition_rows = sum(
        row.uses * row.key_count for row in histogram
    ) / get_shuffle_partitions(df.sparkSession)
    if max_shuffled_frequency < _HOT_LOAD * mean_partition_rows:
        keys_from = HotKeys(df.limit(0), key)
    frequent_keys = F.broadcast(ranked.where(frequency > frequency_cutoff).select(key))
    frequent_rows = df.join(frequent_keys, key, "left_semi")
    rare_rows = df.join(frequent_keys, key, "left_anti")
    broadcast_joined = frequent_rows.join(
        F.broadcast(table.join(frequent_keys, key, "left_semi")), key, "left"
    )
    return broadcast_joined.unionByName(
        lookup_join(rare_rows, table, key, spread_by=spread_by, keys_from=keys_from)
    )


class HotKeys:
    """Detects key values, including null, that would fill at least half of a mean shuffle partition.

    A column has at most twice as many hot keys as there are partitions. Detection runs lazily on first
    use and covers all key columns in a single pass.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._rows = df
        self._keys = keys

    def found_any(self) -> bool:
        return any(self._loads.values())

    def is_hot(self, key: str) -> Column:
        return _key_hash_in(key, self._loads[key]) if self._loads[key] else F.lit(False)

    def salt(self, key: str) -> "Salt":
        """Allocate salt buckets in proportion to key load, rounded up to a power of four to limit CASE branches."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, load in self._loads[key].items():
            hashes_by_bucket_count[
                4 ** math.ceil(math.log(load / _PIECE_LOAD, 4))
            ].append(key_hash)
        cases = (
            F.when(_key_hash_in(key, hashes), num_buckets)
            for num_buckets, hashes in hashes_by_bucket_count.items()
        )
        return Salt(key, F.coalesce(*cases, F.lit(1)).cast("bigint"))

    @cached_property
    def _loads(self) -> dict[str, dict[int, float]]:
        """Map each column to its hot key hashes and their loads, in multiples of the mean partition size."""
        hashes = F.posexplode(F.array(*map(F.xxhash64, self._keys))).alias(
            "column", "hashed"
        )
        counts = (
            self._rows.sample(_COUNTED_SHARE, seed=0)
            .select(hashes)
            .groupBy("column", "hashed")
            .count()
        )
        total_partitions = len(self._keys) * get_shuffle_partitions(
            self._rows.sparkSession
        )
        load = F.col("count") * total_partitions / counts.agg(F.sum("count")).scalar()
        hot_keys = (
            counts.select("column", "hashed", load.alias("load"))
            .where(F.col("load") >= _HOT_LOAD)
            .collect()
        )
        return {
            key: {row.hashed: row.load for row in hot_keys if row.column == i}
            for i, key in enumerate(self._keys)
        }


@dataclass(frozen=True)
class Salt:
    """Splits hot join keys into salt buckets to spread them across tasks. All other keys use a single bucket."""

    key: str
    pieces: Column

    def deal(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row a salt bucket by hashing ``spread_by``, so task retries are deterministic."""
        return df.withColumn(PIECE, F.pmod(F.xxhash64(spread_by), self.pieces))

    def join(self, salted_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join salted rows to ``table``, replicating only the table rows that have hot keys."""
        replicated = table.withColumn(
            PIECE, F.explode(F.sequence(F.lit(0), self.pieces - 1))
        )
        return salted_df.join(replicated, [self.key, PIECE], how).drop(PIECE)


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash_in(key: str, hashes: Iterable[int]) -> Column:
    """Check whether the key's hash is in ``hashes``. Uses SQL because ``isin`` makes one JVM call per value."""
    return F.expr(
        f"xxhash64(`{key}`) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )

"""Stateful deduplication of streamed invoice lines.

There is no watermark: duplicates may arrive months later and late data is always accepted, so state is never
evicted. The state store holds a 16-byte fingerprint per distinct line instead of the line's text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.feed.cleaning import filter_valid_lines, normalize_lines
from tillworks.schemas import RAW_FIELDS

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def with_fingerprint(lines: DataFrame) -> DataFrame:
    """Add a 128-bit deduplication fingerprint to raw lines. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_inputs = [*map(F.isnull, RAW_FIELDS), *RAW_FIELDS]
    return lines.withColumns(
        {
            column: F.xxhash64(F.lit(column), *hash_inputs)
            for column in FINGERPRINT_COLUMNS
        }
    )


def prepare_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid lines, then fingerprint and normalize them. Duplicates are not removed."""
    return normalize_lines(with_fingerprint(filter_valid_lines(lines)))


def sightings(lines: DataFrame, *key_sets: Sequence[str]) -> DataFrame:
    """Emit the keys in each micro-batch that are new (``is_new``) or whose minimum ``line_id`` decreased.

    Multiple key sets are tracked in one pass using grouping sets; key columns outside a row's set are null.
    Unlike ``dropDuplicates``, this aggregates before the shuffle, so a hot key costs one row per task.
    All rows of a micro-batch share one timestamp, so a key is new if its first and last seen timestamps match.
    """
    key_columns = dict.fromkeys(column for keys in key_sets for column in keys)
    timestamped = lines.withColumn("seen_at", F.current_timestamp())
    grouped = (
        timestamped.groupingSets(key_sets, *key_columns)
        if len(key_sets) > 1
        else timestamped.groupBy(*key_columns)
    )
    key_state = grouped.agg(
        F.min("line_id").alias("line_id"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        F.min_by("seen_at", "line_id").alias("lowest_seen_at"),
    )
    return key_state.where(F.col("lowest_seen_at") == F.current_timestamp()).drop(
        "lowest_seen_at"
    )

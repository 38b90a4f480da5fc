"""Prefilters that isolate the few rows needing a shuffle, so the rest stay in their input partitions.

A pass over just the hashes or IDs finds the relevant keys, which are broadcast as a blocked Bloom filter of
bounded size. The filter has no false negatives, and false positives are resolved by the exact step that follows.
A saturated filter therefore increases the shuffle size but never changes the result.

The input is scanned several times, so it should be read directly from files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import observe_metrics, union_all
from tillworks.operators.joins import fits_broadcast
from tillworks.session import small_splits
from tillworks.sources.scratch import ScratchDir

# A Bloom filter has at most 2 ** _ADDRESS_BITS 64-bit words. At ten million keys, the false positive rate is about 6%.
_ADDRESS_BITS = 20


def split_duplicate_candidates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    among: DataFrame | None = None,
    unless: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` are definitely unique and duplicate candidates.

    A small table is not worth prefiltering, so all of its rows are candidates. Rows matching ``unless``, which
    must never be null, are always candidates. ``among`` can restrict the duplicate search to a subset of ``df``,
    provided that every excluded row matches ``unless``.
    """
    if fits_broadcast(df):
        return df.limit(0), df
    hash_counts = (
        (df if among is None else among)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .count()
    )
    return _split_by_key_hash(
        df,
        keys,
        hash_counts.where(F.col("count") > 1),
        ScratchDir(df.sparkSession),
        unless,
    )


def prefilter_unknown_keys(
    df: DataFrame,
    reference_df: DataFrame,
    key: str,
    scratch: ScratchDir,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return all rows whose key is missing from ``reference_df``, possibly with false positives.

    Rows with the same key are kept or dropped together. Pass the distinct keys of ``df`` as ``keys`` to skip
    the scan that finds them.
    """
    if fits_broadcast(df):
        return df
    keys = df.select(key).distinct() if keys is None else keys.select(key)
    unknown_keys = keys.join(reference_df.select(key), key, "left_anti")
    _, candidates = _split_by_key_hash(
        df, [key], unknown_keys.select(F.xxhash64(key).alias("_hash")), scratch
    )
    return candidates


def flag_key_membership(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    *,
    likely: Column,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add ``flag_col``, indicating whether each row's integer key is in ``members``, using null-safe equality.

    ``likely`` is a non-null prediction of the flag, verified by shuffling only bitmaps of the keys. A few
    mispredictions are corrected in a single pass over ``df``. If there are many, a Bloom filter selects the
    rows to join with the corrections.
    """
    member_keys = members.select(key, F.lit(True).alias("_found"))

    def apply_corrections(predicted: DataFrame, corrections: DataFrame) -> DataFrame:
        joined = predicted.join(
            corrections.toDF("_key", "_found"),
            F.col(key).eqNullSafe(F.col("_key")),
            "left",
        )
        return joined.select(
            *df.columns, F.coalesce("_found", flag_col).alias(flag_col)
        )

    if fits_broadcast(df) and fits_broadcast(member_keys):
        return apply_corrections(
            df.withColumn(flag_col, F.lit(False)), member_keys.distinct()
        )
    scratch = scratch or ScratchDir(df.sparkSession)
    predicted = df.withColumn(flag_col, likely)
    mispredicted_keys, observation = observe_metrics(
        _find_flag_corrections(
            predicted.select(key, flag_col), member_keys, key, flag_col
        ),
        keys=F.count("*"),
        null_found=F.bool_or(F.when(F.isnull(key), F.col("_found"))),
    )
    with small_splits(df.sparkSession):
        corrections = scratch.stage(mispredicted_keys)
    # With this few keys, the Bloom filter would use about one word per key, so broadcast the keys directly.
    if observation.get["keys"] <= 2**_ADDRESS_BITS // 2:
        corrected_flag = F.coalesce(
            "_found",
            F.when(F.isnull(key), F.lit(observation.get["null_found"])),
            flag_col,
        )
        return predicted.join(F.broadcast(corrections), key, "left").select(
            *df.columns, corrected_flag.alias(flag_col)
        )
    confirmed, candidates = _split_by_key_hash(
        predicted, [key], corrections.select(F.xxhash64(key).alias("_hash")), scratch
    )
    return confirmed.unionByName(apply_corrections(candidates, corrections))


def _find_flag_corrections(
    predicted: DataFrame, member_keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return each key whose ``flag_col`` is wrong in at least one row, with the correct value as ``_found``.

    Keys that differ only in their low six bits are shuffled in one row as a 64-bit bitmap. Null has its own bitmap.
    """
    key_bit = F.expr(f"shiftleft(1L, int(coalesce(`{key}`, 0) & 63))")
    conditions = {
        "_members": F.col("_found"),
        "_expected": F.col(flag_col),
        "_unexpected": ~F.col(flag_col),
    }
    bitmaps = (
        union_all([predicted, member_keys])
        .groupBy(F.shiftright(key, 6).alias("_block"))
        .agg(
            *(
                F.bit_or(F.when(condition, key_bit).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "_wrong", F.expr("(_members & _unexpected) | (~_members & _expected)")
        )
    )
    bit_positions = bitmaps.where("_wrong != 0").withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return bit_positions.where(F.getbit("_wrong", "_place") == 1).select(
        (F.shiftleft("_block", 6) + F.col("_place")).alias(key),
        (F.getbit("_members", "_place") == 1).alias("_found"),
    )


def _split_by_key_hash(
    df: DataFrame,
    keys: Sequence[str],
    target_hashes: DataFrame,
    scratch: ScratchDir,
    unless: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and candidates, using a Bloom filter built from ``target_hashes``.

    Rows matching ``unless`` are always candidates.
    """
    word_index = F.shiftrightunsigned("_hash", 64 - _ADDRESS_BITS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    with small_splits(df.sparkSession):
        bloom_filter = scratch.stage(
            target_hashes.groupBy(word_index.alias("_address")).agg(
                F.bit_or(bit_mask).alias("_word")
            )
        )
    probed = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom_filter), word_index == F.col("_address"), "left"
    )
    is_candidate = F.col("_word").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    if unless is not None:
        is_candidate |= unless
    return probed.where(~is_candidate).select(*df.columns), probed.where(
        is_candidate
    ).select(*df.columns)

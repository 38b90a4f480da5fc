"""Fixed-size, mergeable sketches for single-pass distinct counts and frequent values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 retained hashes give a standard error of 0.55%; smaller sets are counted exactly.
THETA_LG_NOM_ENTRIES = 15

# The count error is below 3.5 / counters of the total row count. Spark allows at most a million counters.
MIN_COUNTERS, MAX_COUNTERS = 8000, 1_000_000
_COUNTERS_PER_VALUE = 20


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a theta sketch. Row order and duplicates do not affect the result.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), THETA_LG_NOM_ENTRIES
    )


def merged_distinct_count(sketch_column: str) -> Column:
    """Union a column of theta sketches and return the estimated distinct count."""
    return F.theta_sketch_estimate(
        F.theta_union_agg(sketch_column, THETA_LG_NOM_ENTRIES)
    )


def approx_frequent_values(value: Column, min_share: float) -> Column:
    """Aggregate values estimated to occur in at least ``min_share`` of the rows into an ``(item, count)`` array.

    At most ``1 / min_share`` values can qualify, so the array is bounded. Null counts as a value. The sketch grows
    as ``min_share`` decreases, keeping the frequency error below a fifth of ``min_share``.
    """
    max_items = int(1 / min_share) + 1
    num_counters = max(max_items * _COUNTERS_PER_VALUE, MIN_COUNTERS)
    if num_counters > MAX_COUNTERS:
        raise ValueError(
            f"a share of {min_share:g} is too small for a sketch; count the values exactly"
        )
    top_k = F.call_function(
        "approx_top_k", value, F.lit(max_items), F.lit(num_counters)
    )
    total_rows = F.count("*")
    return F.filter(top_k, lambda entry: entry["count"] >= total_rows * min_share)

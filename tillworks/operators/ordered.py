"""Running totals, ranks and exact quantiles over groups too large for one task.

A window function processes a whole group in a single task. These operators split each group into consecutive
blocks instead. Only the per-block totals are combined in one task, to compute each block's starting offset.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.frames import alias_columns, union_all
from tillworks.sources.scratch import ScratchDir

# Width of each block's value range. A block holds at most 100,000 distinct amounts at cent precision.
VALUE_BLOCK_WIDTH = 1000


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    totals: dict[str, Column] | None = None,
    block: Column | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add running aggregates within each group, ordered by ``order_cols``, which must have no ties.

    ``sums`` (initially 0) and ``maxima`` (initially null) cover the rows strictly before the current
    row; ``totals`` are sums over the whole group. ``block`` is an optional expression that must be
    non-decreasing in the sort order and have few rows per value. Without it, evenly sized blocks are
    created by range partitioning and staged (in ``scratch``, if given), at the cost of an extra shuffle.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    if block is None:
        range_partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
        with_block = (scratch or ScratchDir(df.sparkSession)).stage(range_partitioned)
    else:
        with_block = df.withColumn("_block", block)
    with_block = with_block.withColumns(sums | maxima | totals)
    preceding_rows = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(F.desc_nulls_last("_is_carry"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(
            [
                with_block,
                _compute_block_offsets(with_block, group_cols, sums, maxima, totals),
            ]
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
                for name in sums
            }
            | {name: F.max(name).over(preceding_rows) for name in maxima}
            | {name: F.first(name).over(preceding_rows) for name in totals}
        )
        .where(F.col("_is_carry").isNull())
        .drop("_block", "_is_carry")
    )


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distribution of a numeric column, with one row per group and distinct value.

    ``occurrences`` is the value's row count. ``rows_below`` counts the group's rows with a smaller value
    and ``group_rows`` counts all of its rows; both exclude nulls.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("occurrences"))
    non_null_count = F.when(
        F.col(value_col).isNotNull(), F.col("occurrences")
    ).otherwise(0)
    return add_running_aggregates(
        counts,
        group_cols,
        [value_col],
        sums={"rows_below": non_null_count},
        totals={"group_rows": non_null_count},
        block=F.floor(F.col(value_col).cast("double") / VALUE_BLOCK_WIDTH),
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate for the output of :func:`compute_value_distribution`.

    It yields the smallest value that is greater than or equal to at least ``percent`` percent of the rows.
    """
    reaches_percentile = (F.col("rows_below") + F.col("occurrences")) * 100 >= F.col(
        "group_rows"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def _compute_block_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Iterable[str],
    maxima: Iterable[str],
    totals: Iterable[str],
) -> DataFrame:
    """Build an offset row to prepend to each block, with the aggregates of preceding blocks and the group totals."""
    running_aggs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    total_aggs = {name: F.sum(name) for name in totals}
    group_window = Window.partitionBy(*group_cols)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        df.groupBy(*group_cols, "_block")
        .agg(*alias_columns(running_aggs | total_aggs))
        .withColumns(
            {
                name: agg_expr.over(preceding_blocks)
                for name, agg_expr in running_aggs.items()
            }
            | {
                name: agg_expr.over(group_window)
                for name, agg_expr in total_aggs.items()
            }
            | {"_is_carry": F.lit(True)}
        )
        .dropna(how="all", subset=[*running_aggs, *total_aggs])
    )

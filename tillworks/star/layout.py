"""Partitioning and sort order of the fact table, which take the place of database indexes.

Facts are partitioned by month, so date range queries benefit from partition pruning. Each partition is sorted by
customer, or by product if the warehouse is configured that way. Parquet min/max statistics then skip most of
the data when filtering on the sort key.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_month_start
from tillworks.functions.money import money_sum
from tillworks.operators.joins import lookup_join
from tillworks.schemas import DATES_TABLE, FACT_TABLE
from tillworks.session import get_shuffle_partitions
from tillworks.sources.warehouse import PartitionFilter, Warehouse

PARTITION_COLUMNS = ("year", "month")
SORT_KEYS = ("customer_id", "product_id")

_SORT_KEY_PROPERTY = f"{FACT_TABLE}.sort_key"

# (date dimension month, partition month) pairs for facts whose date_id references a month other than their sale month.
_PARTITION_MISMATCH_PROPERTY = f"{FACT_TABLE}.misfiled"


def sort_key(warehouse: Warehouse) -> str:
    return warehouse.marks.get(_SORT_KEY_PROPERTY, SORT_KEYS[0])


def get_sort_columns(warehouse: Warehouse) -> tuple[str, ...]:
    return *PARTITION_COLUMNS, sort_key(warehouse), "invoice_date"


def range_partition_facts(
    warehouse: Warehouse, facts: DataFrame, unique_column: str, num_partitions: int = 1
) -> DataFrame:
    """Range-partition facts by the sort columns; ``unique_column`` spreads a skewed key across several tasks.

    The session determines the partition count, unless ``num_partitions`` exceeds its shuffle partitions.
    """
    partition_exprs = _partition_expressions()
    range_columns = [
        *(partition_exprs.get(name, name) for name in get_sort_columns(warehouse)),
        unique_column,
    ]
    count_args = (
        [num_partitions]
        if num_partitions > get_shuffle_partitions(warehouse.spark)
        else []
    )
    return facts.repartitionByRange(*count_args, *range_columns).withColumns(
        partition_exprs
    )


def read_partitioned_facts(warehouse: Warehouse) -> DataFrame:
    """Read facts with their sale ``year`` and ``month``. Filtering on these columns prunes partitions."""
    return warehouse.read_partitioned(FACT_TABLE, _partition_expressions())


def parse_partition_month(partition: dict[str, str]) -> date:
    return date(int(partition["year"]), int(partition["month"]), 1)


def month_partition_filter(months: Collection[date]) -> PartitionFilter:
    """Return a filter matching the partitions of the given months and any unpartitioned data."""
    return lambda partition: not partition or parse_partition_month(partition) in months


def filed_under(warehouse: Warehouse, months: Collection[date]) -> PartitionFilter:
    """Return a filter for partitions that may hold facts whose date_id falls in ``months``, regardless of sale date."""
    mismatches = (
        map(date.fromisoformat, pair)
        for pair in warehouse.marks.get(_PARTITION_MISMATCH_PROPERTY, [])
    )
    return month_partition_filter(
        {
            *months,
            *(
                sale_month
                for dim_month, sale_month in mismatches
                if dim_month in months
            ),
        }
    )


def collect_sale_months(df: DataFrame) -> set[date]:
    """Collect the distinct sale months of facts or cleaned lines, as month start dates."""
    return {row[0] for row in df.select(to_month_start()).distinct().collect()} - {None}


def read_facts_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Read facts sold between ``start`` and ``end`` inclusive, scanning only the partitions of those months."""
    first_month = start.date().replace(day=1)
    facts = warehouse.read(
        FACT_TABLE,
        lambda partition: first_month <= parse_partition_month(partition) <= end.date(),
    )
    bounds = (F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end))
    return facts.where(F.col("invoice_date").between(*bounds))


def rewrite_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    partition_filter: PartitionFilter | None = None,
) -> DataFrame:
    """Rewrite existing facts partitioned by month, overwriting the whole table or only the matching partitions."""
    sorted_facts = range_partition_facts(
        warehouse, facts, "transaction_id"
    ).sortWithinPartitions(*get_sort_columns(warehouse))
    written = warehouse.replace(
        FACT_TABLE, sorted_facts, PARTITION_COLUMNS, partition_filter
    )
    _record_partition_mismatches(warehouse, written)
    return written


def fact_table_layout(
    spark: SparkSession, source: str, target: str | None = None, *, sort_by: str = ""
) -> DataFrame:
    """Compact the fact table, partitioned by month and sorted by customer, and return a summary per month.

    ``sort_by`` sets the sort key to ``product_id`` or ``customer_id``. It persists for later loads and rewrites.
    """
    if sort_by and sort_by not in SORT_KEYS:
        raise ValueError(f"facts can be sorted by one of {SORT_KEYS}")
    warehouse = Warehouse.working_copy(spark, source, target)
    with warehouse.transaction():
        warehouse.marks |= {
            _SORT_KEY_PROPERTY: sort_by or sort_key(warehouse),
            _PARTITION_MISMATCH_PROPERTY: [],
        }
        written = rewrite_facts(warehouse, warehouse.read(FACT_TABLE))
    return written.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        money_sum().alias("total_revenue"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
    )


def fact_layout_health(
    spark: SparkSession, source: str, *, max_overlap: float = 2.0
) -> DataFrame:
    """Report data skipping metrics for month and customer filters, showing when to run :func:`fact_table_layout`.

    ``rows_in_files`` counts all rows in the files that contain the month; it exceeds ``row_count`` when
    months share files. ``customer_overlap`` is the mean number of the month's files whose customer ID
    range covers a given ID. It is about 1 after a rewrite and grows by about 1 with each load.
    If the table is sorted by product, it measures product IDs instead.
    """
    warehouse = Warehouse(spark, source)
    key = sort_key(warehouse)
    file_key_span = F.col("highest").cast("double") - F.col("lowest") + 1
    month_key_span = F.max("highest").cast("double") - F.min("lowest") + 1
    exceeds_max_overlap = F.coalesce(
        F.col("customer_overlap") > max_overlap, F.lit(False)
    )
    return (
        warehouse.read(FACT_TABLE)
        .groupBy(
            to_month_start().alias("sale_month"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
        )
        .withColumn("file_rows", F.sum("rows").over(Window.partitionBy("file_path")))
        .groupBy("sale_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("file_bytes"),
            F.sum("file_rows").alias("rows_in_files"),
            (F.sum(file_key_span) / month_key_span).alias("customer_overlap"),
        )
        .withColumn(
            "needs_rewrite",
            (F.col("rows_in_files") > F.col("row_count")) | exceeds_max_overlap,
        )
    )


def _partition_expressions() -> dict[str, Column]:
    return {"year": F.year("invoice_date"), "month": F.month("invoice_date")}


def _record_partition_mismatches(warehouse: Warehouse, facts: DataFrame) -> None:
    """Record mismatches between the month that a fact's date_id references and its partition month.

    These only occur in externally written facts, since loads derive date_id from the sale date.
    """
    if warehouse.has(DATES_TABLE):
        dates = warehouse.read(DATES_TABLE).select(
            "date_id", to_month_start("full_date").alias("filed")
        )
        month_pairs = lookup_join(
            facts, dates, "date_id", spread_by="transaction_id"
        ).select("filed", to_month_start().alias("sold"))
        mismatches = (
            month_pairs.where(F.col("filed") != F.col("sold")).distinct().collect()
        )
        existing = map(tuple, warehouse.marks.get(_PARTITION_MISMATCH_PROPERTY, []))
        warehouse.marks[_PARTITION_MISMATCH_PROPERTY] = sorted(
            {
                *existing,
                *(
                    (dim_month.isoformat(), sale_month.isoformat())
                    for dim_month, sale_month in mismatches
                ),
            }
        )

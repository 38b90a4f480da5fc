"""Daily sales per product, materialized so that single-product queries avoid scanning the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.functions.money import money_sum
from tillworks.schemas import FACT_TABLE
from tillworks.session import get_shuffle_partitions
from tillworks.sources.warehouse import Warehouse, read_table

SALES_LEDGER_TABLE = "product_sales_ledger"

# Maps each daily metric column to its running total column.
_RUNNING_TOTAL_COLUMNS = {
    "transaction_count": "running_count",
    "total_quantity": "running_quantity",
    "total_revenue": "running_revenue",
}


def product_sales_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``product_sales_ledger`` with each product's daily sales and running totals.

    Includes every fact with a product_id, even if it is missing from the dimension. Files are range-partitioned
    and sorted by product, so Parquet statistics enable data skipping. The grain is one row per product and day.
    """
    daily_sales_df = (
        read_table(spark, source, FACT_TABLE)
        .where(F.isnotnull("product_id"))
        .groupBy("product_id", to_day().alias("sale_date"))
        .agg(F.count("*"), F.sum("quantity"), money_sum())
        .toDF("product_id", "sale_date", *_RUNNING_TOTAL_COLUMNS)
    )
    running_window = Window.partitionBy("product_id").orderBy("sale_date")
    ledger_df = daily_sales_df.repartitionByRange(
        get_shuffle_partitions(spark), "product_id"
    ).withColumns(
        {
            running_total: F.sum(metric).over(running_window)
            for metric, running_total in _RUNNING_TOTAL_COLUMNS.items()
        }
    )
    sorted_df = ledger_df.sortWithinPartitions("product_id", "sale_date")
    return Warehouse.for_output(spark, target).publish(SALES_LEDGER_TABLE, sorted_df)


def product_sales(
    spark: SparkSession,
    source: str,
    product_id: int,
    *,
    first_day: date = date.min,
    last_day: date = date.max
) -> DataFrame:
    """Return a product's transaction count, quantity and revenue for an inclusive date range, using only the ledger."""
    date_bounds = (F.lit(day.isoformat()).cast("date") for day in (first_day, last_day))
    ledger_df = read_table(spark, source, SALES_LEDGER_TABLE)
    daily_sales_df = ledger_df.where(
        (F.col("product_id") == product_id) & F.col("sale_date").between(*date_bounds)
    )
    return daily_sales_df.agg(
        *(
            F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
            for metric in _RUNNING_TOTAL_COLUMNS
        )
    )

"""The materialized monthly metrics table used by dashboards.

Distinct counts are not additive, so months with new facts are fully recomputed; other months are left unchanged.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import is_in_months
from tillworks.functions.money import money_sum
from tillworks.operators.joins import lookup_join
from tillworks.schemas import DATES_TABLE, FACT_TABLE, MONTHLY_METRICS_TABLE
from tillworks.sources.warehouse import Warehouse
from tillworks.star.layout import filed_under, collect_sale_months

MONTH_KEYS = ("year", "month", "month_name")

# Months whose facts changed since the last refresh. If this property is unset, any month may be stale.
_STALE_MONTHS_PROPERTY = f"{MONTHLY_METRICS_TABLE}.stale_months"


def join_date_attributes(
    facts: DataFrame, dates: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join date dimension attributes to facts, dropping facts with an unmatched date_id."""
    return lookup_join(
        facts,
        dates.select("date_id", *attributes),
        "date_id",
        spread_by="transaction_id",
        how="inner",
    )


def summarize_months(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate customers, orders, items, revenue, mean line value and quantity by the given month keys."""
    return facts.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.count("*").alias("total_items"),
        money_sum().alias("total_revenue"),
        (money_sum().cast("double") / F.count("*")).alias("avg_transaction_value"),
        F.sum("quantity").alias("total_quantity"),
    )


def mark_stale(warehouse: Warehouse, months: Collection[date] | None = None) -> None:
    """Mark the given months as stale for the next refresh, or all months if ``months`` is None."""
    if months is None:
        warehouse.marks.pop(_STALE_MONTHS_PROPERTY, None)
    elif _STALE_MONTHS_PROPERTY in warehouse.marks:
        warehouse.marks[_STALE_MONTHS_PROPERTY] = sorted(
            {*warehouse.marks[_STALE_MONTHS_PROPERTY], *map(date.isoformat, months)}
        )


def get_current_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    """The monthly metrics as of now. Facts are read only for the months that the stored table is behind on."""
    stale_months = warehouse.marks.get(_STALE_MONTHS_PROPERTY)
    if stale_months == []:
        return warehouse.read(MONTHLY_METRICS_TABLE)
    dates = warehouse.read(DATES_TABLE)
    if stale_months is None:
        return summarize_months(
            join_date_attributes(warehouse.read(FACT_TABLE), dates, MONTH_KEYS),
            MONTH_KEYS,
        )
    stale_join_args = prepare_month_join(
        dates.where(is_in_months(map(date.fromisoformat, stale_months), "full_date")),
        MONTH_KEYS,
    )
    stale_dates = dates.join(*stale_join_args, "left_semi")
    partition_filter = filed_under(
        warehouse,
        collect_sale_months(
            stale_dates.select(F.col("full_date").alias("invoice_date"))
        ),
    )
    recomputed = summarize_months(
        join_date_attributes(
            warehouse.read(FACT_TABLE, partition_filter), stale_dates, MONTH_KEYS
        ),
        MONTH_KEYS,
    )
    return (
        warehouse.read(MONTHLY_METRICS_TABLE)
        .join(*stale_join_args, "left_anti")
        .unionByName(recomputed)
    )


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return ``total_revenue`` per month in a single partition, since there are no more rows than calendar days.

    If the metrics are not materialized, sum the facts directly to avoid computing the distinct counts.
    """
    if _STALE_MONTHS_PROPERTY in warehouse.marks:
        return (
            get_current_monthly_metrics(warehouse)
            .select(*MONTH_KEYS, "total_revenue")
            .coalesce(1)
        )
    facts_with_month = join_date_attributes(
        warehouse.read(FACT_TABLE), warehouse.read(DATES_TABLE), MONTH_KEYS
    )
    return (
        facts_with_month.groupBy(*MONTH_KEYS)
        .agg(F.sum("total_amount").alias("total_revenue"))
        .coalesce(1)
    )


def refresh_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    """Bring the monthly metrics table up to date, and return it as written."""
    written = warehouse.replace(
        MONTHLY_METRICS_TABLE, get_current_monthly_metrics(warehouse)
    )
    warehouse.marks[_STALE_MONTHS_PROPERTY] = []
    return written


def monthly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the monthly metrics table from all facts and return its rows in calendar order.

    The facts are those of ``source`` as it is now, unless loads have given ``target`` a star schema of its own.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with warehouse.transaction():
        mark_stale(warehouse)
        written = refresh_monthly_metrics(warehouse)
    return written.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))


def prepare_month_join(
    months: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the right side and the condition for a null-safe join on the month keys."""
    return months.select(F.struct(*keys).alias("other_month")), F.struct(
        *keys
    ) == F.col("other_month")

"""The seven standard business reports.

Facts are pre-aggregated by join key before joining a potentially large dimension. Both sides of the
join then have one row per customer or product, regardless of skew in the fact table.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import weekday_number
from tillworks.functions.money import MONEY, growth_pct, money_sum, rounded_quotient
from tillworks.functions.segments import SEGMENT_THRESHOLDS, spend_segment
from tillworks.schemas import (
    AMOUNT_BOUND,
    TABLE_SCHEMAS,
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    PRODUCTS_TABLE,
)
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.attributes import (
    read_product_catalogue,
    read_customer_countries,
    with_category,
)
from tillworks.star.layout import read_facts_between
from tillworks.star.monthly import join_date_attributes, monthly_revenue


def aggregate_sales(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts by key into a row count (``facts``) and sums of ``total_amount`` and ``quantity``."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("facts"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("quantity").alias("quantity"),
    )


def revenue_yoy(
    spark: SparkSession, source: str, *, skip_gaps: bool = True
) -> DataFrame:
    """Return monthly revenue with year-over-year growth.

    If the month is missing from the prior year, fall back to the nearest earlier year unless ``skip_gaps`` is false.
    After a load or refresh, this reads only the stored monthly metrics and does not scan the fact table.
    """
    month_window = Window.partitionBy("month").orderBy("year")
    prev_revenue = F.lag(money_sum("total_revenue")).over(month_window)
    if not skip_gaps:
        prev_revenue = F.when(
            F.lag("year").over(month_window) == F.col("year") - 1, prev_revenue
        )
    return (
        monthly_revenue(Warehouse(spark, source))
        .where("year IS NOT NULL AND month IS NOT NULL")
        .groupBy("year", "month")
        .agg(
            F.min("month_name").alias("month_name"),
            money_sum("total_revenue").alias("total_revenue"),
            prev_revenue.alias("prev_year_revenue"),
        )
        .withColumn(
            "yoy_growth_pct",
            growth_pct(F.col("total_revenue"), F.col("prev_year_revenue")),
        )
        .orderBy("year", "month")
    )


def revenue_yoy_strict(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue with growth over the prior year only, without falling back to earlier years."""
    return revenue_yoy(spark, source, skip_gaps=False)


def top_products(spark: SparkSession, source: str, *, count: int = 20) -> DataFrame:
    """Return the top products by revenue, combining products with the same name and category."""
    warehouse = Warehouse(spark, source)
    return (
        aggregate_sales(warehouse.read(FACT_TABLE), "product_id")
        .join(read_product_catalogue(warehouse), "product_id")
        .groupBy("product_name", "category_name")
        .agg(
            F.sum("facts").alias("times_purchased"),
            money_sum().alias("total_revenue"),
            _mean_amount(F.sum("facts")).alias("avg_sale_value"),
            F.sum("quantity").alias("total_quantity_sold"),
        )
        .orderBy(
            F.desc("total_revenue"),
            F.asc_nulls_last("product_name"),
            F.asc_nulls_last("category_name"),
        )
        .limit(count)
    )


def customer_segments(
    spark: SparkSession, source: str, *, bounds: Mapping[str, int] = SEGMENT_THRESHOLDS
) -> DataFrame:
    """Return the customer count and spend statistics for each segment, based on stored lifetime value.

    Spend uses the warehouse's 12-digit decimal precision, widened if any customer's total would overflow it.
    """
    customers = read_table(spark, source, CUSTOMERS_TABLE)
    spend = F.col("lifetime_value")
    fits_precision = customers.where(
        (spend >= AMOUNT_BOUND) | (spend <= -AMOUNT_BOUND)
    ).isEmpty()
    spend_type = TABLE_SCHEMAS[FACT_TABLE]["total_amount"] if fits_precision else MONEY
    return (
        customers.groupBy(spend_segment(spend, bounds).alias("customer_segment"))
        .agg(
            F.count("*").alias("customer_count"),
            rounded_quotient(F.sum(spend), F.count(spend))
            .cast(spend_type)
            .alias("avg_spend"),
            F.max(spend).cast(spend_type).alias("max_spend"),
            F.min(spend).cast(spend_type).alias("min_spend"),
        )
        .coalesce(1)
        .orderBy(F.desc_nulls_first("avg_spend"))
    )


def country_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return customer counts, transaction counts and revenue by customer country, highest revenue first."""
    warehouse = Warehouse(spark, source)
    return (
        aggregate_sales(warehouse.read(FACT_TABLE), "customer_id")
        .join(read_customer_countries(warehouse), "customer_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("unique_customers"),
            F.sum("facts").alias("transaction_count"),
            money_sum().alias("total_revenue"),
            _mean_amount(F.sum("facts")).alias("avg_transaction_value"),
            rounded_quotient(money_sum(), F.count("*")).alias("revenue_per_customer"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def category_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and transaction counts by product category and month."""
    warehouse = Warehouse(spark, source)
    dated_facts = join_date_attributes(
        warehouse.read(FACT_TABLE), warehouse.read(DATES_TABLE), ["year", "month"]
    )
    keys = ["category_name", "year", "month"]
    return (
        with_category(warehouse, dated_facts, how="inner")
        .groupBy(*keys)
        .agg(
            money_sum().alias("monthly_revenue"),
            F.count("*").alias("transaction_count"),
        )
        .orderBy(*map(F.asc_nulls_last, keys))
    )


def day_of_week_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction counts, revenue and distinct customer counts by weekday, from Monday to Sunday."""
    warehouse = Warehouse(spark, source)
    return (
        join_date_attributes(
            warehouse.read(FACT_TABLE), warehouse.read(DATES_TABLE), ["day_name"]
        )
        .groupBy(F.col("day_name").alias("day_of_week"))
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum().alias("total_revenue"),
            _mean_amount(F.count("*")).alias("avg_transaction_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .coalesce(1)
        .orderBy(weekday_number(F.col("day_of_week")).asc_nulls_last())
    )


def product_frequency(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2023, 12, 31),
    more_than: int = 5,
) -> DataFrame:
    """Return frequently purchased product names in a time range with their mean sale value, most frequent first.

    Both bounds are inclusive timestamps, so an ``end`` at midnight excludes the rest of that day.
    """
    warehouse = Warehouse(spark, source)
    return (
        aggregate_sales(read_facts_between(warehouse, start, end), "product_id")
        .join(warehouse.read(PRODUCTS_TABLE), "product_id")
        .groupBy(F.col("description").alias("product_name"))
        .agg(
            F.sum("facts").alias("purchase_frequency"),
            (money_sum().cast("double") / F.sum("facts")).alias("avg_sale_value"),
        )
        .where(F.col("purchase_frequency") > more_than)
        .orderBy(F.desc("purchase_frequency"))
    )


def _mean_amount(fact_count: Column) -> Column:
    return rounded_quotient(money_sum(), fact_count).cast(
        TABLE_SCHEMAS[FACT_TABLE]["total_amount"]
    )

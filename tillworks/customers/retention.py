"""Customer retention metrics.

Facts are first aggregated to one row per customer and month or day, so the size of each customer's
window partition is bounded by the date range, regardless of how many facts the customer has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.customers.value import filter_customer_facts
from tillworks.functions.dates import to_day, to_month_start
from tillworks.functions.money import money_sum
from tillworks.operators.calendar import fill_missing_days
from tillworks.operators.frames import explode_records
from tillworks.operators.joins import lookup_join
from tillworks.schemas import FACT_TABLE
from tillworks.sources.warehouse import read_table

ACTIVE_WINDOW_DAYS = (1, 30, 90)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first purchase."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_customer_facts(read_table(spark, source, FACT_TABLE))
        .groupBy("customer_id", to_month_start().alias("month"))
        .agg(F.sum("total_amount").alias("total_amount"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), money_sum().alias("revenue"))
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def new_vs_returning_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly customers, orders and revenue by customer type: new, retained or reactivated.

    Retained customers also purchased in the previous month. Facts with a null customer_id are ``unknown``.
    """
    facts = read_table(spark, source, FACT_TABLE).withColumn(
        "sale_month", to_month_start()
    )
    visit_key = F.struct("customer_id", "sale_month").alias("visit")
    previous_month = F.lag("sale_month").over(
        Window.partitionBy("customer_id").orderBy("sale_month")
    )
    customer_type = (
        F.when(F.isnull("customer_id"), "unknown")
        .when(previous_month.isNull(), "new")
        .when(previous_month == F.add_months("sale_month", -1), "retained")
        .otherwise("reactivated")
    )
    visits = (
        facts.select("customer_id", "sale_month")
        .distinct()
        .select(visit_key, customer_type.alias("customer_type"))
    )
    orders = facts.groupBy("customer_id", "sale_month", "invoice_no").agg(
        F.sum("total_amount").alias("total_amount")
    )
    return (
        lookup_join(
            orders.select("*", visit_key),
            visits,
            "visit",
            spread_by="invoice_no",
            keys_from=facts.select(visit_key),
        )
        .groupBy("sale_month", "customer_type")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice_no").alias("total_orders"),
            money_sum().alias("revenue"),
        )
    )


def rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact 1-, 30- and 90-day rolling active customer counts for every calendar day.

    A purchase opens an activity interval that ends when the window expires or the customer buys again.
    A cumulative sum of the daily starts and ends avoids exploding each purchase into 90 rows.
    """
    facts = read_table(spark, source, FACT_TABLE)
    visits = (
        facts.select("customer_id", to_day().alias("day"))
        .distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")),
        )
    )
    delta = F.isnotnull("customer_id").cast("int")
    columns = {
        window_days: f"active_{window_days}d" for window_days in ACTIVE_WINDOW_DAYS
    }
    start_event = {"sale_date": F.col("day")} | dict.fromkeys(columns.values(), delta)
    zero_deltas = dict.fromkeys(columns.values(), 0)
    end_events = [
        {"sale_date": F.least(F.date_add("day", window_days), "next_day")}
        | zero_deltas
        | {name: -delta}
        for window_days, name in columns.items()
    ]
    delta_sums = (F.sum(name).alias(name) for name in columns.values())
    daily_deltas = (
        visits.select(explode_records(start_event, *end_events))
        .groupBy("sale_date")
        .agg(*delta_sums)
    )
    return (
        fill_missing_days(daily_deltas, "sale_date")
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("sale_date"))
                for name in columns.values()
            }
        )
        .where(F.col("sale_date") <= facts.agg(to_day(F.max("invoice_date"))).scalar())
    )

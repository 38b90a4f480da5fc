"""Revenue and order metrics by calendar period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import DAY_NAMES, to_day, is_weekend, to_month_start
from tillworks.functions.money import MONEY, growth_pct, money_sum, money_sum_if
from tillworks.operators.frames import explode_records, union_all
from tillworks.operators.sketches import distinct_sketch, merged_distinct_count
from tillworks.schemas import FACT_TABLE
from tillworks.sources.warehouse import Warehouse, read_table

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def revenue_period_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue by month, quarter and year, with period-over-period and year-over-year growth.

    Growth is null when the comparison period has no facts; gaps are never skipped.
    """
    monthly = (
        read_table(spark, source, FACT_TABLE)
        .groupBy(to_month_start().alias("month"))
        .agg(money_sum().alias("total_amount"))
    )
    periods = monthly.select(_explode_periods("month"), "total_amount").groupBy(
        "grain", "period_start"
    )
    period_window = Window.partitionBy("grain").orderBy(
        F.year("period_start") * 12 + F.month("period_start")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(period_window.rangeBetween(-months, -months))

    previous_revenue = F.coalesce(
        *(
            F.when(F.col("grain") == grain, lag_revenue(months))
            for grain, months in MONTHS_PER_GRAIN.items()
        )
    )
    ytd_window = Window.partitionBy("grain", F.year("period_start")).orderBy(
        "period_start"
    )
    return (
        periods.agg(money_sum().alias("revenue"))
        .withColumns(
            {"previous_revenue": previous_revenue, "year_ago_revenue": lag_revenue(12)}
        )
        .withColumns(
            {
                "growth_pct": growth_pct(F.col("revenue"), F.col("previous_revenue")),
                "yoy_growth_pct": growth_pct(
                    F.col("revenue"), F.col("year_ago_revenue")
                ),
                "year_to_date": F.sum("revenue").over(ytd_window),
            }
        )
    )


def weekly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, customers and revenue by ISO week, with weekend revenue and a rolling four-week total."""
    thursday = F.date_add("week_start", 3)
    weeks = (
        read_table(spark, source, FACT_TABLE)
        .withColumn("week_start", F.trunc(to_day(), "week"))
        .groupBy("week_start", F.year(thursday).alias("iso_year"))
        .agg(
            F.weekofyear("week_start").alias("iso_week"),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_sum().alias("revenue"),
            money_sum_if(is_weekend("invoice_date")).alias("weekend_revenue"),
        )
    )
    four_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    return weeks.withColumn(
        "four_week_revenue", F.sum("revenue").over(four_week_window)
    )


def weekday_hour_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions, orders and revenue for all 168 hours of the week (Monday is 0) to show buying patterns."""
    hour_of_week = (F.weekday("invoice_date") * 24 + F.hour("invoice_date")).alias("id")
    orders = (
        read_table(spark, source, FACT_TABLE)
        .groupBy(hour_of_week, "invoice_no")
        .agg(F.count("*").alias("facts"), F.sum("total_amount").alias("total_amount"))
    )
    hour_spine = spark.range(len(DAY_NAMES) * 24, numPartitions=1)
    weekday = F.floor(F.col("id") / 24)
    hour = F.col("id") % 24
    return (
        union_all([orders, hour_spine])
        .groupBy(
            weekday.cast("int").alias("day_of_week"), hour.cast("int").alias("hour")
        )
        .agg(
            F.coalesce(F.sum("facts"), F.lit(0)).alias("transaction_count"),
            F.count("invoice_no").alias("total_orders"),
            F.coalesce(money_sum(), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate monthly, quarterly, yearly and all-time distinct counts."""
    all_time = {"grain": "all", "period_start": F.lit(None).cast("date")}
    return (
        monthly_sketches.select(_explode_periods("month", all_time), "*")
        .groupBy("grain", "period_start")
        .agg(
            F.min("month").alias("first_month"),
            F.sum("transaction_count").alias("transaction_count"),
            merged_distinct_count("customers").alias("approx_customers"),
            merged_distinct_count("orders").alias("approx_orders"),
        )
        .withColumn("period_start", F.coalesce("period_start", "first_month"))
        .drop("first_month")
    )


def approx_customer_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers and orders for every month, quarter and year, and for all time.

    The fact table is scanned once to write ``monthly_sketches``; longer periods are rolled up from that table.
    """
    sketches = (
        read_table(spark, source, FACT_TABLE)
        .groupBy(to_month_start().alias("month"))
        .agg(
            F.count("*").alias("transaction_count"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("invoice_no").alias("orders"),
        )
    )
    return roll_up_sketches(
        Warehouse.for_output(spark, target).publish("monthly_sketches", sketches)
    )


def approx_line_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly median and upper quantiles of line value, which are robust to wholesale outliers."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        read_table(spark, source, FACT_TABLE)
        .groupBy(to_month_start().alias("sale_month"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.percentile_approx(
                "total_amount", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("values"),
        )
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )


def _explode_periods(month: str, *extra_periods: dict) -> Column:
    """Return a generator expression that emits the grain and start date of each period containing the month."""
    return explode_records(
        *(
            {"grain": grain, "period_start": F.trunc(month, grain)}
            for grain in MONTHS_PER_GRAIN
        ),
        *extra_periods
    )

"""Detect fact table anomalies that suggest missed loads, duplicate loads or data entry errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.functions.money import money_sum
from tillworks.operators.calendar import fill_missing_days
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import exact_percentile, compute_value_distribution
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.attributes import read_facts_with_country


def missing_trading_days(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps between each country's sale dates, which may indicate missed loads."""
    sale_days = (
        read_facts_with_country(Warehouse(spark, source))
        .select("country", to_day().alias("day"))
        .distinct()
    )
    return (
        sale_days.withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("country").orderBy("day"))
        )
        .select(
            "country",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).alias("gap_days"),
        )
        .where(F.col("gap_days") > 0)
    )


def price_outliers(
    spark: SparkSession, source: str, *, factor: int = 5, min_facts: int = 5
) -> DataFrame:
    """Find likely entry errors: facts priced more than ``factor`` times above or below the product's median.

    The median is exact and uses the lower of the two middle prices when the row count is even.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_facts = read_table(spark, source, FACT_TABLE).where(
        F.col("product_id").isNotNull() & (price > 0)
    )
    products_with_outliers = stage(
        compute_value_distribution(priced_facts, ["product_id"], "unit_price")
        .where(F.col("group_rows") >= min_facts)
        .groupBy("product_id")
        .agg(
            exact_percentile("unit_price", 50).alias("median_price"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
        .where((F.col("high") > median * factor) | (F.col("low") * factor < median))
        .select("product_id", "median_price")
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(
            priced_facts,
            products_with_outliers,
            "product_id",
            spread_by="transaction_id",
            how="inner",
        )
        .select(
            "transaction_id", "product_id", price, median, direction.alias("direction")
        )
        .where(F.col("direction").isNotNull())
    )


def daily_revenue_anomalies(
    spark: SparkSession, source: str, *, weeks: int = 8, max_z_score: float = 3.0
) -> DataFrame:
    """Compare daily revenue with the same weekday in prior weeks to detect duplicate or missed loads.

    Days without facts count as zero revenue. ``z_score`` is null if the baseline is incomplete or constant.
    """
    revenue = F.col("revenue")
    daily = (
        read_table(spark, source, FACT_TABLE)
        .groupBy(to_day().alias("sale_date"))
        .agg(money_sum().alias("revenue"))
    )
    baseline = (
        Window.partitionBy(F.weekday("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-weeks, -1)
    )
    mean = F.when(
        F.count("*").over(baseline) == weeks,
        F.sum(revenue).over(baseline).cast("double") / weeks,
    )
    stddev = F.when(
        F.min(revenue).over(baseline) < F.max(revenue).over(baseline),
        F.stddev(revenue).over(baseline),
    )
    return (
        fill_missing_days(daily, "sale_date")
        .withColumns(
            {"baseline_mean": mean, "z_score": F.try_divide(revenue - mean, stddev)}
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > max_z_score, F.lit(False))
        )
    )

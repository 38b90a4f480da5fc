"""Revenue variance analysis by volume, price and product range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.functions.money import money_sum, money_sum_if, rounded_quotient
from tillworks.reports.business import aggregate_sales
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse
from tillworks.star.attributes import read_product_catalogue


def revenue_price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each category's year-over-year change in quarterly revenue.

    For a product with units sold in both quarters, ``volume_effect`` is the change in units at the
    prior-year average price, and ``price_effect`` is the remainder. Products with units sold only in the
    current quarter count as ``new_products``, and those sold only in the prior-year quarter as
    ``lost_products``. Facts without a product or units are ``unexplained``. The five components sum exactly
    to the total change. Only quarters with facts in both years are compared, and products without a known
    category are grouped under a null category.
    """
    warehouse = Warehouse(spark, source)
    product_sales = _join_prior_year_sales(warehouse.read(FACT_TABLE))
    sold_prior, sold_current = (
        F.isnotnull("product_id") & (F.col(units) > 0)
        for units in ("year_ago_units", "units")
    )
    units_delta = F.col("units") - F.col("year_ago_units")
    volume_effect = rounded_quotient(
        units_delta * F.col("year_ago_revenue").cast("decimal(24,2)"),
        F.col("year_ago_units"),
    )
    return (
        product_sales.join(read_product_catalogue(warehouse), "product_id", "left")
        .withColumns(
            {
                "change": F.col("revenue") - F.col("year_ago_revenue"),
                "volume": volume_effect,
            }
        )
        .withColumn("price", F.col("change") - F.col("volume"))
        .groupBy("quarter_start", "category_name")
        .agg(
            money_sum("year_ago_revenue").alias("year_ago_revenue"),
            money_sum_if(sold_prior & sold_current, "volume").alias("volume_effect"),
            money_sum_if(sold_prior & sold_current, "price").alias("price_effect"),
            money_sum_if(~sold_prior & sold_current, "change").alias("new_products"),
            money_sum_if(sold_prior & ~sold_current, "change").alias("lost_products"),
            money_sum_if(~sold_prior & ~sold_current, "change").alias("unexplained"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _join_prior_year_sales(facts: DataFrame) -> DataFrame:
    """Return current and prior-year units and revenue by product and quarter, for quarters with facts in both years."""
    sales = stage(
        aggregate_sales(
            facts, F.trunc(to_day(), "quarter").alias("quarter_start"), "product_id"
        )
    )
    quarters = sales.select("quarter_start").distinct()
    next_year_quarter = F.add_months("quarter_start", 12).alias("quarter_start")
    comparable_quarters = (
        quarters.intersect(quarters.select(next_year_quarter))
        .agg(F.collect_list("quarter_start"))
        .scalar()
    )
    is_prior_year = F.col("is_earlier")
    return (
        sales.withColumn("is_earlier", F.explode(F.lit([False, True])))
        .withColumn(
            "quarter_start",
            F.when(is_prior_year, next_year_quarter).otherwise(F.col("quarter_start")),
        )
        .where(F.array_contains(comparable_quarters, F.col("quarter_start")))
        .groupBy("quarter_start", "product_id")
        .agg(
            money_sum_if(is_prior_year).alias("year_ago_revenue"),
            money_sum_if(~is_prior_year).alias("revenue"),
            F.sum(F.when(is_prior_year, F.col("quantity")).otherwise(0)).alias(
                "year_ago_units"
            ),
            F.sum(F.when(~is_prior_year, F.col("quantity")).otherwise(0)).alias(
                "units"
            ),
        )
    )

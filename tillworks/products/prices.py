"""Product price history and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.schemas import FACT_TABLE
from tillworks.sources.warehouse import read_table


def filter_priced_facts(facts: DataFrame) -> DataFrame:
    """Return facts with a non-null product ID and a positive unit price."""
    return facts.where(F.isnotnull("product_id") & (F.col("unit_price") > 0))


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each product's effective-dated price history; the dimension stores only a mean price.

    The daily price is the most frequent price in that day's facts, with ties going to the lowest.
    Consecutive sale days at the same price form one period ending at ``valid_to`` (exclusive). Windows run
    over one row per product and day, so partition size is bounded by the date range even for best sellers.
    """
    date_window = Window.partitionBy("product_id").orderBy("valid_from")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_priced_facts(read_table(spark, source, FACT_TABLE))
        .groupBy("product_id", to_day().alias("valid_from"), "unit_price")
        .agg(F.count("*").alias("facts"))
        .groupBy("product_id", "valid_from")
        .agg(
            F.min(F.struct(-F.col("facts"), "unit_price"))["unit_price"].alias(
                "unit_price"
            )
        )
        .withColumns(
            {
                "is_change": ~F.col("unit_price").eqNullSafe(
                    F.lag("unit_price").over(date_window)
                ),
                "days_before": F.row_number().over(date_window) - 1,
                "all_days": F.count("*").over(unbounded_window),
            }
        )
        .where("is_change")
        .select(
            "product_id",
            "valid_from",
            F.lead("valid_from").over(date_window).alias("valid_to"),
            "unit_price",
            (
                F.coalesce(F.lead("days_before").over(date_window), "all_days")
                - F.col("days_before")
            ).alias("sale_days"),
        )
    )


def price_elasticity(
    spark: SparkSession, source: str, *, min_points: int = 30
) -> DataFrame:
    """Regress log quantity on log price (OLS) for each product with at least ``min_points`` sales and varying prices."""
    log_quantity = F.log("quantity")
    log_price = F.log(F.col("unit_price").cast("double"))
    quantity_varies = F.min("quantity") < F.max("quantity")
    return (
        filter_priced_facts(read_table(spark, source, FACT_TABLE))
        .where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("points"),
            F.when(quantity_varies, F.regr_slope(log_quantity, log_price))
            .otherwise(0.0)
            .alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.when(quantity_varies, F.regr_r2(log_quantity, log_price)).alias(
                "r_squared"
            ),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .where((F.col("points") >= min_points) & F.col("price_varies"))
        .drop("price_varies")
    )

"""Reports on guest sales and cancellations, which the cleaning step excludes from the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import deduplicate_lines
from tillworks.feed.rules import MAX_QUANTITY, any_of, get_size_rules
from tillworks.functions.dates import to_month_start, seconds_between
from tillworks.functions.fields import (
    parse_customer_id,
    is_cancellation,
    is_valid_customer_id,
    is_sale_time,
    sale_time,
)
from tillworks.functions.money import UNROUNDED_MONEY
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.schemas import LINES_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table


def get_sales_and_cancellations(lines: DataFrame) -> DataFrame:
    """Return valid, deduplicated sales and cancellations, including those without a customer or description."""
    quantity = F.col("quantity")
    return deduplicate_lines(
        lines.where(
            is_sale_time()
            & (F.col("unit_price") > 0)
            & quantity.between(-MAX_QUANTITY, MAX_QUANTITY)
            & (is_cancellation() | (quantity > 0))
            & ~any_of(get_size_rules().values())
        )
    )


def net_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly net revenue from the feed: sales to known customers plus guest sales, minus cancellations."""
    gross_sales = F.col("customer_sales") + F.col("guest_sales")
    cancelled_value = F.col("cancelled_value")
    return (
        get_sales_and_cancellations(read_table(spark, source, LINES_TABLE))
        .groupBy(to_month_start(sale_time()).alias("sale_month"))
        .agg(
            _sum_abs_amount_if(~is_cancellation() & F.isnotnull("customer_id")).alias(
                "customer_sales"
            ),
            _sum_abs_amount_if(~is_cancellation() & F.isnull("customer_id")).alias(
                "guest_sales"
            ),
            _sum_abs_amount_if(is_cancellation()).alias("cancelled_value"),
        )
        .withColumns(
            {
                "net_revenue": (gross_sales - cancelled_value).cast(UNROUNDED_MONEY),
                "cancellation_rate": F.try_divide(
                    cancelled_value.cast("double"), gross_sales.cast("double")
                ),
            }
        )
    )


def product_return_rates(
    spark: SparkSession, source: str, *, prior_lines: int = 50
) -> DataFrame:
    """Compute each product's return rate from the feed, since warehouse revenue does not reflect cancellations.

    ``return_rate`` is the share of the product's lines that are cancellations, smoothed by adding
    ``prior_lines`` pseudo-observations at the feed's overall rate. This keeps a product with two sales
    and one return from ranking first. ``times_usual`` is the ratio of the smoothed rate to the overall rate.
    """
    products = stage(
        get_sales_and_cancellations(
            read_table(spark, source, LINES_TABLE).where(F.isnotnull("stock_code"))
        )
        .groupBy("stock_code")
        .agg(
            F.count_if(~is_cancellation()).alias("sales"),
            F.count_if(is_cancellation()).alias("cancellations"),
            _sum_abs_amount_if(~is_cancellation()).alias("sold_value"),
            _sum_abs_amount_if(is_cancellation()).alias("cancelled_value"),
        )
    )
    line_count = F.col("sales") + F.col("cancellations")
    overall_rate = products.agg(F.sum("cancellations") / F.sum(line_count)).scalar()
    smoothed_rate = (F.col("cancellations") + overall_rate * prior_lines) / (
        line_count + prior_lines
    )
    return products.withColumns(
        {
            "return_rate": smoothed_rate,
            "times_usual": F.try_divide(smoothed_rate, overall_rate),
        }
    )


def cancellation_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of that product at or before it.

    This as-of join orders purchases and cancellations by time per customer and product, then forward-fills
    the latest purchase. That avoids joining each cancellation to all earlier purchases.
    """
    events = _get_cancellations_and_related_purchases(
        read_table(spark, source, LINES_TABLE)
    )
    purchase = F.when(~F.col("cancels"), F.struct("sold_at", "line_id", "quantity"))
    timeline = add_running_aggregates(
        events,
        ["customer_id", "stock_code"],
        ["sold_at", "cancels", "line_id"],
        maxima={"purchase": purchase},
    )
    return timeline.where("cancels").select(
        F.col("line_id").alias("cancel_line_id"),
        "customer_id",
        "stock_code",
        (-F.col("quantity").cast("bigint")).alias("cancelled_quantity"),
        F.col("purchase.line_id").alias("purchase_line_id"),
        F.col("purchase.quantity").alias("purchase_quantity"),
        (seconds_between(F.col("purchase.sold_at"), F.col("sold_at")) / 60)
        .cast("bigint")
        .alias("minutes_between"),
    )


def _get_cancellations_and_related_purchases(feed: DataFrame) -> DataFrame:
    """Return cancellations and all purchases with the same customer and product as a cancellation."""
    quantity = F.col("quantity")
    join_key = F.struct(parse_customer_id().alias("customer_id"), "stock_code")
    lines = feed.where(
        F.isnotnull("invoice_no")
        & F.isnotnull("stock_code")
        & F.when(is_cancellation(), quantity < 0).otherwise(quantity > 0)
        & is_valid_customer_id()
        & is_sale_time()
    )
    cancelled_keys = stage(
        lines.where(is_cancellation()).select(join_key.alias("item")).distinct()
    )
    matched = lookup_join(
        lines.withColumn("item", join_key),
        cancelled_keys,
        "item",
        spread_by="line_id",
        how="left_semi",
    )
    return deduplicate_lines(matched).select(
        parse_customer_id().alias("customer_id"),
        "stock_code",
        sale_time().alias("sold_at"),
        is_cancellation().alias("cancels"),
        "line_id",
        "quantity",
    )


def _sum_abs_amount_if(condition: Column) -> Column:
    """Return an aggregate expression that sums the absolute amounts of lines matching ``condition``."""
    return F.sum(
        F.when(condition, F.abs("quantity") * F.col("unit_price")).otherwise(0)
    ).cast(UNROUNDED_MONEY)

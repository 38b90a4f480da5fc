"""Product revenue rankings and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import money_sum
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.schemas import FACT_TABLE, PRODUCTS_TABLE
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.attributes import read_facts_with_country

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def top_products_per_country(
    spark: SparkSession, source: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each customer country and year.

    Each task emits only its local top ``count`` per country and year, which avoids skew from the
    domestic market. Product names are joined after the top-N filter.
    """
    warehouse = Warehouse(spark, source)
    products = warehouse.read(PRODUCTS_TABLE)
    matched_facts = lookup_join(
        read_facts_with_country(warehouse),
        products.select("product_id"),
        "product_id",
        spread_by="transaction_id",
        how="left_semi",
        keys_from=warehouse.read(FACT_TABLE),
    )
    rank_window = Window.partitionBy("country", "year").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        matched_facts.groupBy(
            "country", F.year("invoice_date").alias("year"), "product_id"
        )
        .agg(
            money_sum().alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= count)
        .join(products.withColumnRenamed("description", "product_name"), "product_id")
        .select(
            "country",
            "year",
            "position",
            "product_id",
            "stock_code",
            "product_name",
            "total_revenue",
            "total_quantity",
        )
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    revenue = F.col("revenue")
    revenue_before = F.col("revenue_before")
    total = F.col("total")
    product_revenue = (
        read_table(spark, source, FACT_TABLE)
        .where(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(money_sum().alias("revenue"))
        .where(revenue > 0)
    )
    ranked = add_running_aggregates(
        product_revenue,
        [],
        [revenue.desc(), "product_id"],
        sums={"products_before": F.lit(1), "revenue_before": revenue},
        totals={"total": revenue},
    )
    class_exprs = (
        F.when(revenue_before * 100 < total * percent, label)
        for label, percent in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "product_id",
        revenue,
        (F.col("products_before") + 1).alias("position"),
        ((revenue_before + revenue).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_exprs, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )

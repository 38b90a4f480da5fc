"""Measure revenue excluded from reports by null or unmatched foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.rules import any_of
from tillworks.functions.dates import to_month_start
from tillworks.functions.money import money_sum, money_sum_if
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.schemas import (
    CATEGORIES_TABLE,
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    PRODUCTS_TABLE,
)
from tillworks.sources.warehouse import Warehouse

# Dimension lookups in join order: (table, join key, foreign keys needed by later joins).
_REFERENCES = {
    "customer": (CUSTOMERS_TABLE, "customer_id", []),
    "product": (PRODUCTS_TABLE, "product_id", ["category_id"]),
    "category": (CATEGORIES_TABLE, "category_id", []),
    "date": (DATES_TABLE, "date_id", []),
}


def report_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly revenue excluded from reports because a fact's foreign key is null or unmatched.

    This explains why report totals differ from warehouse totals: the country report excludes
    ``without_customer``, the category reports ``without_category``, and the monthly and weekday reports
    ``without_date``. A fact may count in several of these columns. ``complete_share`` is the fraction of
    facts that match every dimension.
    """
    warehouse = Warehouse(spark, source)
    joined = facts = warehouse.read(FACT_TABLE)
    hot_keys = HotKeys(facts, "customer_id", "product_id", "date_id")
    for name, (table, join_key, foreign_keys) in _REFERENCES.items():
        dim_keys = warehouse.read(table).select(
            join_key, *foreign_keys, F.lit(True).alias(f"has_{name}")
        )
        key_source = hot_keys if join_key in facts.columns else joined
        joined = lookup_join(
            joined, dim_keys, join_key, spread_by="transaction_id", keys_from=key_source
        )
    missing_flags = {name: F.isnull(f"has_{name}") for name in _REFERENCES}
    return joined.groupBy(to_month_start().alias("sale_month")).agg(
        F.count("*").alias("transaction_count"),
        money_sum().alias("total_revenue"),
        *(
            money_sum_if(is_missing).alias(f"without_{name}")
            for name, is_missing in missing_flags.items()
        ),
        (F.count_if(~any_of(missing_flags.values())) / F.count("*")).alias(
            "complete_share"
        ),
    )

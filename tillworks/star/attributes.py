"""Dimension attribute lookups for facts and their aggregates."""

from pyspark.sql import DataFrame

from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.schemas import (
    CATEGORIES_TABLE,
    CUSTOMERS_TABLE,
    FACT_TABLE,
    PRODUCTS_TABLE,
)
from tillworks.sources.warehouse import Warehouse


def read_customer_countries(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(CUSTOMERS_TABLE).select("customer_id", "country")


def read_facts_with_country(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Read facts with the customer's country. An ``inner`` join drops facts with no matching customer."""
    facts = warehouse.read(FACT_TABLE)
    return lookup_join(
        facts,
        read_customer_countries(warehouse),
        "customer_id",
        spread_by="transaction_id",
        how=how,
    )


def read_product_catalogue(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Read products with product_name and category_name. An ``inner`` join drops those with no matching category."""
    products = warehouse.read(PRODUCTS_TABLE).withColumnRenamed(
        "description", "product_name"
    )
    categorized = lookup_join(
        products,
        warehouse.read(CATEGORIES_TABLE),
        "category_id",
        spread_by="product_id",
        how=how,
    )
    return categorized.select(
        "product_id", "stock_code", "product_name", "category_name"
    )


def with_category(
    warehouse: Warehouse,
    facts: DataFrame,
    *product_columns: str,
    how: str = "left",
    hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich facts with the product's category_name and any requested ``product_columns``."""
    products = warehouse.read(PRODUCTS_TABLE).select(
        "product_id", "category_id", *product_columns
    )
    with_product = lookup_join(
        facts,
        products,
        "product_id",
        spread_by="transaction_id",
        how=how,
        keys_from=hot_keys,
    )
    return lookup_join(
        with_product,
        warehouse.read(CATEGORIES_TABLE),
        "category_id",
        spread_by="transaction_id",
        how=how,
    )

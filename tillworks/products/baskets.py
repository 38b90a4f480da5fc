"""Market basket analysis. A basket is the set of products on one invoice, regardless of size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.baskets import (
    BOTH_SIDES,
    find_frequent_items,
    find_frequent_pairs,
    frequent_sets,
    filter_by_items,
)
from tillworks.operators.graphs import pagerank
from tillworks.operators.joins import lookup_join
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table


def get_basket_items(facts: DataFrame) -> DataFrame:
    """Return the distinct invoice and product pairs as ``basket`` and ``item``."""
    purchases_df = facts.where(F.isnotnull("product_id"))
    return stage(
        purchases_df.select(
            F.col("invoice_no").alias("basket"), F.col("product_id").alias("item")
        ).distinct()
    )


def compute_pair_supports(basket_items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent product pairs with basket counts for the pair and for each product."""
    item_supports_df = stage(find_frequent_items(basket_items_df, min_baskets))
    pair_counts_df = find_frequent_pairs(
        filter_by_items(basket_items_df, item_supports_df), min_baskets
    )
    enriched_df = pairs_df = stage(
        pair_counts_df.toDF("product_a", "product_b", "pair_baskets")
    )
    for side, other_side in BOTH_SIDES:
        side_supports_df = item_supports_df.toDF(f"product_{side}", f"baskets_{side}")
        enriched_df = lookup_join(
            enriched_df,
            side_supports_df,
            f"product_{side}",
            spread_by=f"product_{other_side}",
            keys_from=pairs_df,
        )
    return enriched_df.select(*pairs_df.columns, "baskets_a", "baskets_b")


def basket_pairs(
    spark: SparkSession, source: str, *, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs sharing at least ``min_baskets`` invoices, with confidence and lift, for cross-selling."""
    basket_items_df = get_basket_items(read_table(spark, source, FACT_TABLE))
    total_baskets = basket_items_df.agg(F.count_distinct("basket")).scalar()
    pair_baskets = F.col("pair_baskets")
    return compute_pair_supports(basket_items_df, min_baskets).withColumns(
        {
            "confidence_a_to_b": pair_baskets / F.col("baskets_a"),
            "confidence_b_to_a": pair_baskets / F.col("baskets_b"),
            "lift": pair_baskets.cast("double")
            * total_baskets
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        }
    )


def frequent_itemsets(
    spark: SparkSession,
    source: str,
    *,
    min_baskets: int = 20,
    min_support: float = 0.001,
) -> DataFrame:
    """Return all frequent itemsets of two or more products as bundle candidates.

    An itemset must appear in at least ``min_baskets`` baskets and at least a ``min_support`` fraction of all baskets.
    """
    basket_items_df = get_basket_items(read_table(spark, source, FACT_TABLE))
    (total_baskets,) = basket_items_df.agg(F.count_distinct("basket")).first()
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets)
    )
    return frequent_sets(basket_items_df, min_support_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("itemset"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def product_copurchase_rank(
    spark: SparkSession,
    source: str,
    *,
    min_baskets: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank products by centrality in the co-purchase graph to identify anchor products.

    Products that share at least ``min_baskets`` invoices are connected by an edge weighted by the shared
    invoice count. The score is the weighted PageRank.
    """
    basket_items_df = get_basket_items(read_table(spark, source, FACT_TABLE))
    edges_df = find_frequent_pairs(
        filter_by_items(
            basket_items_df, stage(find_frequent_items(basket_items_df, min_baskets))
        ),
        min_baskets,
    )
    return pagerank(edges_df, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )

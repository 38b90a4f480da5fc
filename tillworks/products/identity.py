"""Entity resolution for stock codes and names that refer to the same product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import normalize_name
from tillworks.operators.frames import union_all
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join
from tillworks.products.name_variants import match_name_variants, bag_of_words_hash
from tillworks.schemas import LINES_TABLE, PRODUCTS_TABLE
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.sources.warehouse import Warehouse, read_table


def count_product_names(lines: DataFrame) -> DataFrame:
    """Return each stock code's normalized names with a ``lines`` count; a name may appear once per raw spelling.

    Lines without a positive price are excluded because they contain warehouse notes instead of product names.
    """
    return (
        lines.where(F.isnotnull("stock_code") & (F.col("unit_price") > 0))
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("lines"))
        .select("stock_code", normalize_name("description").alias("name"), "lines")
        .where(F.col("name") != "")
    )


def product_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group stock codes that share a product name, directly or transitively, to find relisted products.

    Each code is linked only to the minimum code for each of its names, which avoids all-pairs edges.
    """
    name_counts_df = stage(count_product_names(read_table(spark, source, LINES_TABLE)))
    min_codes_df = name_counts_df.groupBy("name").agg(
        F.min("stock_code").alias("anchor")
    )
    edges_df = lookup_join(
        name_counts_df, min_codes_df, "name", spread_by="stock_code"
    ).select("stock_code", "anchor")
    components_df = connected_components(edges_df).toDF("stock_code", "group_code")
    group_sizes_df = components_df.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes_df = (
        name_counts_df.select("stock_code")
        .distinct()
        .join(components_df, "stock_code", "left")
    )
    grouped_df = codes_df.withColumn(
        "group_code", F.coalesce("group_code", "stock_code")
    )
    with_sizes_df = lookup_join(
        grouped_df,
        group_sizes_df,
        "group_code",
        spread_by="stock_code",
        keys_from=components_df,
    )
    return with_sizes_df.select("stock_code", "group_code", "group_size").fillna(
        {"group_size": 1}
    )


def product_fuzzy_merge(spark: SparkSession, source: str) -> DataFrame:
    """Merge product names that differ by abbreviations, word order or typos into catalogue entries.

    Returns one row per stock code and name in the feed or the product dimension, with its canonical
    ``entry_name``: the most frequent full spelling. ``match`` is the match type between the name and its entry
    (``same``, ``word_order``, ``abbreviation`` or ``typo``). ``entry_code`` is the stock code sold most
    often under the entry's name, and ``entry_codes`` is the number of codes merged into the entry.
    Names that differ by a real word or a number, such as a colour or a pack size, are not merged.
    """
    warehouse = Warehouse(spark, source)
    catalogue_df = warehouse.read(PRODUCTS_TABLE).select(
        "stock_code", normalize_name("description").alias("name")
    )
    names_df = stage(
        union_all(
            [
                count_product_names(warehouse.read(LINES_TABLE)),
                catalogue_df.where(F.col("name") != ""),
            ]
        )
        .groupBy("stock_code", "name")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.bool_or(F.isnull("lines")).alias("in_catalogue"),
        )
        .withColumn("bag", bag_of_words_hash(F.col("name")))
    )
    with ScratchDir(spark) as scratch:
        edges_df = stage(match_name_variants(names_df, scratch))
    components_df = connected_components(edges_df.select("bag", "target")).toDF(
        "bag", "entry"
    )
    variants_df = stage(
        components_df.join(edges_df.select("bag", "kind"), "bag", "full")
    )
    joined_df = lookup_join(names_df, variants_df, "bag", spread_by="stock_code")
    merged_df = stage(joined_df.withColumn("entry", F.coalesce("entry", "bag")))

    canonical = F.min(
        F.struct(
            F.isnotnull("kind"),
            -F.col("lines"),
            ~F.col("in_catalogue"),
            "name",
            "stock_code",
        )
    )
    entries_df = merged_df.groupBy("entry").agg(
        canonical["name"].alias("entry_name"),
        canonical["stock_code"].alias("entry_code"),
        F.count_distinct("stock_code").alias("entry_codes"),
    )
    match_type = F.when(F.col("name") == F.col("entry_name"), "same").otherwise(
        F.coalesce("kind", F.lit("word_order"))
    )
    return lookup_join(merged_df, entries_df, "entry", spread_by="stock_code").select(
        "stock_code",
        "name",
        "lines",
        "in_catalogue",
        match_type.alias("match"),
        "entry_name",
        "entry_code",
        "entry_codes",
    )

"""Consistency checks within the feed and between the feed and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import (
    filter_valid_lines,
    get_loadable_lines,
    normalize_lines,
)
from tillworks.feed.rules import any_of
from tillworks.functions.dates import to_day
from tillworks.functions.fields import parse_customer_id, sale_time
from tillworks.functions.money import booked_amount, money_sum
from tillworks.functions.text import normalize_name, trim_whitespace
from tillworks.operators.frames import union_all
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.schemas import (
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    LINES_TABLE,
    PRODUCTS_TABLE,
)
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.attributes import read_customer_countries
from tillworks.star.facts import with_stock_code


def fact_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Find loadable lines whose customer, product or date is not yet in the dimension tables.

    A load that joined facts to the dimensions without updating them first would silently drop these lines.
    """
    warehouse = Warehouse(spark, source)
    feed = warehouse.read(LINES_TABLE)
    feed_keys = normalize_lines(feed).select(
        "customer_id", "stock_code", to_day().alias("full_date")
    )
    hot_keys = HotKeys(feed_keys, *feed_keys.columns)
    lookups = {
        "missing_customer": (CUSTOMERS_TABLE, "customer_id"),
        "missing_product": (PRODUCTS_TABLE, "stock_code"),
        "missing_date": (DATES_TABLE, "full_date"),
    }
    lines = get_loadable_lines(feed).withColumn("full_date", to_day())
    for flag, (table, join_key) in lookups.items():
        dim_keys = (
            warehouse.read(table).groupBy(join_key).agg(F.lit(True).alias("is_known"))
        )
        lines = lookup_join(
            lines, dim_keys, join_key, spread_by="line_id", keys_from=hot_keys
        )
        lines = lines.withColumn(flag, F.isnull("is_known")).drop("is_known")
    return lines.where(any_of(map(F.col, lookups))).select(
        "line_id", *feed_keys.columns, *lookups
    )


def feed_warehouse_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile redelivered invoices against the stored facts, returning mismatches by invoice and product.

    ``status`` is ``feed_only``, ``warehouse_only``, or ``differs`` (total quantity or amount does not match).
    The fact table is read once and filtered to the feed's invoices before further processing.
    """
    warehouse = Warehouse(spark, source)
    feed = stage(
        get_loadable_lines(warehouse.read(LINES_TABLE)).select(
            "line_id",
            "invoice_no",
            "stock_code",
            F.col("quantity").alias("feed_quantity"),
            booked_amount().alias("feed_amount"),
        )
    )
    feed_invoices = stage(feed.select("invoice_no").distinct())
    facts = lookup_join(
        warehouse.read(FACT_TABLE),
        feed_invoices,
        "invoice_no",
        spread_by="transaction_id",
        how="left_semi",
    )
    facts = stage(
        facts.select(
            "transaction_id", "invoice_no", "product_id", "quantity", "total_amount"
        )
    )
    stored_facts = with_stock_code(warehouse, facts).withColumnsRenamed(
        {"quantity": "stored_quantity", "total_amount": "stored_amount"}
    )
    redelivered_invoices = stage(stored_facts.select("invoice_no").distinct())
    inputs = [
        lookup_join(
            feed,
            redelivered_invoices,
            "invoice_no",
            spread_by="line_id",
            how="left_semi",
        ),
        stored_facts,
    ]
    differs = (F.col("feed_quantity") != F.col("stored_quantity")) | (
        F.col("feed_amount") != F.col("stored_amount")
    )
    status = (
        F.when(F.isnull("stored_quantity"), "feed_only")
        .when(F.isnull("feed_quantity"), "warehouse_only")
        .when(differs, "differs")
    )
    measures = {
        "feed_quantity": F.sum,
        "feed_amount": money_sum,
        "stored_quantity": F.sum,
        "stored_amount": money_sum,
    }
    return (
        union_all(inputs)
        .groupBy("invoice_no", "stock_code")
        .agg(*(agg_func(name).alias(name) for name, agg_func in measures.items()))
        .select("invoice_no", "stock_code", status.alias("status"), *measures)
        .where(F.col("status").isNotNull())
    )


def invoice_header_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or sale times, which distorts order counts.

    Surrounding whitespace, leading zeros, nulls and malformed values do not count as conflicts.
    """
    headers = (
        read_table(spark, source, LINES_TABLE)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "customer_id", "country", "invoice_date")
        .agg(F.count("*").alias("lines"))
    )
    parsed_cols = {
        "customers": parse_customer_id(),
        "countries": trim_whitespace("country"),
        "sale_times": sale_time(),
    }
    return (
        headers.withColumns(parsed_cols)
        .groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("lines"),
            *(F.count_distinct(name).alias(name) for name in parsed_cols)
        )
        .where(F.greatest(*parsed_cols) > 1)
    )


def product_description_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find stock codes with multiple descriptions, reporting the first (which loads use) and the most frequent."""
    description_counts = (
        get_loadable_lines(read_table(spark, source, LINES_TABLE))
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("uses"), F.min("line_id").alias("line_id"))
    )
    return (
        description_counts.groupBy("stock_code")
        .agg(
            F.sum("uses").alias("lines"),
            F.count("*").alias("wordings"),
            F.min_by("description", "line_id").alias("first_description"),
            F.min_by("description", F.struct(-F.col("uses"), "line_id")).alias(
                "common_description"
            ),
            F.max("uses").alias("common_lines"),
        )
        .where(F.col("wordings") > 1)
    )


def customer_country_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find existing customers whose stored country differs from the one on their latest sale in the feed.

    Loads never update a stored country, so country reports drift as customers move. ``status`` is
    ``missing`` if the stored country is null, ``spelling`` if only case or whitespace differs, and ``moved``
    otherwise. ``first_seen`` and ``last_seen`` cover the sales with the feed's country. Ties on
    ``last_seen`` go to the country name that sorts last.
    """
    warehouse = Warehouse(spark, source)
    latest = F.max(F.struct("last_seen", "country", "first_seen"))
    feed_countries = (
        normalize_lines(filter_valid_lines(warehouse.read(LINES_TABLE)))
        .where(F.col("country") != "")
        .groupBy("customer_id", "country")
        .agg(
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
        .groupBy("customer_id")
        .agg(
            latest["country"].alias("feed_country"),
            *(latest[col].alias(col) for col in ("first_seen", "last_seen"))
        )
    )
    status = (
        F.when(F.isnull("country"), "missing")
        .when(normalize_name("country") == normalize_name("feed_country"), "spelling")
        .otherwise("moved")
    )
    return (
        read_customer_countries(warehouse)
        .join(feed_countries, "customer_id")
        .where(~F.col("country").eqNullSafe(F.col("feed_country")))
        .withColumn("status", status)
        .withColumnRenamed("country", "stored_country")
    )

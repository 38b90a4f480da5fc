"""Idempotent fact table repairs. Each repair saves the affected rows to an audit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.operators.joins import lookup_join
from tillworks.schemas import TABLE_SCHEMAS, DATES_TABLE, FACT_TABLE
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse
from tillworks.star.dimensions import DATE_DIMENSION, extend_dimension
from tillworks.star.facts import get_surrogate_key_lookup
from tillworks.star.ids import last_id
from tillworks.star.layout import (
    month_partition_filter,
    rewrite_facts,
    collect_sale_months,
)
from tillworks.star.monthly import mark_stale

REMOVED_FACTS_TABLE = "removed_facts"
REPAIRED_FACTS_TABLE = "mended_facts"


def find_double_loaded_facts(facts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return facts that duplicate a sale from an earlier load, with the original's ID as ``kept_transaction_id``.

    Identical facts within one load are legitimate. Facts without a load timestamp cannot be ordered and are ignored.
    """
    sale_key = [
        "invoice_no",
        "customer_id",
        "product_id",
        "date_id",
        "invoice_date",
        "quantity",
        "unit_price",
    ]
    timestamped = facts.where(F.col("created_at").isNotNull())
    duplicate_keys = scratch.stage(
        timestamped.groupBy(*sale_key)
        .agg(
            F.min("created_at").alias("first_load"),
            F.max("created_at").alias("last_load"),
        )
        .where(F.col("first_load") < F.col("last_load"))
        .select(F.struct(*sale_key).alias("sale"), "first_load")
    )
    candidates = scratch.stage(
        lookup_join(
            timestamped.withColumn("sale", F.struct(*sale_key)),
            duplicate_keys,
            "sale",
            spread_by="transaction_id",
            how="inner",
        )
    )
    is_original = F.col("created_at") == F.col("first_load")
    originals = (
        candidates.where(is_original)
        .groupBy("sale")
        .agg(F.min("transaction_id").alias("kept_transaction_id"))
    )
    duplicates = lookup_join(
        candidates.where(~is_original), originals, "sale", spread_by="transaction_id"
    )
    return duplicates.select(*facts.columns, "kept_transaction_id")


def fact_double_load_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove and return the duplicate facts appended by a repeated load.

    Removed rows are saved to ``removed_facts``. Only the affected monthly partitions are rewritten.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with ScratchDir(spark) as scratch, warehouse.transaction():
        removed = warehouse.append(
            REMOVED_FACTS_TABLE,
            find_double_loaded_facts(warehouse.read(FACT_TABLE), scratch),
        )
        _replace_facts(warehouse, removed, replacements=removed.where(F.lit(False)))
    return removed.select(
        "transaction_id",
        "invoice_no",
        "total_amount",
        "created_at",
        "kept_transaction_id",
    )


def fact_derived_columns_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute the derived columns date_id and total_amount where they are wrong, and return the changes.

    A fact whose date_id does not reference its sale date is missing from the monthly metrics, or counted
    in the wrong month. Its date_id is corrected, adding the sale date to the date dimension if needed.
    total_amount is reset to quantity times unit price, unless that would overflow the column. The original
    rows are saved to ``mended_facts``, and only the affected monthly partitions are rewritten.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    expected_amount = (F.col("quantity") * F.col("unit_price")).try_cast(
        TABLE_SCHEMAS[FACT_TABLE]["total_amount"]
    )
    dates = warehouse.read(DATES_TABLE).select(
        "date_id", F.col("full_date").alias("filed_under")
    )
    invalid_facts = (
        lookup_join(
            warehouse.read(FACT_TABLE), dates, "date_id", spread_by="transaction_id"
        )
        .withColumns(
            {
                "full_date": to_day(),
                "right_amount": F.coalesce(expected_amount, "total_amount"),
            }
        )
        .where(
            ~F.col("filed_under").eqNullSafe(F.col("full_date"))
            | (F.col("total_amount") != F.col("right_amount"))
        )
    )
    with warehouse.transaction():
        invalid_facts = warehouse.append(REPAIRED_FACTS_TABLE, invalid_facts)
        extend_dimension(warehouse, DATE_DIMENSION, invalid_facts)
        rekeyed_facts = lookup_join(
            invalid_facts.drop("date_id"),
            get_surrogate_key_lookup(warehouse, DATES_TABLE),
            "full_date",
            spread_by="transaction_id",
        )
        _replace_facts(
            warehouse,
            invalid_facts,
            rekeyed_facts.withColumn("total_amount", F.col("right_amount")),
        )
    return invalid_facts.select(
        "transaction_id",
        "invoice_no",
        F.col("filed_under").alias("old_full_date"),
        "full_date",
        F.col("total_amount").alias("old_total_amount"),
        F.col("right_amount").alias("total_amount"),
    )


def _replace_facts(
    warehouse: Warehouse, outdated: DataFrame, replacements: DataFrame
) -> None:
    """Replace ``outdated`` facts with ``replacements`` from the same months, rewriting only those partitions."""
    if months := collect_sale_months(outdated):
        last_id(warehouse, FACT_TABLE)
        unchanged = warehouse.read(FACT_TABLE, month_partition_filter(months)).join(
            outdated, "transaction_id", "left_anti"
        )
        rewrite_facts(
            warehouse,
            unchanged.unionByName(replacements.select(*unchanged.columns)),
            month_partition_filter(months),
        )
        mark_stale(warehouse)

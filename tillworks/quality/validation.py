"""Warehouse validation: summary metrics and checks for constraints that file storage does not enforce."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import time_text
from tillworks.functions.money import money_sum
from tillworks.operators.frames import explode_records, union_all
from tillworks.operators.sieves import split_duplicate_candidates
from tillworks.schemas import (
    CATEGORIES_TABLE,
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    MAX_CALENDAR_NAME_LENGTH,
    MAX_TEXT_LENGTH,
    PRODUCTS_TABLE,
    STAR_TABLES,
)
from tillworks.sources.warehouse import Warehouse, read_table

# Star schema constraints: foreign keys, unique keys, required columns and maximum string lengths.
FOREIGN_KEYS = {
    "customer_reference": (FACT_TABLE, "customer_id", CUSTOMERS_TABLE),
    "product_reference": (FACT_TABLE, "product_id", PRODUCTS_TABLE),
    "date_reference": (FACT_TABLE, "date_id", DATES_TABLE),
    "category_reference": (PRODUCTS_TABLE, "category_id", CATEGORIES_TABLE),
}
UNIQUE_KEYS = {
    FACT_TABLE: ("fact_key", ["transaction_id"]),
    CUSTOMERS_TABLE: ("customer_key", ["customer_id"]),
    PRODUCTS_TABLE: ("product_key", ["product_id", "stock_code"]),
    DATES_TABLE: ("date_key", ["date_id", "full_date"]),
}
REQUIRED_COLUMNS = {
    FACT_TABLE: [
        "transaction_id",
        "invoice_no",
        "invoice_date",
        "quantity",
        "unit_price",
    ],
    CUSTOMERS_TABLE: ["customer_id"],
    PRODUCTS_TABLE: ["product_id", "stock_code"],
    DATES_TABLE: ["date_id", "full_date"],
}
TEXT_LIMITS = {
    FACT_TABLE: {"invoice_no": MAX_TEXT_LENGTH},
    CUSTOMERS_TABLE: {"country": MAX_TEXT_LENGTH},
    PRODUCTS_TABLE: {"stock_code": MAX_TEXT_LENGTH},
    DATES_TABLE: {
        "month_name": MAX_CALENDAR_NAME_LENGTH,
        "day_name": MAX_CALENDAR_NAME_LENGTH,
    },
}


def build_validation_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single row with table row counts, the negative amount count, total revenue and the date range."""
    first_invoice = F.min("invoice_date")
    last_invoice = F.max("invoice_date")
    return warehouse.read(FACT_TABLE).agg(
        F.count("*").alias("transaction_count"),
        row_count(warehouse, CUSTOMERS_TABLE).alias("customer_count"),
        row_count(warehouse, PRODUCTS_TABLE).alias("product_count"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        money_sum().alias("total_revenue"),
        first_invoice.alias("first_invoice"),
        last_invoice.alias("last_invoice"),
        F.concat(
            time_text(first_invoice), F.lit(" to "), time_text(last_invoice)
        ).alias("date_range"),
    )


def row_count(warehouse: Warehouse, table: str) -> Column:
    """Return a table's row count as a scalar subquery."""
    return warehouse.read(table).agg(F.count("*")).scalar()


def format_validation(summary: Row) -> str:
    """Format the row from :func:`build_validation_summary` as a human-readable report."""
    revenue = "none" if summary.total_revenue is None else f"{summary.total_revenue:,}"
    metrics = {
        "Transactions": f"{summary.transaction_count:,}",
        "Customers": f"{summary.customer_count:,}",
        "Products": f"{summary.product_count:,}",
        "Negative amounts": f"{summary.negative_amounts:,}",
        "Sales from": summary.date_range or "none",
        "Revenue": revenue,
    }
    return "\n".join(
        [
            "Warehouse validation",
            *(f"  {label:<18}{value}" for label, value in metrics.items()),
        ]
    )


def warehouse_validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Return post-load validation metrics: row counts, negative amounts, total revenue and date range.

    The CLI prints them using :func:`format_validation`.
    """
    return build_validation_summary(Warehouse(spark, source))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each of the four star schema tables."""
    warehouse = Warehouse(spark, source)
    return union_all(
        warehouse.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in STAR_TABLES
    )


def warehouse_constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each unique key, foreign key and column constraint that a database would enforce."""
    warehouse = Warehouse(spark, source)
    violations = [
        _find_table_violations(table, warehouse.read(table)) for table in STAR_TABLES
    ]
    for check, (table, column, parent) in FOREIGN_KEYS.items():
        fk_counts = (
            warehouse.read(table)
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("rows"))
        )
        orphan_keys = fk_counts.join(warehouse.read(parent), column, "left_anti")
        violations.append(
            orphan_keys.agg(
                F.lit(check).alias("check_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"),
            )
        )
    return (
        union_all(violations)
        .groupBy("check_name")
        .agg(F.sum("violations").alias("violations"))
    )


def fact_grain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicates that violate the fact table's grain of one row per invoice and product.

    A ``loads`` value above 1 suggests a repeated load rather than duplicates within the invoice.
    """
    facts = read_table(spark, source, FACT_TABLE).where(F.col("product_id").isNotNull())
    _, duplicate_candidates = split_duplicate_candidates(
        facts, ["invoice_no", "product_id"]
    )
    per_load = duplicate_candidates.groupBy(
        "invoice_no", "product_id", "created_at"
    ).agg(
        F.count("*").alias("facts"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.min("transaction_id").alias("transaction_id"),
    )
    return (
        per_load.groupBy("invoice_no", "product_id")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.count("created_at").alias("loads"),
            F.sum("quantity").alias("total_quantity"),
            money_sum().alias("total_revenue"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
        .where(F.col("fact_rows") > 1)
    )


def _find_table_violations(table: str, df: DataFrame) -> DataFrame:
    """Count violations of the constraints that can be checked in one pass over a single table."""
    key_check, key_columns = UNIQUE_KEYS[table]
    has_null = F.array_contains(
        F.array(*(F.isnull(column) for column in REQUIRED_COLUMNS[table])), True
    )
    counts = {
        key_check: sum(
            F.count(column) - F.count_distinct(column) for column in key_columns
        ),
        "required_values": F.count_if(has_null),
        "text_length": sum(
            F.count_if(F.length(column) > limit)
            for column, limit in TEXT_LIMITS[table].items()
        ),
    }
    if table == FACT_TABLE:
        counts["quantity_positive"] = F.count_if(F.col("quantity") <= 0)
        counts["total_amount"] = F.count_if(
            F.col("total_amount") != F.col("quantity") * F.col("unit_price")
        )
    totals = df.agg(
        *(count.alias(f"{check}_violations") for check, count in counts.items())
    )
    violations = (
        {"check_name": check, "violations": F.col(f"{check}_violations")}
        for check in counts
    )
    return totals.select(explode_records(*violations))

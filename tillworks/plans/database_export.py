"""Export the star schema as files for bulk loading into a relational database.

A single constraint violation aborts an entire bulk load, so violating rows are quarantined first.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.rules import any_of, first_violation
from tillworks.functions.money import MONEY, unrounded_amount
from tillworks.operators.frames import union_all
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.schemas import (
    AMOUNT_BOUND,
    TABLE_SCHEMAS,
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    MAX_CALENDAR_NAME_LENGTH,
    MAX_TEXT_LENGTH,
    PRODUCTS_TABLE,
    STAR_TABLES,
    to_ddl,
)
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse

LOAD_SCRIPT = "load.sql"
EXPORTED = "exported"

_DIMENSION_ID_COLUMNS = {
    CUSTOMERS_TABLE: "customer_id",
    PRODUCTS_TABLE: "product_id",
    DATES_TABLE: "date_id",
}
_UNIQUE_COLUMNS = {PRODUCTS_TABLE: "stock_code", DATES_TABLE: "full_date"}
_LENGTH_LIMITS = {
    **dict.fromkeys(["invoice_no", "stock_code", "country"], MAX_TEXT_LENGTH),
    **dict.fromkeys(["month_name", "day_name"], MAX_CALENDAR_NAME_LENGTH),
}

# The target database has no categories and computes each fact's amount itself.
_EXCLUDED_COLUMNS = ("category_id", "total_amount")

# Null is written as an empty field and an empty string as "". Files are kept small because each is read by one task.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}


def warehouse_database_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as CSV files with a load script, and return row counts by table and outcome.

    A row is rejected with the first check it fails: ``too_long``, ``duplicate_key`` (a lower id has the same stock
    code or date), ``bad_quantity``, ``amount_range`` or ``bad_reference`` (no matching exported dimension row).
    Rejected rows go to the ``held_back_<table>`` tables. The ``exported`` metrics are read back from the files.

    Each export writes to a new directory in ``target`` and supersedes the previous one once ``load.sql``, a
    PostgreSQL ``psql`` script, points to its files. The database needs 64-bit ids; no connection is made to it.
    """
    source_warehouse = Warehouse(spark, source)
    target_warehouse = Warehouse.for_output(spark, target)
    export_dir = f"{target_warehouse.folder}/export-{uuid4().hex}"

    def export_table(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        checked_df = scratch.stage(
            df.select(*TABLE_SCHEMAS[table], first_violation(checks).alias("outcome"))
        )
        valid_df = checked_df.where(F.isnull("outcome")).select(
            *_get_export_columns(table)
        )
        run_concurrently(
            spark,
            lambda: valid_df.write.options(**_CSV_FORMAT, **_WRITE_OPTIONS).csv(
                f"{export_dir}/{table}"
            ),
            lambda: target_warehouse.replace(
                f"held_back_{table}", checked_df.where(F.isnotnull("outcome"))
            ),
        )
        return valid_df

    with ScratchDir(spark) as scratch, target_warehouse.transaction():
        export_tasks = (
            partial(
                export_table, table, *_build_dimension_checks(source_warehouse, table)
            )
            for table in _DIMENSION_ID_COLUMNS
        )
        dimensions_by_key = dict(
            zip(
                _DIMENSION_ID_COLUMNS.values(),
                run_concurrently(spark, *export_tasks),
                strict=True,
            )
        )
        export_table(
            FACT_TABLE,
            *_build_fact_checks(source_warehouse.read(FACT_TABLE), dimensions_by_key),
        )
    target_warehouse.files.create(
        f"{target_warehouse.folder}/{LOAD_SCRIPT}",
        _build_load_script(target_warehouse, export_dir).encode(),
        overwrite=True,
    )

    reader = spark.read.options(
        **_CSV_FORMAT, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    outcome_dfs = []
    for table in STAR_TABLES:
        exported_df = reader.csv(
            f"{export_dir}/{table}", to_ddl(_get_export_columns(table))
        ).withColumn("outcome", F.lit(EXPORTED))
        amount = (
            (unrounded_amount() if table == FACT_TABLE else F.lit(None))
            .cast(MONEY)
            .alias("amount")
        )
        combined_df = union_all(
            [exported_df, target_warehouse.read(f"held_back_{table}")]
        )
        outcome_dfs.append(
            combined_df.select(F.lit(table).alias("table_name"), "outcome", amount)
        )
    totals = F.count("*").alias("row_count"), F.sum("amount").alias("revenue")
    return union_all(outcome_dfs).groupBy("table_name", "outcome").agg(*totals)


def _get_export_columns(table: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name not in _EXCLUDED_COLUMNS
    }


def _exceeds_length_limit(table: str) -> Column:
    return any_of(
        F.length(name) > limit
        for name, limit in _LENGTH_LIMITS.items()
        if name in TABLE_SCHEMAS[table]
    )


def _build_dimension_checks(
    warehouse: Warehouse, table: str
) -> tuple[DataFrame, dict[str, Column]]:
    dimension_df = warehouse.read(table)
    id_column = _DIMENSION_ID_COLUMNS[table]
    checks = {"too_long": _exceeds_length_limit(table)}
    if natural_key := _UNIQUE_COLUMNS.get(table):
        min_ids_df = dimension_df.groupBy(natural_key).agg(
            F.min(id_column).alias("lowest_id")
        )
        dimension_df = lookup_join(
            dimension_df, min_ids_df, natural_key, spread_by=id_column
        )
        checks["duplicate_key"] = F.col("lowest_id") < F.col(id_column)
    return dimension_df, checks


def _build_fact_checks(
    facts: DataFrame, dimensions_by_key: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    hot_keys = HotKeys(facts, *dimensions_by_key)
    for key, dimension_df in dimensions_by_key.items():
        exported_keys_df = dimension_df.select(key, F.lit(True).alias(f"known_{key}"))
        facts = lookup_join(
            facts, exported_keys_df, key, spread_by="transaction_id", keys_from=hot_keys
        )
    return facts, {
        "too_long": _exceeds_length_limit(FACT_TABLE),
        "bad_quantity": F.col("quantity") <= 0,
        "amount_range": F.abs(unrounded_amount()) >= AMOUNT_BOUND,
        "bad_reference": any_of(
            F.isnotnull(key) & F.isnull(f"known_{key}") for key in dimensions_by_key
        ),
    }


def _build_load_script(warehouse: Warehouse, export_dir: str) -> str:
    """Build a script that loads all files in one transaction, dimensions first. Paths are relative to its directory."""
    copy_commands = [
        f"\\copy {table} ({', '.join(_get_export_columns(table))}) FROM '{path.removeprefix(f'{warehouse.folder}/')}' "
        "WITH (FORMAT csv, HEADER, ENCODING 'UTF8')"
        for table in STAR_TABLES
        for path in warehouse.files.matching(f"{export_dir}/{table}/*.csv")
    ]
    return "\n".join(
        ["\\set ON_ERROR_STOP on", "BEGIN;", *copy_commands, "COMMIT;", ""]
    )

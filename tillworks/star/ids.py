"""Surrogate key high-water marks for each table. They are committed with the rows, so ids are never reused."""

from collections.abc import Iterable

from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.schemas import (
    TABLE_SCHEMAS,
    DATES_TABLE,
    FACT_TABLE,
    PRODUCTS_TABLE,
    SURROGATE_KEYS,
)
from tillworks.sources.warehouse import Warehouse


def last_id(warehouse: Warehouse, table: str) -> int:
    """Return the highest id used so far. The data is scanned only once, before the first load into the table."""
    init_id_high_water_marks(warehouse, [table])
    return warehouse.marks[_high_water_mark_property(table)]


def init_id_high_water_marks(
    warehouse: Warehouse,
    tables: Iterable[str] = (FACT_TABLE, PRODUCTS_TABLE, DATES_TABLE),
) -> int | None:
    """Initialize any missing id high-water marks for the given tables in a single scan before a load.

    For star tables, the scan covers every fact. Returns the fact count, or None if no scan was needed.
    """
    id_columns = {
        table: SURROGATE_KEYS[table]
        for table in tables
        if _high_water_mark_property(table) not in warehouse.marks
    }
    if not id_columns:
        return None
    stats = _scan_max_ids(warehouse, *id_columns.values())
    for table, column in id_columns.items():
        warehouse.marks[_high_water_mark_property(table)] = stats.get(column) or 0
    return stats.get("facts", 0)


def update_id_high_water_mark(
    warehouse: Warehouse, table: str, max_id: int | None
) -> None:
    """Advance the high-water mark to the highest id written. ``max_id`` is None for an empty write."""
    warehouse.marks[_high_water_mark_property(table)] = max(
        last_id(warehouse, table), max_id or 0
    )


def _scan_max_ids(warehouse: Warehouse, *columns: str) -> dict[str, int | None]:
    """Return the maximum id in each column, plus the fact count under ``facts``.

    Foreign keys are scanned too, so that a new dimension member never gets an id that orphaned facts reference.
    """
    columns_by_table = {
        table: [column for column in columns if column in TABLE_SCHEMAS[table]]
        for table in TABLE_SCHEMAS
    }
    tables_to_scan = [
        table
        for table in TABLE_SCHEMAS
        if columns_by_table[table]
        and warehouse.has(table)
        and warehouse.locations(table)
    ]
    id_dfs = [
        warehouse.read(table).select(
            *columns_by_table[table], F.lit(table == FACT_TABLE).alias("is_fact")
        )
        for table in tables_to_scan
    ]
    max_exprs = (F.max(column).alias(column) for column in columns)
    return (
        union_all(id_dfs)
        .agg(*max_exprs, F.count_if("is_fact").alias("facts"))
        .first()
        .asDict()
        if id_dfs
        else {}
    )


def _high_water_mark_property(table: str) -> str:
    return f"{table}.last_id"

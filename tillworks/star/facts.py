"""Loading and restating the fact table."""

import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import get_loadable_lines
from tillworks.functions.dates import to_day, is_in_months, to_month_start
from tillworks.functions.fields import sale_time
from tillworks.functions.money import (
    booked_amount,
    booked_price,
    money_sum,
    money_sum_if,
)
from tillworks.operators.frames import observe_metrics
from tillworks.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    lookup_join_hot_keys,
)
from tillworks.operators.upsert import assign_surrogate_keys
from tillworks.schemas import (
    TABLE_SCHEMAS,
    DATES_TABLE,
    FACT_TABLE,
    LINES_TABLE,
    PRODUCTS_TABLE,
    STAR_TABLES,
    SURROGATE_KEYS,
)
from tillworks.session import run_concurrently, use_zstd_compression
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.sources.warehouse import PartitionFilter, Warehouse, read_table
from tillworks.star.dimensions import (
    DimensionKeyCounts,
    add_missing_members,
    read_dimension,
)
from tillworks.star.ids import last_id, update_id_high_water_mark
from tillworks.star.layout import (
    PARTITION_COLUMNS,
    get_sort_columns,
    month_partition_filter,
    rewrite_facts,
    collect_sale_months,
    sort_key,
    range_partition_facts,
)
from tillworks.star.monthly import mark_stale

_NATURAL_KEYS = {PRODUCTS_TABLE: "stock_code", DATES_TABLE: "full_date"}

# Approximate maximum rows sorted per task, so that larger loads add tasks instead of spilling to disk.
_FACTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FactLoadResult:
    """The written facts, each with its source line_id, plus their row count and total revenue."""

    rows: DataFrame
    count: int
    revenue: Decimal


def get_surrogate_key_lookup(warehouse: Warehouse, table: str) -> DataFrame:
    """Return one surrogate key per stock code or date, so that duplicate dimension rows cannot fan out a join."""
    id_column = SURROGATE_KEYS[table]
    return (
        read_dimension(warehouse, table)
        .groupBy(_NATURAL_KEYS[table])
        .agg(F.min(id_column).alias(id_column))
    )


def resolve_keys_and_partition(
    warehouse: Warehouse,
    lines: DataFrame,
    scratch: ScratchDir | None = None,
    num_partitions: int = 1,
    uses: DimensionKeyCounts | None = None,
) -> DataFrame:
    """Add product_id and date_id to cleaned lines and range-partition them by the fact table's sort order.

    Sampling the range boundaries runs the preceding stage twice, so a lookup is deferred until after partitioning
    unless it needs its own shuffle or provides the sort key.
    """
    keyed_lines = lines.withColumn("full_date", to_day())
    deferred_lookups = {}
    hot_keys = HotKeys(keyed_lines, *_NATURAL_KEYS.values())
    for table, natural_key in _NATURAL_KEYS.items():
        lookup = get_surrogate_key_lookup(warehouse, table)
        if fits_broadcast(lookup) and SURROGATE_KEYS[table] != sort_key(warehouse):
            deferred_lookups[natural_key] = lookup
        else:
            key_counts = (uses or {}).get(natural_key)
            keyed_lines = lookup_join_hot_keys(
                keyed_lines,
                lookup,
                natural_key,
                spread_by="line_id",
                keys_from=hot_keys,
                scratch=scratch,
                ranked=key_counts,
            )
    keyed_lines = range_partition_facts(
        warehouse, keyed_lines.drop("full_date"), "line_id", num_partitions
    ).withColumn("full_date", to_day())
    for natural_key, lookup in deferred_lookups.items():
        keyed_lines = lookup_join(keyed_lines, lookup, natural_key, spread_by="line_id")
    return keyed_lines


def load_facts(
    warehouse: Warehouse,
    lines: DataFrame,
    replacing: PartitionFilter | None = None,
    *,
    size_hint: int | None = None,
    uses: DimensionKeyCounts | None = None,
) -> FactLoadResult:
    """Write one fact per loadable line, replacing the partitions that match ``replacing`` if given.

    The lines' products and dates must already exist in the dimensions: an unmatched line fails the load
    instead of being silently dropped. The lines are counted to choose the number of tasks, unless ``size_hint``
    gives the row count or an upper bound. Passing key counts in ``uses`` avoids a scan for hot keys.
    """
    warehouse.ensure(FACT_TABLE)
    num_partitions = math.ceil(
        (lines.count() if size_hint is None else size_hint) / _FACTS_PER_TASK
    )
    with use_zstd_compression(warehouse.spark), ScratchDir(warehouse.spark) as scratch:
        return _write_facts(
            warehouse,
            resolve_keys_and_partition(warehouse, lines, scratch, num_partitions, uses),
            num_partitions,
            replacing,
        )


def _write_facts(
    warehouse: Warehouse,
    keyed_lines: DataFrame,
    num_partitions: int,
    replacing: PartitionFilter | None,
) -> FactLoadResult:
    column_exprs = {
        "transaction_id": F.lit(None),
        "unit_price": booked_price(),
        "total_amount": booked_amount(),
        "created_at": F.localtimestamp(),
    }
    facts = keyed_lines.select(
        *(
            column_exprs.get(name, F.col(name)).cast(data_type).alias(name)
            for name, data_type in TABLE_SCHEMAS[FACT_TABLE].items()
        ),
        "line_id",
        *PARTITION_COLUMNS,
    )
    facts, observation = observe_metrics(
        assign_surrogate_keys(
            facts, "transaction_id", last_id(warehouse, FACT_TABLE), num_partitions
        ),
        count=F.count("*"),
        revenue=F.coalesce(money_sum(), F.lit(0)),
        last_id=F.max("transaction_id"),
        months=F.array_join(F.collect_set(to_month_start()).cast("array<string>"), " "),
        orphans=F.count_if(F.col("product_id").isNull() | F.col("date_id").isNull()),
    )
    sorted_facts = facts.sortWithinPartitions(*get_sort_columns(warehouse))
    if replacing:
        written = warehouse.replace(
            FACT_TABLE, sorted_facts, PARTITION_COLUMNS, replacing
        )
    else:
        written = warehouse.append(FACT_TABLE, sorted_facts, PARTITION_COLUMNS)
    metrics = observation.get
    if metrics["orphans"]:
        raise LookupError(
            f"{metrics['orphans']} lines name a product or day that the dimensions lack"
        )
    update_id_high_water_mark(warehouse, FACT_TABLE, metrics["last_id"])
    mark_stale(
        warehouse,
        (
            None
            if replacing
            else [date.fromisoformat(month) for month in metrics["months"].split()]
        ),
    )
    return FactLoadResult(written, metrics["count"], metrics["revenue"])


def with_natural_keys(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add stock_code and full_date to facts by looking up their surrogate keys."""
    resolved = facts
    hot_keys = HotKeys(facts, *(SURROGATE_KEYS[table] for table in _NATURAL_KEYS))
    for table, natural_key in _NATURAL_KEYS.items():
        surrogate_key = SURROGATE_KEYS[table]
        lookup = warehouse.read(table).select(surrogate_key, natural_key)
        resolved = lookup_join_hot_keys(
            resolved,
            lookup,
            surrogate_key,
            spread_by="transaction_id",
            keys_from=hot_keys,
        )
    return resolved


def with_stock_code(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add stock_code to facts, dropping those with no matching product."""
    stock_codes = warehouse.read(PRODUCTS_TABLE).select("product_id", "stock_code")
    return lookup_join(
        facts, stock_codes, "product_id", spread_by="transaction_id", how="inner"
    )


def flag_loaded_lines(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return a raw feed's loadable lines, with ``is_stored`` flagging those that match an existing fact.

    Lines are matched on invoice, customer, product, timestamp, quantity and price. Only facts from the
    months present in the feed are read.
    """
    months = collect_sale_months(feed.select(sale_time().alias("invoice_date")))
    facts = with_stock_code(
        warehouse,
        warehouse.read(FACT_TABLE, month_partition_filter(months)).where(
            is_in_months(months)
        ),
    )
    join_keys = [
        "invoice_no",
        "customer_id",
        "stock_code",
        "invoice_date",
        "quantity",
        "price",
    ]
    existing_keys = (
        facts.withColumnRenamed("unit_price", "price")
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("is_stored"))
    )
    priced_lines = get_loadable_lines(feed).withColumn(
        "price", booked_price().cast(TABLE_SCHEMAS[FACT_TABLE]["unit_price"])
    )
    return (
        priced_lines.join(existing_keys, join_keys, "left")
        .drop("price")
        .fillna({"is_stored": False})
    )


def fact_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Atomically append every loadable line of the feed as a fact, and return the new facts.

    New customers, products and dates are inserted into the dimensions first. Lines are not deduplicated
    against existing facts; use :func:`fact_merge_new_lines` for an idempotent load.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with use_zstd_compression(spark), ScratchDir(
        spark
    ) as scratch, warehouse.transaction():
        lines = scratch.stage(
            get_loadable_lines(read_table(spark, source, LINES_TABLE))
        )
        add_missing_members(warehouse, lines)
        appended = load_facts(warehouse, lines).rows
    keys = [
        "transaction_id",
        "invoice_no",
        "customer_id",
        "product_id",
        "date_id",
        "stock_code",
        "full_date",
    ]
    return with_natural_keys(warehouse, appended).select(
        "line_id", *keys, "invoice_date", "quantity", "unit_price", "total_amount"
    )


def fact_merge_new_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only the lines that are not already in the warehouse, so that reruns are idempotent.

    Returns the counts of incoming, skipped and inserted lines per sale date.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    is_new = ~F.col("is_stored")
    with warehouse.transaction():
        warehouse.ensure(*STAR_TABLES)
        lines = stage(
            flag_loaded_lines(warehouse, read_table(spark, source, LINES_TABLE))
        )
        add_missing_members(warehouse, lines.where(is_new))
        load_facts(warehouse, lines.where(is_new))
    return (
        lines.withColumn("total_amount", booked_amount())
        .groupBy(to_day().alias("sale_date"))
        .agg(
            F.count("*").alias("lines_offered"),
            F.count_if("is_stored").alias("lines_skipped"),
            F.count_if(is_new).alias("lines_inserted"),
            money_sum_if(is_new).alias("revenue_inserted"),
        )
    )


def fact_replace_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    month: date = date(2024, 3, 1),
) -> DataFrame:
    """Restate the month containing the date ``month`` from a corrected feed, and return the daily totals.

    The month's partition is replaced with the feed's lines for that month; other partitions are unchanged.
    If the fact table is not yet partitioned by month, a one-time rewrite partitions it first.
    """
    month = month.replace(day=1)
    warehouse = Warehouse.working_copy(spark, source, target)
    restated_lines = get_loadable_lines(read_table(spark, source, LINES_TABLE)).where(
        to_month_start() == month
    )

    def ensure_partitioned_by_month() -> None:
        last_id(warehouse, FACT_TABLE)
        if not all(warehouse.partitions(FACT_TABLE)):
            rewrite_facts(
                warehouse,
                warehouse.read(FACT_TABLE, month_partition_filter([])),
                month_partition_filter([]),
            )

    def prepare_lines() -> DataFrame:
        staged = scratch.stage(restated_lines)
        add_missing_members(warehouse, staged)
        return staged

    with ScratchDir(spark) as scratch, warehouse.transaction():
        warehouse.ensure(FACT_TABLE)
        lines, _ = run_concurrently(spark, prepare_lines, ensure_partitioned_by_month)
        load_facts(warehouse, lines, replacing=month_partition_filter([month]))
    return (
        warehouse.read(FACT_TABLE)
        .groupBy(to_day().alias("sale_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            money_sum().alias("total_revenue"),
        )
        .withColumn("restated", to_month_start("sale_date") == month)
    )

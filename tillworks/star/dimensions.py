"""Loading and updating the date, customer and product dimensions from the feed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import (
    filter_valid_lines,
    get_loadable_lines,
    normalize_lines,
)
from tillworks.functions.dates import calendar_attributes, to_day
from tillworks.functions.money import (
    MONEY,
    money_sum,
    rounded_quotient,
    unrounded_amount,
)
from tillworks.operators.frames import observe_metrics
from tillworks.operators.sieves import prefilter_unknown_keys
from tillworks.operators.upsert import upsert, assign_surrogate_keys
from tillworks.schemas import (
    TABLE_SCHEMAS,
    CUSTOMERS_TABLE,
    DATES_TABLE,
    FACT_TABLE,
    LINES_TABLE,
    PRODUCTS_TABLE,
    SURROGATE_KEYS,
)
from tillworks.session import run_concurrently, small_splits
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.ids import last_id, update_id_high_water_mark

# Maps a dimension's key column to its distinct values in the cleaned lines, each with its row count in ``uses``.
DimensionKeyCounts = Mapping[str, DataFrame]


def date_rows(lines: DataFrame) -> DataFrame:
    """Return the distinct sale dates of cleaned lines, with their calendar attributes."""
    return (
        lines.select(to_day().alias("full_date"))
        .distinct()
        .withColumns(calendar_attributes("full_date"))
    )


def customer_rows(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by customer: first non-null country, purchase date range, order count and spend."""
    orders = lines.groupBy("customer_id", "invoice_no", "country").agg(
        F.min("line_id").alias("line_id"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        F.sum(unrounded_amount()).alias("total_amount"),
    )
    return orders.groupBy("customer_id").agg(
        F.min_by(
            "country", F.when(F.col("country").isNotNull(), F.col("line_id"))
        ).alias("country"),
        to_day(F.min("first_sale")).alias("first_purchase_date"),
        to_day(F.max("last_sale")).alias("last_purchase_date"),
        F.count_distinct("invoice_no").alias("total_orders"),
        money_sum().alias("lifetime_value"),
    )


def product_rows(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by stock code: first description and unweighted mean price."""
    description_stats = lines.groupBy("stock_code", "description").agg(
        F.min("line_id").alias("line_id"),
        F.sum("unit_price").alias("prices"),
        F.count("*").alias("lines"),
    )
    return description_stats.groupBy("stock_code").agg(
        F.min_by("description", "line_id").alias("description"),
        rounded_quotient(F.sum("prices"), F.sum("lines"))
        .cast(TABLE_SCHEMAS[PRODUCTS_TABLE]["unit_price"])
        .alias("unit_price"),
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is derived from cleaned lines and which columns an upsert overwrites."""

    table: str
    key: str
    summarize: Callable[[DataFrame], DataFrame]
    replaced: tuple[str, ...] = ()

    def incoming(
        self, lines: DataFrame, uses: DimensionKeyCounts | None = None
    ) -> DataFrame:
        """Build one row per member in the lines. Date rows need only the key, so they come from ``uses`` if available."""
        if self.table == DATES_TABLE and uses and self.key in uses:
            lines = uses[self.key].withColumnRenamed(self.key, "invoice_date")
        audit_columns = [
            name
            for name in ("created_at", "updated_at")
            if name in TABLE_SCHEMAS[self.table]
        ]
        return self.summarize(lines).withColumns(
            dict.fromkeys(audit_columns, F.localtimestamp())
        )


DATE_DIMENSION = Dimension(DATES_TABLE, "full_date", date_rows)
CUSTOMER_DIMENSION = Dimension(
    CUSTOMERS_TABLE,
    "customer_id",
    customer_rows,
    ("last_purchase_date", "total_orders", "lifetime_value", "updated_at"),
)
PRODUCT_DIMENSION = Dimension(
    PRODUCTS_TABLE, "stock_code", product_rows, ("description", "unit_price")
)
DIMENSIONS = {
    "customers": CUSTOMER_DIMENSION,
    "products": PRODUCT_DIMENSION,
    "dates": DATE_DIMENSION,
}


@dataclass(frozen=True)
class DimensionLoadResult:
    """The written rows, each with its ``action``, and the counts of incoming and inserted keys."""

    rows: DataFrame
    loaded: int
    inserted: int


def count_dimension_keys(
    lines: DataFrame, keys: Sequence[str], scratch: ScratchDir
) -> DimensionKeyCounts:
    """Count cleaned lines by several dimension keys in one pass, for reuse by steps that only need key counts."""
    counted_by = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "counted_by"
    )
    grouped = lines.withColumn("full_date", to_day()).groupingSets(
        [[key] for key in keys], *keys
    )
    with small_splits(lines.sparkSession):
        counts = scratch.stage(
            grouped.agg(F.count("*").alias("uses"), counted_by), ["counted_by"]
        )
    return {
        key: counts.where(F.col("counted_by") == key).select(key, "uses")
        for key in keys
    }


def read_dimension(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a dimension. The date dimension is always small, so it is coalesced to one partition to avoid a shuffle."""
    df = warehouse.read(table)
    return df.coalesce(1) if table == DATES_TABLE else df


def upsert_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    lines: DataFrame,
    uses: DimensionKeyCounts | None = None,
) -> DimensionLoadResult:
    """Upsert the members of cleaned lines into a dimension, rewriting the table."""
    warehouse.ensure(dimension.table)
    existing_members = read_dimension(warehouse, dimension.table)
    merged = upsert(
        existing_members,
        dimension.incoming(lines, uses),
        dimension.key,
        dimension.replaced,
    )
    return _write(warehouse, dimension, merged, warehouse.replace)


def extend_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    lines: DataFrame,
    uses: DimensionKeyCounts | None = None,
) -> DimensionLoadResult:
    """Append new members from cleaned lines to a dimension, leaving existing members unchanged.

    Lines for existing customers and products are filtered out before aggregation. Dates are too few to benefit.
    """
    warehouse.ensure(dimension.table)
    warehouse.compact(dimension.table)
    existing_members = warehouse.read(dimension.table)
    with ScratchDir(warehouse.spark) as scratch:
        if dimension.table != DATES_TABLE:
            lines = prefilter_unknown_keys(
                lines,
                existing_members,
                dimension.key,
                scratch,
                (uses or {}).get(dimension.key),
            )
        new_members = dimension.incoming(lines, uses).join(
            existing_members, dimension.key, "left_anti"
        )
        inserted = upsert(
            existing_members.where(F.lit(False)), new_members, dimension.key
        )
        return _write(
            warehouse, dimension, inserted.repartition(dimension.key), warehouse.append
        )


def add_missing_members(
    warehouse: Warehouse, lines: DataFrame, uses: DimensionKeyCounts | None = None
) -> None:
    """Insert new customers, products and dates from cleaned lines into their dimensions."""
    tasks = (
        partial(extend_dimension, warehouse, dimension, lines, uses)
        for dimension in DIMENSIONS.values()
    )
    # Set the split size once; otherwise the three concurrent loads would race to set and restore it.
    with small_splits(warehouse.spark):
        run_concurrently(warehouse.spark, *tasks)


def assign_categories(warehouse: Warehouse, assignments: DataFrame) -> None:
    """Set product categories from one (product_id, category_id) row per product. Loads never overwrite them."""
    category_updates = assignments.select(
        "product_id", F.col("category_id").alias("assigned")
    )
    products = warehouse.read(PRODUCTS_TABLE).join(
        category_updates, "product_id", "left"
    )
    updated_products = products.withColumn(
        "category_id", F.coalesce("assigned", "category_id")
    ).drop("assigned")
    warehouse.replace(PRODUCTS_TABLE, updated_products)


def dim_dates_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the feed's new sale dates into the date dimension, leaving existing dates unchanged."""
    valid_lines = normalize_lines(
        filter_valid_lines(read_table(spark, source, LINES_TABLE))
    )
    upserted = _run_upsert_job(spark, source, target, DATE_DIMENSION, valid_lines)
    return upserted.select(
        "full_date", "date_id", *calendar_attributes("full_date"), "action"
    )


def dim_customers_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate the feed by customer and upsert it into the customer dimension.

    Existing customers keep their country and first purchase date. Their last purchase date, order count and
    lifetime value are overwritten with the feed's values, not accumulated; :func:`dim_customers_recompute`
    restores totals over the full history.
    """
    upserted = _run_upsert_job(
        spark,
        source,
        target,
        CUSTOMER_DIMENSION,
        get_loadable_lines(read_table(spark, source, LINES_TABLE)),
    )
    return upserted.drop("created_at", "updated_at")


def dim_products_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate the feed by stock code and upsert it into the product dimension.

    Existing products are updated with the feed's description and mean price, and keep their id and category.
    """
    upserted = _run_upsert_job(
        spark,
        source,
        target,
        PRODUCT_DIMENSION,
        get_loadable_lines(read_table(spark, source, LINES_TABLE)),
    )
    return upserted.select(
        "stock_code", "product_id", "description", "unit_price", "category_id", "action"
    )


def dim_customers_recompute(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute every customer's purchase dates and totals from all facts, restoring values overwritten by upserts.

    ``value_drift`` is the stored lifetime value minus the recomputed one.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    history = (
        warehouse.read(FACT_TABLE)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
            F.count_distinct("invoice_no").alias("orders"),
            money_sum().alias("spend"),
        )
    )
    spend = F.coalesce("spend", F.lit(0)).cast(MONEY)
    recomputed = (
        warehouse.read(CUSTOMERS_TABLE)
        .join(history, "customer_id", "left")
        .withColumns(
            {
                "first_purchase_date": to_day("first_sale"),
                "last_purchase_date": to_day("last_sale"),
                "total_orders": F.coalesce("orders", F.lit(0)),
                "lifetime_value": spend,
                "updated_at": F.localtimestamp(),
                "value_drift": (F.col("lifetime_value") - spend).cast(MONEY),
            }
        )
        .select(*TABLE_SCHEMAS[CUSTOMERS_TABLE], "value_drift")
    )
    return warehouse.publish(CUSTOMERS_TABLE, recomputed).drop(
        "created_at", "updated_at"
    )


def _run_upsert_job(
    spark: SparkSession,
    source: str,
    target: str | None,
    dimension: Dimension,
    lines: DataFrame,
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark, source, target)
    with warehouse.transaction():
        return upsert_dimension(warehouse, dimension, lines).rows


def _write(
    warehouse: Warehouse,
    dimension: Dimension,
    df: DataFrame,
    write_fn: Callable[[str, DataFrame], DataFrame],
) -> DimensionLoadResult:
    table = dimension.table
    id_column = SURROGATE_KEYS.get(dimension.table)
    metric_exprs = {
        "loaded": F.count_if("offered"),
        "inserted": F.count_if(F.col("action") == "inserted"),
    }
    if id_column:
        df = assign_surrogate_keys(df, id_column, last_id(warehouse, table))
        metric_exprs["last_id"] = F.max(id_column)
    df, observation = observe_metrics(df, **metric_exprs)
    written = write_fn(table, df.drop("offered"))
    metrics = observation.get
    if id_column:
        update_id_high_water_mark(warehouse, table, metrics["last_id"])
    return DimensionLoadResult(written, metrics["loaded"], metrics["inserted"])

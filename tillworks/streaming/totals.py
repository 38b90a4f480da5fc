"""Streaming aggregate tables that are updated incrementally from the feed.

Each micro-batch is aggregated into increments, which are merged into the table or appended to it. Distinct
counts are additive too, because the streaming state tracks whether a customer or an invoice is new. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.rules import (
    ALLOWED_DELAY_HOURS,
    any_of,
    get_cleaning_rules,
    is_late,
)
from tillworks.functions.dates import (
    to_day,
    hour_of,
    hours_interval,
    month_name,
    to_year_month,
    to_month_start,
)
from tillworks.functions.fields import sale_time
from tillworks.functions.money import (
    MONEY,
    UNROUNDED_MONEY,
    booked_amount,
    unrounded_amount,
)
from tillworks.operators.frames import alias_columns, union_all
from tillworks.schemas import TABLE_SCHEMAS, FACT_TABLE, LINES_TABLE
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.folders import (
    FOLDER,
    append_partitioned,
    append_to_log,
    overwrite_partitions,
    affected_partition_filter,
)
from tillworks.streaming.runner import Pace, run_stream, read_table_stream
from tillworks.streaming.sightings import (
    FINGERPRINT_COLUMNS,
    prepare_valid_lines,
    sightings,
)

DAILY_QUALITY_TABLE = "live_feed_quality"
LIVE_MONTHLY_METRICS_TABLE = "live_monthly_metrics"
CUSTOMER_CHANGES_TABLE = "customer_total_changes"
HOURLY_REVENUE_TABLE = "live_hourly_revenue"
HOURLY_LINES_TABLE = "hourly_counted_lines"
LATE_LINES_TABLE = "late_lines"

# Maps each cleaning rule to its column in the data quality table.
_VIOLATION_COLUMNS = {
    "null_customer": "null_customer",
    "null_description": "null_description",
    "bad_customer": "bad_customer",
    "bad_date": "bad_date",
    "cancelled": "cancelled",
    "not_positive": "not_positive",
    "outlier": "outliers",
}

_STREAM_TABLE_SCHEMAS = {
    DAILY_QUALITY_TABLE: {
        "received_date": "date",
        **dict.fromkeys(["lines", *_VIOLATION_COLUMNS.values(), "passed"], "bigint"),
        "pass_rate": "double",
    },
    LIVE_MONTHLY_METRICS_TABLE: {
        "year": "int",
        "month": "int",
        "month_name": "string",
        "unique_customers": "bigint",
        "total_orders": "bigint",
        "total_items": "bigint",
        "total_revenue": MONEY,
        "avg_transaction_value": "double",
        "total_quantity": "bigint",
    },
    CUSTOMER_CHANGES_TABLE: {
        "customer_id": "bigint",
        "country": "string",
        "first_purchase_date": "date",
        "last_purchase_date": "date",
        "total_orders": "bigint",
        "unrounded_value": UNROUNDED_MONEY,
        "country_line_id": "bigint",
    },
    HOURLY_REVENUE_TABLE: {
        "hour_start": "timestamp_ntz",
        "country": "string",
        "lines": "bigint",
        "total_quantity": "bigint",
        "revenue": MONEY,
        "closes_at": "timestamp_ntz",
    },
}


def stream_quality_monitor(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Count cleaning rule violations per received date in ``live_feed_quality``. A line may violate several rules."""
    warehouse = _ensure_table(spark, target, DAILY_QUALITY_TABLE)
    rules = get_cleaning_rules()
    violation_flags = {
        column: rules[rule] for rule, column in _VIOLATION_COLUMNS.items()
    }
    source_stream = read_table_stream(spark, source, LINES_TABLE, pace)
    flagged_lines = source_stream.select(
        to_day("received_at").alias("received_date"), *alias_columns(violation_flags)
    )

    def compute_increments(lines: DataFrame) -> DataFrame:
        return lines.groupBy("received_date").agg(
            F.count("*").alias("lines"),
            *(F.count_if(flag).alias(flag) for flag in violation_flags),
            F.count_if(~any_of(map(F.col, violation_flags))).alias("passed"),
        )

    def write_batch(changes: DataFrame, _: ScratchDir) -> None:
        _merge_increments(
            warehouse,
            DAILY_QUALITY_TABLE,
            changes,
            ["received_date"],
            pass_rate=F.sum("passed") / F.sum("lines"),
        )

    run_stream(
        DAILY_QUALITY_TABLE,
        flagged_lines,
        warehouse,
        write_batch,
        pace,
        compute_increments,
    )
    return warehouse.read(DAILY_QUALITY_TABLE)


def stream_monthly_metrics(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``live_monthly_metrics``. Late-arriving lines update the month of their sale."""
    warehouse = _ensure_table(spark, target, LIVE_MONTHLY_METRICS_TABLE)
    lines = _with_booked_amount(
        prepare_valid_lines(read_table_stream(spark, source, LINES_TABLE, pace))
    ).withColumn("period", to_month_start())
    flagged_rows = sightings(
        lines,
        ["period", *FINGERPRINT_COLUMNS, "quantity", "amount"],
        ["period", "customer_id"],
        ["period", "invoice_no"],
    )
    keys = {
        "year": F.year("period"),
        "month": F.month("period"),
        "month_name": month_name("period"),
    }

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        metrics = batch_df.groupBy("period").agg(
            F.count("customer_id").alias("unique_customers"),
            F.count("invoice_no").alias("total_orders"),
            F.count("amount").alias("total_items"),
            F.sum("amount").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
        )
        return metrics.withColumns(keys)

    def write_batch(changes: DataFrame, _: ScratchDir) -> None:
        avg_value = F.sum("total_revenue").cast("double") / F.sum("total_items")
        _merge_increments(
            warehouse,
            LIVE_MONTHLY_METRICS_TABLE,
            changes,
            list(keys),
            avg_transaction_value=avg_value,
        )

    run_stream(
        LIVE_MONTHLY_METRICS_TABLE,
        flagged_rows.where("is_new"),
        warehouse,
        write_batch,
        pace,
        compute_increments,
    )
    return warehouse.read(LIVE_MONTHLY_METRICS_TABLE)


def stream_customer_totals(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each customer's purchase dates, order count and lifetime value as the view ``live_customer_totals``.

    Unlike the dimension's upsert, totals accumulate across batches. Upserts are merge-on-read: each micro-batch
    appends one row per customer to ``customer_total_changes``, which is compacted periodically. Rows store the
    unrounded value and the ID of the line that supplied the country, so neither depends on arrival order or batching.
    """
    warehouse = _ensure_table(spark, target, CUSTOMER_CHANGES_TABLE)
    lines = prepare_valid_lines(
        read_table_stream(spark, source, LINES_TABLE, pace)
    ).withColumn("day", to_day())
    flagged_rows = sightings(
        lines,
        [
            "customer_id",
            *FINGERPRINT_COLUMNS,
            "country",
            "day",
            "quantity",
            "unit_price",
        ],
        ["customer_id", "invoice_no"],
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("customer_id", "country").agg(
            F.when(F.isnotnull("country"), F.min("line_id")).alias("country_line_id"),
            F.min("day").alias("first_purchase_date"),
            F.max("day").alias("last_purchase_date"),
            F.count_if(F.col("is_new") & F.isnotnull("invoice_no")).alias(
                "total_orders"
            ),
            F.sum(F.when(F.col("is_new"), unrounded_amount())).alias("unrounded_value"),
        )

    def write_batch(changes: DataFrame, _: ScratchDir) -> None:
        append_to_log(
            warehouse, CUSTOMER_CHANGES_TABLE, changes, _aggregate_by_customer
        )

    run_stream(
        CUSTOMER_CHANGES_TABLE,
        flagged_rows,
        warehouse,
        write_batch,
        pace,
        compute_increments,
    )
    return customer_totals(warehouse.read(CUSTOMER_CHANGES_TABLE))


def customer_totals(changes: DataFrame) -> DataFrame:
    """Aggregate the rows of ``customer_total_changes`` into totals per customer."""
    totals = _aggregate_by_customer(changes).withColumn(
        "lifetime_value", F.col("unrounded_value").cast(MONEY)
    )
    return totals.drop("unrounded_value", "country_line_id")


def stream_hourly_revenue(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update revenue by sale hour and country in ``live_hourly_revenue``.

    Lines received more than a day after their sale are routed to ``late_lines``, so an hour is final once
    arrival times pass its ``closes_at``. Lateness is based on each line's sale and received timestamps, because
    a watermark would also drop on-time lines whenever files are read out of order. The table is partitioned
    by month, and only partitions with new lines are overwritten.

    The stream is stateless and deduplicates against a table of processed fingerprints, partitioned by sale date.
    Duplicates share a sale date, so a micro-batch reads only the partitions for the dates it contains.
    """
    warehouse = _ensure_table(spark, target, HOURLY_REVENUE_TABLE)
    warehouse.ensure(
        HOURLY_LINES_TABLE, columns=dict.fromkeys(FINGERPRINT_COLUMNS, "bigint")
    )
    keys = ["hour_start", "country"]
    sale_day = F.unix_date(to_day("hour_start"))
    measures = {
        "lines": F.lit(1),
        "total_quantity": F.col("quantity"),
        "revenue": F.col("amount"),
    }
    closes_at = F.col("hour_start") + hours_interval(1 + ALLOWED_DELAY_HOURS)

    def write_batch(lines: DataFrame, scratch: ScratchDir) -> None:
        on_time_lines = _with_booked_amount(
            prepare_valid_lines(lines.where(~is_late(sale_time())))
        ).withColumn("hour_start", hour_of())
        processed_fingerprints = warehouse.read(
            HOURLY_LINES_TABLE, affected_partition_filter(on_time_lines, sale_day)
        )
        distinct_lines = on_time_lines.select(
            *keys, *FINGERPRINT_COLUMNS, *alias_columns(measures)
        ).distinct()
        new_lines = scratch.stage(
            distinct_lines.join(
                processed_fingerprints, list(FINGERPRINT_COLUMNS), "left_anti"
            )
        )
        new_fingerprints = new_lines.select("hour_start", *FINGERPRINT_COLUMNS)
        run_concurrently(
            spark,
            lambda: _merge_increments(
                warehouse,
                HOURLY_REVENUE_TABLE,
                new_lines,
                keys,
                to_year_month("hour_start"),
                closes_at=closes_at,
            ),
            lambda: append_partitioned(
                warehouse,
                HOURLY_LINES_TABLE,
                new_fingerprints,
                sale_day,
                *FINGERPRINT_COLUMNS,
            ),
            lambda: warehouse.append(
                LATE_LINES_TABLE, lines.where(is_late(sale_time()))
            ),
        )

    run_stream(
        HOURLY_REVENUE_TABLE,
        read_table_stream(spark, source, LINES_TABLE, pace),
        warehouse,
        write_batch,
        pace,
    )
    return warehouse.read(HOURLY_REVENUE_TABLE).drop("closes_at", FOLDER)


def _ensure_table(spark: SparkSession, target: str | None, table: str) -> Warehouse:
    warehouse = Warehouse.for_output(spark, target)
    warehouse.ensure(table, columns=_STREAM_TABLE_SCHEMAS[table])
    return warehouse


def _with_booked_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "amount", booked_amount().cast(TABLE_SCHEMAS[FACT_TABLE]["total_amount"])
    )


def _merge_increments(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_expr: Column | None = None,
    **agg_overrides: Column,
) -> None:
    """Merge increments into a table. Omit ``partition_expr`` only for tables with one row per day or month."""
    partition_filter = (
        None
        if partition_expr is None
        else affected_partition_filter(changes, partition_expr)
    )
    merged = _aggregate_by_keys(
        union_all([warehouse.read(table, partition_filter), changes]),
        table,
        keys,
        **agg_overrides,
    )
    if partition_expr is None:
        warehouse.replace(table, merged)
    else:
        overwrite_partitions(warehouse, table, merged, partition_expr, partition_filter)


def _aggregate_by_keys(
    df: DataFrame, table: str, keys: Sequence[str], **agg_overrides: Column
) -> DataFrame:
    """Aggregate to one row per key in the table's schema. Columns are summed unless listed in ``agg_overrides``."""
    schema = _STREAM_TABLE_SCHEMAS[table]
    measures = {
        name: agg_overrides.get(name, F.sum(name)).cast(schema[name])
        for name in schema
        if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_columns(measures)).select(*schema)


def _aggregate_by_customer(changes: DataFrame) -> DataFrame:
    return _aggregate_by_keys(
        changes,
        CUSTOMER_CHANGES_TABLE,
        ["customer_id"],
        country=F.min_by("country", "country_line_id"),
        country_line_id=F.min("country_line_id"),
        first_purchase_date=F.min("first_purchase_date"),
        last_purchase_date=F.max("last_purchase_date"),
    )

"""Data profiling of the raw feed, before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import count_line_occurrences
from tillworks.feed.rules import delay_seconds, is_late
from tillworks.functions.dates import SECONDS_PER_HOUR, to_month_start
from tillworks.functions.fields import sale_time
from tillworks.operators.frames import alias_columns, explode_records
from tillworks.operators.joins import lookup_join
from tillworks.operators.sketches import (
    distinct_sketch,
    approx_frequent_values,
    merged_distinct_count,
)
from tillworks.schemas import LINES_TABLE, RAW_FIELDS
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table

_KEY_COLUMNS = {
    "customers": "customer_id",
    "products": "stock_code",
    "countries": "country",
}


def feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row feed profile: row, duplicate, null and distinct key counts, and the range of sale times.

    Each distinct count scans only its own key column, which is far cheaper than expanding full rows for it.
    """
    lines = read_table(spark, source, LINES_TABLE)
    copies = F.col("copies")
    null_counts = {
        f"null_{field}": F.when(F.col(field).isNull(), copies) for field in RAW_FIELDS
    }
    line_counts = {"row_count": copies, "duplicate_rows": copies - 1} | null_counts
    distinct_counts = {
        f"unique_{name}": lines.agg(F.count_distinct(column)).scalar()
        for name, column in _KEY_COLUMNS.items()
    }
    return (
        count_line_occurrences(lines)
        .withColumn("sold_at", sale_time())
        .agg(
            *(
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in line_counts.items()
            ),
            *alias_columns(distinct_counts),
            F.min("sold_at").alias("first_invoice"),
            F.max("sold_at").alias("last_invoice"),
        )
    )


def feed_duplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicated lines with their occurrence count and the number of batches they appear in.

    A first pass over row hashes narrows the feed to a few duplicate candidates, which are then compared in full.
    """
    lines = read_table(spark, source, LINES_TABLE).withColumn(
        "line_hash", F.xxhash64(*RAW_FIELDS)
    )
    duplicate_hashes = stage(
        lines.groupBy("line_hash").count().where(F.col("count") > 1).select("line_hash")
    )
    per_batch = (
        lookup_join(
            lines, duplicate_hashes, "line_hash", spread_by="line_id", how="left_semi"
        )
        .groupBy(*RAW_FIELDS, "batch_id")
        .agg(
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
            F.count("*").alias("copies"),
        )
    )
    return (
        per_batch.groupBy(*RAW_FIELDS)
        .agg(
            F.min("first").alias("first_line_id"),
            F.max("last").alias("last_line_id"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("batches"),
        )
        .where(F.col("copies") > 1)
        .select(
            "first_line_id",
            "last_line_id",
            "invoice_no",
            "stock_code",
            "copies",
            "batches",
        )
    )


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """For each batch, count the lines that arrived over a day after their sale and the closed months it reopens."""
    sold_at = F.col("sold_at")
    reopened_month = F.when(
        to_month_start(sold_at) < to_month_start("received_at"), to_month_start(sold_at)
    )
    return (
        read_table(spark, source, LINES_TABLE)
        .withColumn("sold_at", sale_time())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(sold_at.isNull()).alias("undated_lines"),
            F.count_if(is_late(sold_at)).alias("late_lines"),
            F.floor(F.floor(F.max(delay_seconds(sold_at))) / SECONDS_PER_HOUR)
            .cast("bigint")
            .alias("max_delay_hours"),
            F.min(sold_at).alias("earliest_invoice"),
            F.count_distinct(reopened_month).alias("reopened_months"),
        )
    )


def approx_feed_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct invoices, customers, products and countries per batch in a single pass, using sketches.

    The row with a null batch_id covers the whole feed and is computed by merging the per-batch sketches.
    """
    columns = {"invoices": "invoice_no"} | _KEY_COLUMNS
    per_batch = (
        read_table(spark, source, LINES_TABLE)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("lines"),
            *(distinct_sketch(column).alias(name) for name, column in columns.items()),
        )
    )
    metrics = [
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        *(merged_distinct_count(name).alias(f"approx_{name}") for name in columns),
    ]
    return (
        per_batch.groupBy("batch_id")
        .agg(*metrics)
        .unionByName(per_batch.agg(*metrics), allowMissingColumns=True)
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter customers, products and countries in a single pass with a fixed number of counters.

    The reporting threshold is 75% of ``min_share``, so no value that reaches ``min_share`` is missed.
    """
    columns = _KEY_COLUMNS.values()
    heavy_hitters = read_table(spark, source, LINES_TABLE).agg(
        *(
            approx_frequent_values(F.col(column), 0.75 * min_share).alias(column)
            for column in columns
        )
    )
    return (
        heavy_hitters.select(
            explode_records(
                *(
                    {"column_name": column, "entries": F.col(column)}
                    for column in columns
                )
            )
        )
        .select("column_name", F.inline("entries").alias("value", "approx_lines"))
        .where(F.col("value").isNotNull())
    )

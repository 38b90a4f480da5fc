"""Whole loads: extract, clean, dimensions, facts, monthly metrics, validation.

The stages of a run share one transaction. The first failure stops it and leaves every table as it was.
"""

import logging
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import (
    get_loadable_lines,
    split_suspect_lines,
    unloadable_lines,
)
from tillworks.feed.rules import get_constraint_rules
from tillworks.functions.dates import to_day
from tillworks.operators.frames import observe_metrics, union_all
from tillworks.operators.joins import lookup_join
from tillworks.plans.run_log import (
    FACT_VALIDATION_METRICS,
    DIMENSION_INSERT_METRICS,
    DIMENSION_LOAD_METRICS,
    ROW_COUNT_METRICS,
    LoadRun,
    get_completed_batches,
    logged_run,
)
from tillworks.quality.validation import (
    format_validation,
    row_count,
    build_validation_summary,
)
from tillworks.schemas import (
    DATES_TABLE,
    FACT_TABLE,
    LINES_TABLE,
    MONTHLY_METRICS_TABLE,
    STAR_TABLES,
)
from tillworks.session import run_concurrently, use_zstd_compression, small_splits
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.dimensions import DIMENSIONS, DimensionKeyCounts, upsert_dimension
from tillworks.star.facts import load_facts
from tillworks.star.ids import init_id_high_water_marks
from tillworks.star.monthly import refresh_monthly_metrics

logger = logging.getLogger(__name__)

QUARANTINE = "unloadable_lines"

# Cached fact count from the last validation, keyed by a hash of the fact table's locations.
_COUNTED_FACTS = f"{FACT_TABLE}.counted"


class LoadError(Exception):
    """Raised when a load's input or result fails validation."""


def load_lines(
    run: LoadRun,
    loadable: DataFrame,
    unloadable: DataFrame,
    strict: bool = False,
    size_hint: int | None = None,
    uses: DimensionKeyCounts | None = None,
) -> None:
    """Quarantine the unloadable lines, then upsert dimensions and append facts from the loadable ones.

    ``strict`` fails the load on lines that cannot be cast or that violate warehouse constraints, but not on those
    dropped by routine cleaning. See :func:`~tillworks.star.facts.load_facts` for ``size_hint`` and ``uses``.
    """
    warehouse = run.warehouse
    is_corrupt = F.col("reason").isin(
        "bad_date", "bad_customer", *get_constraint_rules()
    )
    rejected_df, observation = observe_metrics(
        unloadable, lines=F.count("*"), corrupt=F.count_if(is_corrupt)
    )

    run.enter("dimensions")
    _, *upsert_results = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.append,
            QUARANTINE,
            rejected_df.withColumn("run_id", F.lit(run.id)),
        ),
        *(
            partial(upsert_dimension, warehouse, dimension, loadable, uses)
            for dimension in DIMENSIONS.values()
        ),
    )
    for name, result in zip(DIMENSIONS, upsert_results, strict=True):
        run.figures |= {
            f"{name}_loaded": result.loaded,
            f"{name}_inserted": result.inserted,
        }
    rejected_counts = observation.get
    if strict and rejected_counts["corrupt"]:
        raise LoadError(
            f"{rejected_counts['corrupt']} lines cannot be typed or do not fit the warehouse"
        )

    run.enter("facts")
    fact_metrics = load_facts(warehouse, loadable, size_hint=size_hint, uses=uses)
    run.figures |= {
        "rows_extracted": fact_metrics.count + rejected_counts["lines"],
        "rows_rejected": rejected_counts["lines"],
        "transactions_loaded": fact_metrics.count,
        "revenue_loaded": fact_metrics.revenue,
    }


def finish_load(run: LoadRun, expected_fact_count: int) -> None:
    """Refresh the monthly metrics, then read the written tables back and check that no fact is lost or doubled."""
    warehouse = run.warehouse
    run.enter("monthly metrics")
    refresh_monthly_metrics(warehouse)

    run.enter("validation")
    row_counts = {
        "date_count": row_count(warehouse, DATES_TABLE),
        "month_count": row_count(warehouse, MONTHLY_METRICS_TABLE),
    }
    summary = build_validation_summary(warehouse).withColumns(row_counts).first()
    logger.info(format_validation(summary))
    run.figures |= summary.asDict()
    if summary.transaction_count != expected_fact_count:
        raise LoadError(
            f"the fact table has {summary.transaction_count} rows instead of {expected_fact_count}"
        )
    warehouse.marks[_COUNTED_FACTS] = {
        _hash_fact_locations(warehouse): expected_fact_count
    }


def load_feed(
    run: LoadRun, lines: DataFrame, scratch: ScratchDir, strict: bool = False
) -> None:
    """Run raw lines through every stage from cleaning to validation as one batch."""
    run.enter("clean")
    run.warehouse.ensure(*STAR_TABLES)
    with use_zstd_compression(lines.sparkSession):
        loadable, existing_fact_count = run_concurrently(
            lines.sparkSession,
            lambda: scratch.stage(get_loadable_lines(lines)),
            lambda: _get_fact_count(run.warehouse),
        )
        load_lines(run, loadable, unloadable_lines(lines, loadable, scratch), strict)
    finish_load(run, existing_fact_count + run.figures["transactions_loaded"])


def warehouse_load_incremental(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Load the feed in ``source`` into the warehouse as one batch and return the run summary.

    Not idempotent: every loadable line is appended, so loading the same feed twice duplicates its facts.
    Use :func:`warehouse_load_restartable` to skip batches that are already loaded.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with ScratchDir(spark) as scratch, logged_run(warehouse, "incremental load") as run:
        run.enter("extract")
        load_feed(run, read_table(spark, source, LINES_TABLE), scratch, strict)
    return run.logged_row().select(
        "rows_extracted",
        "transactions_loaded",
        *DIMENSION_LOAD_METRICS,
        *ROW_COUNT_METRICS,
        *FACT_VALIDATION_METRICS,
    )


def warehouse_load_restartable(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the feed's batches in order, one run per batch, and return the run log of all completed batches.

    Each batch commits atomically with its log row. After an interruption, a rerun skips completed batches
    and restarts the interrupted one, so no facts are lost or duplicated.
    All pending batches are cleaned in one pass and deduplicated per batch. Invalid lines and potential duplicates
    are staged first, so that deduplication and quarantine do not need the rest of the feed.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    warehouse.ensure(*STAR_TABLES)
    batch_id_column = F.col("batch_id")
    completed_batches_df = get_completed_batches(warehouse).select("batch_id")
    lines = lookup_join(
        read_table(spark, source, LINES_TABLE),
        completed_batches_df,
        "batch_id",
        spread_by="line_id",
        how="left_anti",
    )
    with use_zstd_compression(spark), ScratchDir(spark) as scratch:
        with small_splits(spark):
            clean_df, suspect_df = split_suspect_lines(lines, ["batch_id"])
            suspect_df = scratch.stage(suspect_df.drop("received_at"))
            loadable = scratch.stage(
                get_loadable_lines(suspect_df, ["batch_id"], clean_df), ["batch_id"]
            )
            by_day = loadable.groupBy("batch_id", to_day().alias("full_date"))
            daily_counts_df = scratch.stage(
                by_day.agg(F.count("*").alias("uses")), ["batch_id"]
            )
            pending_batch_sizes = _count_lines_by_batch(daily_counts_df, suspect_df)
            unloadable, fact_count = run_concurrently(
                spark,
                lambda: scratch.stage(
                    unloadable_lines(suspect_df, loadable, scratch), ["batch_id"]
                ),
                lambda: _get_fact_count(warehouse, will_load=bool(pending_batch_sizes)),
            )
        for batch_id, line_count in pending_batch_sizes.items():
            with logged_run(warehouse, "delivery load", batch_id) as run:
                is_current_batch = batch_id_column == batch_id
                key_counts = {
                    "full_date": daily_counts_df.where(is_current_batch)
                    .drop("batch_id")
                    .coalesce(1)
                }
                load_lines(
                    run,
                    loadable.where(is_current_batch),
                    unloadable.where(is_current_batch),
                    False,
                    line_count,
                    key_counts,
                )
                fact_count += run.figures["transactions_loaded"]
                run.figures["transaction_count"] = fact_count
    with logged_run(warehouse, "close of deliveries") as run:
        finish_load(run, fact_count)
    return get_completed_batches(warehouse).select(
        "batch_id",
        "rows_extracted",
        "transactions_loaded",
        "revenue_loaded",
        *DIMENSION_INSERT_METRICS,
        "transaction_count",
    )


def _count_lines_by_batch(days: DataFrame, suspect_df: DataFrame) -> dict[int, int]:
    """Return loadable line counts in batch id order. Batches with no loadable lines appear only in ``suspect_df``."""
    counts_df = union_all(
        [
            days.select("batch_id", "uses"),
            suspect_df.select("batch_id", F.lit(0).alias("uses")),
        ]
    )
    return dict(sorted(counts_df.groupBy("batch_id").sum("uses").collect()))


def _get_fact_count(warehouse: Warehouse, will_load: bool = True) -> int:
    """Return the fact count, recounting only if another job has changed the table since the last load.

    The first load also needs the id high-water marks, and computes both in one scan.
    """
    fact_count = warehouse.marks.get(_COUNTED_FACTS, {}).get(
        _hash_fact_locations(warehouse)
    )
    if fact_count is None and will_load:
        fact_count = init_id_high_water_marks(warehouse)
    return warehouse.read(FACT_TABLE).count() if fact_count is None else fact_count


def _hash_fact_locations(warehouse: Warehouse) -> str:
    return sha256("\n".join(warehouse.locations(FACT_TABLE)).encode()).hexdigest()

"""Incremental refresh of the monthly summary from a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import get_loadable_lines
from tillworks.functions.dates import calendar_attributes
from tillworks.operators.frames import alias_columns
from tillworks.schemas import (
    DATES_TABLE,
    FACT_TABLE,
    LINES_TABLE,
    RAW_FIELDS,
    STAR_TABLES,
)
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.dimensions import add_missing_members
from tillworks.star.facts import load_facts
from tillworks.star.ids import last_id
from tillworks.star.monthly import (
    MONTH_KEYS,
    join_date_attributes,
    refresh_monthly_metrics,
    prepare_month_join,
    summarize_months,
)

SUMMARIZED_LINES_TABLE = "summarized_lines"

_KEYS = ("year", "month")
_LINE_KEY = {"line_id": "bigint", "content": "bigint"}
_PRE_FEED_ID_PROPERTY = f"{SUMMARIZED_LINES_TABLE}.id_before"


def monthly_metrics_incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the monthly summary, recomputing only the months affected by the feed.

    ``monthly_metrics`` is first brought up to date with the existing facts. Every loadable line, including
    late-arriving ones, is then loaded as a fact, and only the affected months are re-aggregated. Processed lines
    are tracked in ``summarized_lines``, so reruns are idempotent and later feeds add to earlier ones.

    Returns one row per year and month, with ``refreshed`` flagging the months present in the feed. Facts that
    predate the first feed are excluded if their date has no year or no month.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    incoming_lines = get_loadable_lines(
        read_table(spark, source, LINES_TABLE)
    ).withColumn("content", F.xxhash64(*RAW_FIELDS))
    with ScratchDir(spark) as scratch, warehouse.transaction():
        warehouse.ensure(*STAR_TABLES)
        warehouse.ensure(SUMMARIZED_LINES_TABLE, columns=_LINE_KEY)
        warehouse.marks.setdefault(
            _PRE_FEED_ID_PROPERTY, last_id(warehouse, FACT_TABLE)
        )
        lines, _ = run_concurrently(
            spark,
            lambda: scratch.stage(incoming_lines),
            lambda: refresh_monthly_metrics(warehouse),
        )
        new_lines = lines.join(
            warehouse.read(SUMMARIZED_LINES_TABLE), list(_LINE_KEY), "left_anti"
        )
        sale_date_attrs = calendar_attributes("invoice_date")
        affected_months, *_ = run_concurrently(
            spark,
            lambda: stage(
                lines.groupBy(*(sale_date_attrs[key].alias(key) for key in _KEYS)).agg(
                    F.lit(True).alias("refreshed")
                )
            ),
            lambda: warehouse.append(
                SUMMARIZED_LINES_TABLE, new_lines.select(*_LINE_KEY)
            ),
            lambda: add_missing_members(warehouse, new_lines),
        )
        load_facts(warehouse, new_lines)
        summary = refresh_monthly_metrics(warehouse)
    return (
        _regroup_by_calendar_month(warehouse, summary)
        .join(affected_months, list(_KEYS), "left")
        .fillna(False)
    )


def _regroup_by_calendar_month(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Return the summary with one row per year and month.

    The summary already has this grain unless the date dimension has an incorrect or null year, month or month name.
    Distinct counts are not additive, so the affected months are re-aggregated from the facts.
    """
    dates = warehouse.read(DATES_TABLE)
    expected_attrs = calendar_attributes("full_date")
    invalid_dates = dates.where(
        F.struct(*MONTH_KEYS)
        != F.struct(*(expected_attrs[key].alias(key) for key in MONTH_KEYS))
    )
    if invalid_dates.isEmpty():
        return summary.drop("month_name")
    month_join_args = prepare_month_join(
        invalid_dates.select(*_KEYS).union(
            invalid_dates.select(*(expected_attrs[key] for key in _KEYS))
        ),
        _KEYS,
    )
    sale_date_attrs = calendar_attributes("invoice_date")
    is_from_feed = F.col("transaction_id") > warehouse.marks[_PRE_FEED_ID_PROPERTY]
    month_exprs = {
        key: F.when(is_from_feed, sale_date_attrs[key]).otherwise(F.col(key))
        for key in _KEYS
    }
    facts = warehouse.read(FACT_TABLE)
    facts_with_month = join_date_attributes(facts, dates, _KEYS).select(
        *facts.columns, *alias_columns(month_exprs)
    )
    recomputed = summarize_months(
        facts_with_month.join(*month_join_args, "left_semi"), _KEYS
    )
    return (
        summary.join(*month_join_args, "left_anti")
        .drop("month_name")
        .unionByName(recomputed)
        .dropna(subset=_KEYS)
    )

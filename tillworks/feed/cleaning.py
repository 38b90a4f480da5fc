"""Cleaning stage: convert raw invoice lines to typed, normalized lines and track every rejected line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.rules import (
    DUPLICATE,
    MAX_QUANTITY,
    any_of,
    get_cleaning_rules,
    get_constraint_rules,
    first_violation,
    get_load_rules,
)
from tillworks.functions.fields import parse_customer_id, sale_time
from tillworks.functions.money import (
    UNROUNDED_MONEY,
    rounded_quotient,
    unrounded_amount,
)
from tillworks.functions.text import normalize_name, trim_whitespace
from tillworks.operators.frames import explode_records
from tillworks.operators.sieves import flag_key_membership, split_duplicate_candidates
from tillworks.schemas import LINES_TABLE, RAW_FIELDS
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse, read_table


def deduplicate_lines(
    lines: DataFrame,
    extra_keys: Sequence[str] = (),
    carried: Sequence[str] = ("batch_id",),
    single: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines on the raw fields and ``extra_keys``, keeping the line with the lowest line_id.

    The result retains the raw fields and the ``carried`` columns. Only duplicate candidates are shuffled, and
    using an aggregation instead of a window combines heavily duplicated lines map-side. If the unique lines
    have already been split off, pass them as ``single`` and the candidates as ``lines``.
    """
    single, candidates = (
        split_duplicate_candidates(lines, [*extra_keys, *RAW_FIELDS])
        if single is None
        else (single, lines)
    )
    non_key_columns = [name for name in carried if name not in extra_keys]
    first_values = (F.min_by(name, "line_id").alias(name) for name in non_key_columns)
    deduplicated = candidates.groupBy(*extra_keys, *RAW_FIELDS).agg(
        F.min("line_id").alias("line_id"), *first_values
    )
    # Match min_by in the aggregation: non-key carried columns are null when line_id is null.
    single = single.withColumns(
        {name: F.when(F.isnotnull("line_id"), F.col(name)) for name in non_key_columns}
    )
    columns = ["line_id", *carried, *RAW_FIELDS]
    return deduplicated.select(*columns).union(single.select(*columns))


def count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct combination of raw fields, with its occurrence count in ``copies``."""
    unique, candidates = split_duplicate_candidates(
        lines.select(*RAW_FIELDS), RAW_FIELDS
    )
    return (
        candidates.groupBy(*RAW_FIELDS)
        .agg(F.count("*").alias("copies"))
        .union(unique.withColumn("copies", F.lit(1)))
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Parse the customer IDs and timestamps of raw lines and normalize their text fields."""
    return lines.withColumns(
        {
            "description": normalize_name("description"),
            "invoice_date": sale_time(),
            "customer_id": parse_customer_id(),
            "country": trim_whitespace("country"),
        }
    )


def clean_lines(lines: DataFrame, max_quantity: int = MAX_QUANTITY) -> DataFrame:
    """Drop lines that violate a cleaning rule, then deduplicate and normalize the rest."""
    return normalize_lines(
        deduplicate_lines(
            lines.where(~any_of(get_cleaning_rules(max_quantity).values()))
        )
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that satisfy all cleaning rules and warehouse constraints, including duplicates."""
    return lines.where(~any_of(get_load_rules().values()))


def split_suspect_lines(
    lines: DataFrame, extra_keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into valid, unique lines with a line_id, and the rest. Only the latter can be unloadable."""
    is_suspect = any_of(get_load_rules().values()) | F.isnull("line_id")
    return split_duplicate_candidates(
        lines,
        [*extra_keys, *RAW_FIELDS],
        among=filter_valid_lines(lines),
        unless=is_suspect,
    )


def get_loadable_lines(
    lines: DataFrame,
    extra_keys: Sequence[str] = (),
    prevalidated: DataFrame | None = None,
) -> DataFrame:
    """Return the clean lines that also satisfy the warehouse constraints, which are exactly those loaded as facts.

    After :func:`split_suspect_lines`, pass its first result as ``prevalidated`` and its second as ``lines``.
    """
    return normalize_lines(
        deduplicate_lines(filter_valid_lines(lines), extra_keys, single=prevalidated)
    )


def unloadable_lines(
    lines: DataFrame, loadable: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return the raw lines that are not in ``loadable``, each with its reject reason."""
    flagged = flag_loaded(lines, loadable.select("line_id").dropna(), scratch)
    return with_reject_reasons(flagged.where(~F.col("is_loaded")))


def flag_loaded(
    lines: DataFrame,
    loaded: DataFrame,
    scratch: ScratchDir | None = None,
    violation_column: str | None = None,
) -> DataFrame:
    """Add ``is_loaded``, which is true if the line_id is in ``loaded``. Most valid lines are expected to match.

    ``violation_column`` optionally holds each line's first load rule violation, to avoid re-evaluating the rules.
    """
    is_valid = (
        F.isnull(violation_column)
        if violation_column
        else ~any_of(get_load_rules().values())
    )
    return flag_key_membership(
        lines, loaded, "line_id", "is_loaded", likely=is_valid, scratch=scratch
    )


def with_reject_reasons(
    unloadable: DataFrame, violation_column: str | None = None
) -> DataFrame:
    """Add a reject reason and select the quarantine columns. An unloadable line with no violation must be a duplicate.

    See :func:`flag_loaded` for ``violation_column``.
    """
    reason = F.coalesce(
        violation_column or first_violation(get_load_rules()), F.lit(DUPLICATE)
    )
    return unloadable.select("line_id", "batch_id", *RAW_FIELDS, reason.alias("reason"))


def clean_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Clean the feed and write the result to the ``clean_transactions`` table.

    Duplicates, incomplete lines, cancellations, lines without a positive quantity and price, and
    outliers are removed. The remaining lines are typed, normalized and enriched with a line total and date parts.
    """
    cleaned = clean_lines(read_table(spark, source, LINES_TABLE), max_quantity).drop(
        "batch_id"
    )
    date_parts = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "day_of_week": F.weekday,
        "hour": F.hour,
    }
    with_totals = cleaned.withColumn(
        "total_amount", unrounded_amount().cast(UNROUNDED_MONEY)
    )
    enriched = with_totals.withColumns(
        {name: extract("invoice_date") for name, extract in date_parts.items()}
    )
    return Warehouse.for_output(spark, target).publish("clean_transactions", enriched)


def clean_retention(
    spark: SparkSession, source: str, *, max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Report input, dropped and output row counts per cleaning stage, with the percentage of the feed retained."""
    rules = get_cleaning_rules(max_quantity)
    distinct_lines = count_line_occurrences(read_table(spark, source, LINES_TABLE))
    drop_counts = distinct_lines.select(
        "copies", first_violation(rules).alias("reason")
    ).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias(DUPLICATE),
        *(F.count_if(F.col("reason") == name).alias(name) for name in rules),
    )
    stages, remaining = [], F.col("lines")
    for stage_no, name in enumerate([DUPLICATE, *rules], start=1):
        stages.append(
            {
                "stage_no": stage_no,
                "stage": name,
                "rows_in": remaining,
                "rows_dropped": F.col(name),
            }
        )
        remaining -= F.col(name)
    rows_out = F.col("rows_in") - F.col("rows_dropped")
    retained_pct = rounded_quotient(rows_out * 100, F.col("lines"), places=1).cast(
        "decimal(4,1)"
    )
    funnel = drop_counts.select("lines", explode_records(*stages))
    return funnel.withColumns(
        {"rows_out": rows_out, "retained_pct": retained_pct}
    ).drop("lines")


def rejected_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_quantity: int = MAX_QUANTITY
) -> DataFrame:
    """Quarantine every line that cleaning removes, so that it can be repaired and resubmitted.

    The ``rejected_lines`` table retains all raw fields and is partitioned by reason. The reason is the
    first rule that the line violates, with the duplicate check taking precedence.
    """
    lines = read_table(spark, source, LINES_TABLE)
    first_line_ids = deduplicate_lines(lines).select("line_id").dropna()
    reason = first_violation(
        {DUPLICATE: ~F.col("is_first")} | get_cleaning_rules(max_quantity)
    )
    flagged = flag_key_membership(
        lines, first_line_ids, "line_id", "is_first", likely=F.lit(True)
    )
    with_reasons = flagged.select(*lines.columns, reason.alias("reason"))
    rejected = with_reasons.where(F.col("reason").isNotNull())
    written = Warehouse.for_output(spark, target).publish(
        "rejected_lines", rejected, ["reason"]
    )
    return written.select("line_id", "batch_id", "invoice_no", "stock_code", "reason")


def load_constraint_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report clean lines that violate a warehouse not-null, length or numeric constraint, one row per violation.

    The lines are quarantined with their raw fields in the ``constraint_rejects`` table.
    """
    rules = get_constraint_rules()
    invalid_lines = read_table(spark, source, LINES_TABLE).where(
        any_of(rules.values()) & ~any_of(get_cleaning_rules().values())
    )
    violated_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    rejects = deduplicate_lines(invalid_lines).withColumn(
        "rule", F.explode(violated_rules)
    )
    written = Warehouse.for_output(spark, target).publish("constraint_rejects", rejects)
    return written.select("line_id", "rule", "batch_id")

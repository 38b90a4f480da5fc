"""Streaming upgrade events for customers who move into a higher spend segment."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import UNROUNDED_MONEY, unrounded_amount
from tillworks.functions.segments import spend_segment
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.schemas import CUSTOMERS_TABLE, LINES_TABLE
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.streaming.folders import (
    append_partitioned,
    append_to_log,
    affected_partition_filter,
)
from tillworks.streaming.runner import Pace, run_stream, read_table_stream
from tillworks.streaming.sightings import (
    FINGERPRINT_COLUMNS,
    prepare_valid_lines,
    sightings,
)

EVENTS_TABLE = "segment_upgrades"
BALANCES_TABLE = "segment_balances"
LEDGER_TABLE = "segment_ledger"

DEFAULT_BUCKETS = 64

# Values of the event log's ``change`` column: 1 emits an event, -1 retracts it.
RAISED, WITHDRAWN = 1, -1

_LAST_ENTRY_PROPERTY = f"{EVENTS_TABLE}.last_entry_no"

_EVENT_COLUMNS = {
    "line_id": "bigint",
    "customer_id": "bigint",
    "from_segment": "string",
    "to_segment": "string",
    "running_value": UNROUNDED_MONEY,
}


def detect_upgrade_events(
    lines: DataFrame, opening_balances: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return an event for each line that changes a customer's segment, accumulating from ``opening`` in line_id order."""
    customer_lines = lookup_join(
        lines, opening_balances, "customer_id", spread_by="line_id", how="inner"
    )
    running_totals = add_running_aggregates(
        customer_lines,
        ["customer_id"],
        ["line_id"],
        sums={"spent": F.col("amount")},
        scratch=scratch,
    )
    value_before = F.col("opening") + F.col("spent")
    value_after = (value_before + F.col("amount")).cast(UNROUNDED_MONEY)
    events = running_totals.select(
        "line_id",
        "customer_id",
        spend_segment(value_before),
        spend_segment(value_after),
        value_after,
    )
    return events.toDF(*_EVENT_COLUMNS).where(
        F.col("from_segment") != F.col("to_segment")
    )


def stream_segment_upgrades(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an event to ``segment_upgrades`` whenever an incoming line moves a customer into a higher segment.

    Balances are initialized from the customer dimension's lifetime values on the stream's first run. Lines are
    applied in line_id order, but only the few customers who cross a segment threshold within a micro-batch need
    their lines sorted. If a customer's line arrives out of order, that customer's events are
    recomputed from a ledger of all lines, which is hash-partitioned by customer into ``buckets`` partitions.

    The table is an append-only log ordered by ``entry_no``. An event that is later invalidated
    is retracted by a row with ``change`` -1. Returns the events that have not been retracted.
    """
    warehouse = Warehouse.for_output(spark, target)
    bucket = F.pmod(
        F.xxhash64("customer_id"),
        F.lit(warehouse.marks.setdefault(f"{LEDGER_TABLE}.buckets", buckets)),
    )
    if not warehouse.has(EVENTS_TABLE):
        _init_balances(warehouse, read_table(spark, source, CUSTOMERS_TABLE))

    # A valid line's amount is far below 10^14, so it fits in a compact decimal.
    lines = prepare_valid_lines(read_table_stream(spark, source, LINES_TABLE, pace))
    lines_with_amount = lines.withColumn(
        "amount", unrounded_amount().cast("decimal(18,4)")
    )
    flagged_rows = sightings(
        lines_with_amount, ["customer_id", *FINGERPRINT_COLUMNS, "amount"]
    )
    run_stream(
        EVENTS_TABLE,
        flagged_rows,
        warehouse,
        partial(_process_micro_batch, warehouse, bucket),
        pace,
    )
    return standing_events(warehouse.read(EVENTS_TABLE))


def standing_events(log: DataFrame) -> DataFrame:
    """Return the logged events that have not been retracted."""
    return _compute_net_changes(log).drop("change")


def _init_balances(warehouse: Warehouse, customers: DataFrame) -> None:
    initial_value = F.coalesce("lifetime_value", F.lit(0))
    initial_balances = customers.withColumns(
        {
            "start": initial_value,
            "value": initial_value,
            "last_line_id": F.lit(None).cast("bigint"),
        }
    )
    with warehouse.transaction():
        warehouse.create(
            EVENTS_TABLE, _EVENT_COLUMNS | {"change": "int", "entry_no": "bigint"}
        )
        warehouse.replace(BALANCES_TABLE, _aggregate_balances(initial_balances))


def _process_micro_batch(
    warehouse: Warehouse, bucket: Column, seen: DataFrame, scratch: ScratchDir
) -> None:
    """Append a micro-batch to the ledger and the balances, and log the resulting events and retractions."""
    new_spend = F.when(F.col("is_new"), F.col("amount"))
    increments = {
        "start": F.lit(None),
        "value": new_spend,
        "last_line_id": F.col("line_id"),
    }
    changes = scratch.stage(_aggregate_balances(seen.withColumns(increments)))
    batch_summary = scratch.stage(
        _summarize_customer_batch(
            warehouse.read(BALANCES_TABLE).join(changes, "customer_id", "left_semi"),
            seen,
        )
    )
    crosses_threshold = spend_segment(F.col("opening")) != spend_segment(F.col("value"))
    upgraded_customers = batch_summary.where(
        crosses_threshold & ~F.col("out_of_order")
    ).select("customer_id", "opening")
    out_of_order_customers = batch_summary.where("out_of_order").select(
        "customer_id", F.col("start").alias("opening")
    )
    all_in_order, entries, *_ = run_concurrently(
        warehouse.spark,
        out_of_order_customers.isEmpty,
        lambda: detect_upgrade_events(
            seen.where("is_new"), upgraded_customers, scratch
        ).withColumn("change", F.lit(RAISED)),
        lambda: append_partitioned(
            warehouse,
            LEDGER_TABLE,
            seen.drop("is_new"),
            bucket,
            "customer_id",
            "line_id",
        ),
        lambda: append_to_log(warehouse, BALANCES_TABLE, changes, _aggregate_balances),
    )
    if not all_in_order:
        entries = entries.unionByName(
            _compute_event_corrections(
                warehouse, out_of_order_customers, bucket, scratch
            )
        )
    entry_no = warehouse.marks[_LAST_ENTRY_PROPERTY] = (
        warehouse.marks.get(_LAST_ENTRY_PROPERTY, 0) + 1
    )
    numbered_entries = entries.withColumn("entry_no", F.lit(entry_no).cast("bigint"))
    append_to_log(
        warehouse, EVENTS_TABLE, numbered_entries, lambda df: df.hint("rebalance")
    )


def _summarize_customer_batch(balances: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each customer's balance before (``opening``) and after a micro-batch, with a flag for out-of-order lines."""
    opening_balance = F.coalesce(F.sum("value"), F.lit(0))
    return (
        union_all([balances, seen])
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max("start"), F.lit(0)).alias("start"),
            opening_balance.cast("decimal(30,4)").alias("opening"),
            F.coalesce(
                F.sum(F.coalesce("value", F.when(F.col("is_new"), F.col("amount")))),
                F.lit(0),
            ).alias("value"),
            F.max(F.coalesce("line_id", "last_line_id")).alias("last_line_id"),
            F.coalesce(F.min("line_id") < F.max("last_line_id"), F.lit(False)).alias(
                "out_of_order"
            ),
        )
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    """Aggregate balance entries into each customer's initial value, total spend and latest line ID."""
    amount_sums = (
        F.sum(name).cast("decimal(30,4)").alias(name) for name in ("start", "value")
    )
    return entries.groupBy("customer_id").agg(
        *amount_sums, F.max("last_line_id").alias("last_line_id")
    )


def _compute_event_corrections(
    warehouse: Warehouse, customers: DataFrame, bucket: Column, scratch: ScratchDir
) -> DataFrame:
    """Recompute the given customers' events from the ledger and return the changes needed to reconcile the log."""
    ledger = warehouse.read(LEDGER_TABLE, affected_partition_filter(customers, bucket))
    history = lookup_join(
        ledger, customers, "customer_id", spread_by="line_id", how="left_semi"
    )
    distinct_lines = history.groupBy("customer_id", *FINGERPRINT_COLUMNS, "amount").agg(
        F.min("line_id").alias("line_id")
    )
    expected_events = detect_upgrade_events(
        distinct_lines, customers, scratch
    ).withColumn("change", F.lit(RAISED))
    logged_events = standing_events(
        warehouse.read(EVENTS_TABLE).join(customers, "customer_id", "left_semi")
    )
    return _compute_net_changes(
        expected_events.unionByName(
            logged_events.withColumn("change", F.lit(WITHDRAWN))
        )
    )


def _compute_net_changes(log: DataFrame) -> DataFrame:
    net_changes = log.groupBy(*_EVENT_COLUMNS).agg(
        F.sum("change").cast("int").alias("change")
    )
    return net_changes.where(F.col("change") != 0)

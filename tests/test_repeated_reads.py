"""Test that jobs avoid redundant scans and still return correct results. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    distinct_values,
    make_fact,
    create_df,
    make_line,
    measured,
    get_physical_plan,
    rows,
    run_sql,
    settings,
    write_exports,
    write_part,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, plans, streaming
from tillworks.feed.deliveries import harmonize_deliveries
from tillworks.feed.exports import REFUSED_FILES
from tillworks.operators import joins, sieves
from tillworks.plans.loads import QUARANTINE
from tillworks.plans.sql import WAREHOUSE_LOAD_RESTARTABLE
from tillworks.schemas import CSV_HEADER, FACT_TABLE, LINES_TABLE, STAR_TABLES
from tillworks.sources import csv_exports
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.star.dimensions import count_dimension_keys
from tillworks.streaming.sql import STREAM_FACT_LOAD

ROW_COUNT = 5000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
DELIVERY_HEADER = ",".join([*CSV_HEADER, "LineId"]).encode() + b"\n"


@pytest.fixture(scope="module")
def stocked_shop(tmp_path_factory) -> str:
    """Write equal numbers of existing facts and invoice lines.

    A few lines are invalid or duplicated. The facts have orphaned foreign keys.
    """
    return write_tables(
        tmp_path_factory.mktemp("stocked"),
        invoice_lines=[
            make_line(n, invoice_no=f"I{n % 4950}", quantity=n % 50)
            for n in range(ROW_COUNT)
        ],
        fact_transactions=[
            make_fact(n, product_id=700, date_id=900) for n in range(ROW_COUNT)
        ],
        dim_products=[{"product_id": 1, "stock_code": "S0"}],
        dim_dates=[{"date_id": 1, "full_date": date(2023, 5, 2)}],
        dim_customers=[],
    )


@pytest.fixture(params=[1, 20], ids=["many wrong guesses", "few wrong guesses"])
def odd_feed(request, tmp_path, large_scale, monkeypatch) -> str:
    """Write invoice lines with null IDs, missing text fields and duplicate IDs."""
    monkeypatch.setattr(sieves, "_ADDRESS_BITS", request.param)
    lines = [
        make_line(1),
        make_line(1),
        make_line(2, invoice_no="I1"),
        make_line(3, description=None),
        make_line(None),
        make_line(4, country=None),
    ]
    lines += [make_line(4, batch_id=2, quantity=0), make_line(5, invoice_date="")]
    return write_tables(tmp_path / "odd", invoice_lines=lines)


def assert_ids_are_new(spark, target: str) -> None:
    loaded = [
        row
        for row in read_warehouse_rows(spark, target, FACT_TABLE)
        if row["invoice_no"].startswith("I")
    ]
    for column, max_existing_id in {
        "transaction_id": ROW_COUNT - 1,
        "product_id": 700,
        "date_id": 900,
    }.items():
        assert min(distinct_values(loaded, column)) > max_existing_id


def make_csv_record(line_id: int | str, invoice_date: str = "4/9/2024 8:05") -> bytes:
    return f"I1,S1,tin jug,2,{invoice_date},1.5,7,Norland,{line_id}\n".encode()


def test_deliveries_are_read_once(spark, tmp_path, target):
    row_count = 10 * ROW_COUNT
    content = DELIVERY_HEADER + make_csv_record(1) * row_count
    write_exports(tmp_path / "in" / "batch_id=1", [content])
    with measured(spark, tmp_path) as metrics:
        harmonized = harmonize_deliveries(spark, str(tmp_path / "in"), target)
    assert harmonized.count() == row_count
    assert metrics.bytes_scanned < 1.5 * len(content)
    assert metrics.rows_scanned < 2.5 * row_count


@pytest.mark.parametrize(
    "single_task_bytes", [200, 2**20], ids=["some files split", "whole files"]
)
def test_harmonize_handles_malformed_files_and_records(
    spark, tmp_path, target, monkeypatch, single_task_bytes
):
    monkeypatch.setattr(csv_exports, "SINGLE_TASK_BYTES", single_task_bytes)
    # The malformed files and records are synthetic test data.
    iso_date = "2024-04-09 08:05"
    extra_field_record = make_csv_record("9,surplus")
    headerless_files = [b"", b"\n\n", make_csv_record(8) * 5]
    files_with_header = [
        b"\n" + DELIVERY_HEADER + make_csv_record(1, iso_date) * 2,
        DELIVERY_HEADER + make_csv_record("") + extra_field_record * 2,
    ]
    write_exports(
        tmp_path / "in" / "batch_id=1", [*files_with_header, *headerless_files]
    )
    write_exports(
        tmp_path / "in" / "unnumbered",
        [DELIVERY_HEADER, DELIVERY_HEADER + make_csv_record(2, "")],
    )
    source = str(tmp_path / "in")

    expected = [(1, 1, "year_first", datetime(2024, 4, 9, 8, 5))] * 2
    expected += [(None, 1, "year_first", None), (2, None, "month_first", None)]
    columns = ("line_id", "batch_id", "date_format", "invoice_date")
    actual = harmonize_deliveries(spark, source, target)
    assert_same_rows(actual, [dict(zip(columns, row, strict=True)) for row in expected])
    assert_same_rows(
        read_warehouse_rows(spark, target, "misshapen_records"),
        [{"file_id": 2, "record_no": n} for n in (2, 3)],
    )
    with ScratchDir(spark) as scratch:
        digests = dict(
            csv_exports.read_exports(spark, [source], scratch)
            .files.select("file_id", "digest")
            .collect()
        )
    rejected_files = [
        {
            "file_id": n,
            "digest": digests[n],
            "verdict": "bad_header" if content else "empty",
            "content": content,
        }
        for n, content in enumerate(headerless_files, start=3)
    ]
    assert_same_rows(read_warehouse_rows(spark, target, REFUSED_FILES), rejected_files)


def test_restartable_load_avoids_redundant_scans(spark, stocked_shop, tmp_path, target):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(
        spark, tmp_path
    ) as metrics:
        actual = rows(plans.warehouse_load_restartable(spark, stocked_shop, target))
    assert_same_rows(actual, run_sql(stocked_shop, WAREHOUSE_LOAD_RESTARTABLE))
    assert_ids_are_new(spark, target)
    scan_budget = {
        "feed": 3,
        "doubtful lines": 0.5,
        "clean lines": 6,
        "stored facts": 3,
        "new facts": 2,
    }
    assert metrics.rows_scanned <= sum(scan_budget.values()) * ROW_COUNT


def test_restartable_load_quarantines_invalid_and_duplicate_lines(
    spark, odd_feed, target
):
    log = plans.warehouse_load_restartable(spark, odd_feed, target)
    assert sorted(
        log.select("batch_id", "rows_extracted", "transactions_loaded").collect()
    ) == [(1, 7, 3), (2, 0, 0)]
    reasons = {2: "duplicate", 3: "null_description", None: "duplicate", 5: "bad_date"}
    assert_same_rows(
        read_warehouse_rows(spark, target, QUARANTINE),
        [{"line_id": n, "reason": reasons[n]} for n in reasons],
    )


def test_restartable_load_logs_batches_with_no_loadable_lines(
    spark, large_scale, tmp_path, target
):
    lines = [
        make_line(1),
        make_line(None, invoice_no="I1"),
        make_line(2, batch_id=2, stock_code=None),
    ]
    log = plans.warehouse_load_restartable(
        spark, write_tables(tmp_path / "in", invoice_lines=lines), target
    )
    batch_counts = log.select(
        "batch_id", "rows_extracted", "transactions_loaded", "dates_inserted"
    )
    assert sorted(batch_counts.collect()) == [(1, 2, 1, 1), (2, 1, 0, 0)]


def test_empty_run_does_not_pin_id_high_water_marks(
    spark, stocked_shop, tmp_path, target
):
    source = write_tables(
        tmp_path / "in", invoice_lines=[], **dict.fromkeys(STAR_TABLES, [])
    )
    assert not rows(plans.warehouse_load_restartable(spark, source, target))
    Warehouse(spark, source).publish(
        FACT_TABLE, Warehouse(spark, stocked_shop).read(FACT_TABLE)
    )
    write_part(tmp_path / "in", LINES_TABLE, [make_line(1)])
    plans.warehouse_load_restartable(spark, source, target)
    assert_ids_are_new(spark, target)


@pytest.mark.parametrize(("hot_key", "passes"), [(7, 3), (None, 4)])
def test_hot_key_detection_runs_only_when_hot_key_is_shuffled(
    spark, tmp_path, hot_key, passes
):
    row_count, id_col = 60_000, F.col("id")
    sales = stage(
        spark.range(row_count).withColumn(
            "key", F.when(id_col % 3 == 0, hot_key).otherwise(id_col % 1000)
        )
    )
    lookup = stage(
        spark.range(1000).select(id_col.alias("key"), (id_col * 2).alias("double"))
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf), measured(spark, tmp_path) as metrics:
        actual = rows(joins.lookup_join_hot_keys(sales, lookup, "key", spread_by="id"))
    assert_same_rows(actual, rows(sales.withColumn("double", F.col("key") * 2)))
    assert metrics.rows_scanned < (passes + 0.5) * row_count
    assert metrics.most_rows_read < row_count / 4


def test_dimension_keys_are_counted_separately_including_nulls(spark):
    noon = datetime(2024, 4, 9, 12)
    types = {"customer_id": "bigint", "stock_code": "string"}
    lines = create_df(
        spark,
        [(7, "S1", noon)] * 2 + [(None, "", None)],
        **types,
        invoice_date="timestamp_ntz",
    )
    expected = {
        "customer_id": {7: 2, None: 1},
        "stock_code": {"S1": 2, "": 1},
        "full_date": {noon.date(): 2, None: 1},
    }
    with ScratchDir(spark) as scratch:
        key_counts = count_dimension_keys(lines, list(expected), scratch)
        assert {
            key: dict(counts.collect()) for key, counts in key_counts.items()
        } == expected
        assert all(
            counts.isEmpty()
            for counts in count_dimension_keys(
                lines.limit(0), list(expected), scratch
            ).values()
        )


def test_lookup_gets_hot_keys_from_precomputed_counts(spark, tmp_path):
    row_count, id_col = 60_000, F.col("id")
    sales = stage(
        spark.range(row_count).withColumn(
            "key", F.when(id_col % 3 == 0, 7).otherwise(id_col % 1000)
        )
    )
    lookup = stage(
        spark.range(1000).select(id_col.alias("key"), (id_col * 2).alias("double"))
    )
    key_counts = stage(sales.groupBy("key").agg(F.count("*").alias("uses")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), measured(
        spark, tmp_path
    ) as metrics:
        actual = rows(
            joins.lookup_join_hot_keys(
                sales, lookup, "key", spread_by="id", ranked=key_counts
            )
        )
    assert_same_rows(actual, rows(sales.withColumn("double", F.col("key") * 2)))
    assert metrics.rows_scanned < 2.5 * row_count


def test_streaming_load_avoids_redundant_scans(
    spark, stocked_shop, tmp_path, target, monkeypatch
):
    staged_plans = []
    original_stage = ScratchDir.stage

    def record_plan_and_stage(scratch, df, *args):
        staged_plans.append(get_physical_plan(df))
        return original_stage(scratch, df, *args)

    monkeypatch.setattr(ScratchDir, "stage", record_plan_and_stage)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(
        spark, tmp_path
    ) as metrics:
        actual = rows(streaming.stream_fact_load(spark, stocked_shop, target))
    assert_same_rows(actual, run_sql(stocked_shop, STREAM_FACT_LOAD))
    assert_ids_are_new(spark, target)
    scan_budget = {
        "feed": 2,
        "staged lines": 3,
        "sightings": 1,
        "clean lines": 5,
        "stored facts": 1,
        "new facts": 1,
    }
    assert metrics.rows_scanned <= sum(scan_budget.values()) * ROW_COUNT
    cancellation_rule = "StartsWith(invoice_no"
    assert not any(cancellation_rule in plan for plan in staged_plans[1:])


def test_streaming_load_quarantines_invalid_and_duplicate_lines(
    spark, odd_feed, target
):
    loaded = streaming.stream_fact_load(spark, odd_feed, target)
    assert sorted(row.invoice_no for row in loaded.collect()) == [
        "I1",
        "I1",
        "I4",
        "I4",
    ]
    reasons = {2: "duplicate", 3: "null_description", None: "duplicate", 5: "bad_date"}
    assert_same_rows(
        read_warehouse_rows(spark, target, QUARANTINE),
        [{"line_id": n, "reason": reasons[n]} for n in reasons],
    )

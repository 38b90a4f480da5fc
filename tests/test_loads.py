"""Test warehouse state after end-to-end loads, including failures and reruns."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    distinct_values,
    make_line,
    rows,
    run_sql,
    read_parquet_rows,
    write_part,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, plans, quality, reports, star
from tillworks.plans import loads
from tillworks.plans.report_suite import REPORTS
from tillworks.plans.sql import WAREHOUSE_LOAD_RESTARTABLE
from tillworks.schemas import STAR_TABLES
from tillworks.star import sql as star_sql


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory) -> str:
    """Run an incremental load on the edge-case dataset and return the warehouse path."""
    folder = str(tmp_path_factory.mktemp("loaded"))
    plans.warehouse_load_incremental(spark, awkward, folder)
    return folder


@pytest.fixture
def deliveries(tmp_path) -> str:
    """Write an empty warehouse and two batches; the second duplicates a line from the first and adds a new month."""
    lines = [
        make_line(1),
        make_line(2, customer_id=None),
        make_line(3, batch_id=2, invoice_no="I1"),
        make_line(
            4,
            batch_id=2,
            stock_code="S2",
            customer_id="8",
            invoice_date="5/1/2024 9:00",
        ),
    ]
    return write_tables(
        tmp_path / "feed", invoice_lines=lines, **dict.fromkeys(STAR_TABLES, [])
    )


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("dim_dates", star_sql.DIM_DATES_UPSERT),
        ("dim_customers", star_sql.DIM_CUSTOMERS_UPSERT),
        ("dim_products", star_sql.DIM_PRODUCTS_UPSERT),
    ],
    ids=["dates", "customers", "products"],
)
def test_load_upserts_dimensions(spark, awkward, loaded, table, statement):
    assert_same_rows(
        read_warehouse_rows(spark, loaded, table),
        run_sql(awkward, statement).drop_columns("action"),
    )


@pytest.mark.parametrize(
    ("table", "id_column", "key"),
    [
        ("dim_dates", "date_id", "full_date"),
        ("dim_products", "product_id", "stock_code"),
        ("dim_customers", "customer_id", "customer_id"),
    ],
)
def test_upsert_preserves_existing_ids_and_created_at(
    spark, awkward, loaded, table, id_column, key
):
    rows_by_key = {row[key]: row for row in read_warehouse_rows(spark, loaded, table)}
    assert len(distinct_values(rows_by_key.values(), id_column)) == len(rows_by_key)
    for before in read_parquet_rows(awkward, table):
        after = rows_by_key.pop(before[key])
        assert (after[id_column], after["created_at"]) == (
            before[id_column],
            before["created_at"],
        )
    assert rows_by_key and all(
        new_row["created_at"] for new_row in rows_by_key.values()
    )


def test_load_preserves_existing_facts_and_assigns_unique_ids(spark, awkward, loaded):
    before = read_parquet_rows(awkward, "fact_transactions")
    after = read_warehouse_rows(spark, loaded, "fact_transactions")
    existing_ids = distinct_values(before, "transaction_id")
    assert len(distinct_values(after, "transaction_id")) == len(after) > len(before)
    assert_same_rows(
        [fact for fact in after if fact["transaction_id"] in existing_ids], before
    )


def test_every_line_is_either_loaded_or_quarantined(spark, awkward, loaded):
    loadable = rows(run_sql(awkward, star_sql.FACT_APPEND))
    processed_ids = [
        row["line_id"]
        for row in [*loadable, *read_warehouse_rows(spark, loaded, "unloadable_lines")]
    ]
    assert sorted(processed_ids) == sorted(
        row["line_id"] for row in read_parquet_rows(awkward, "invoice_lines")
    )


def test_load_preserves_column_types(spark, sample, deliveries, target):
    plans.warehouse_load_incremental(spark, deliveries, target)
    for table in STAR_TABLES:
        assert (
            Warehouse(spark, target).read(table).dtypes
            == Warehouse(spark, sample).read(table).dtypes
        )
    for report in REPORTS:
        assert report(spark, target).dtypes == report(spark, sample).dtypes
    assert (
        dict(reports.customer_segments(spark, target).dtypes)["max_spend"]
        == "decimal(12,2)"
    )


def test_large_customer_total_does_not_overflow(spark, tmp_path, target):
    lines = [make_line(n, quantity=10_000, unit_price="900000") for n in (1, 2)]
    star.dim_customers_upsert(
        spark, write_tables(tmp_path / "feed", invoice_lines=lines), target
    )
    assert reports.customer_segments(spark, target).first().max_spend == 18 * 10**9


def test_load_adds_no_constraint_violations(spark, awkward, loaded):
    before, after = (
        dict(quality.warehouse_constraint_audit(spark, folder).collect())
        for folder in (awkward, loaded)
    )
    assert all(after[check] <= before[check] for check in before)


def test_incremental_monthly_refresh_matches_full_rebuild(
    spark, tmp_path, deliveries, target
):
    plans.warehouse_load_incremental(spark, deliveries, target)
    new_lines = [
        make_line(7, invoice_no="I1", quantity=5),
        make_line(8, customer_id="9", invoice_date="6/30/2024 23:59"),
    ]
    plans.warehouse_load_incremental(
        spark, write_tables(tmp_path / "later", invoice_lines=new_lines), target
    )
    refreshed = read_warehouse_rows(spark, target, "monthly_metrics")
    assert sorted(
        (row["month"], row["total_orders"], row["total_revenue"]) for row in refreshed
    ) == [
        (4, 1, Decimal("10.50")),
        (5, 1, Decimal("3.00")),
        (6, 1, Decimal("3.00")),
    ]
    assert_same_rows(refreshed, rows(star.monthly_metrics(spark, target)))


def test_revenue_yoy_reads_monthly_metrics_and_is_never_stale(
    spark, deliveries, target
):
    plans.warehouse_load_incremental(spark, deliveries, target)
    yoy_df = reports.revenue_yoy(spark, target)
    assert [row.total_revenue for row in yoy_df.collect()] == [3, 3]
    assert all("/monthly_metrics/" in path for path in yoy_df.inputFiles())
    star.fact_append(spark, deliveries, target)
    assert [
        row.total_revenue for row in reports.revenue_yoy(spark, target).collect()
    ] == [6, 6]


def test_late_stage_failure_leaves_star_tables_unchanged(
    spark, deliveries, target, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(loads, "refresh_monthly_metrics", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        plans.warehouse_load_incremental(spark, deliveries, target)
    assert not any(read_warehouse_rows(spark, target, table) for table in STAR_TABLES)
    expected_run = {
        "status": "failed",
        "failed_stage": "monthly metrics",
        "error": "OSError: disk full",
    }
    assert_same_rows(read_warehouse_rows(spark, target, "load_runs"), [expected_run])


def test_strict_load_fails_on_uncastable_line(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "feed", invoice_lines=[make_line(1), make_line(2, customer_id="7.0")]
    )
    with pytest.raises(loads.LoadError, match="1 lines"):
        plans.warehouse_load_incremental(spark, source, target, strict=True)
    assert not Warehouse(spark, target).has("fact_transactions")


def test_interrupted_batch_is_loaded_exactly_once_on_restart(
    spark, tmp_path, deliveries, target, monkeypatch
):
    original_load_lines = loads.load_lines

    def interrupt_second_batch(run, *args):
        original_load_lines(run, *args)
        if run.figures["batch_id"] == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "load_lines", interrupt_second_batch)
        plans.warehouse_load_restartable(spark, deliveries, target)
    assert len(read_warehouse_rows(spark, target, "fact_transactions")) == 1

    write_part(tmp_path / "feed", "invoice_lines", [make_line(5, batch_id=3)])
    for _ in range(2):
        load_log_df = plans.warehouse_load_restartable(spark, deliveries, target)
        assert_same_rows(load_log_df, run_sql(deliveries, WAREHOUSE_LOAD_RESTARTABLE))
        assert (
            len(
                distinct_values(
                    read_warehouse_rows(spark, target, "fact_transactions"),
                    "transaction_id",
                )
            )
            == 4
        )
    assert len(read_warehouse_rows(spark, target, "unloadable_lines")) == 1

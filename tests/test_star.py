"""Tests for the star schema maintenance jobs: what they write, what they preserve, and idempotency."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_fact,
    make_line,
    get_physical_plan,
    rows,
    read_parquet_rows,
    total,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, quality, star
from tillworks.feed.cleaning import get_loadable_lines
from tillworks.reports.views import run_statement
from tillworks.schemas import STAR_TABLES
from tillworks.star.facts import load_facts
from tillworks.star.layout import read_facts_between

FACT_TABLE = "fact_transactions"


@pytest.mark.parametrize(
    ("job", "table"),
    [(star.dim_dates_upsert, "dim_dates"), (star.dim_products_upsert, "dim_products")],
)
def test_dimension_upsert_is_idempotent(spark, awkward, target, job, table):
    job(spark, awkward, target)
    first_run_rows = read_warehouse_rows(spark, target, table)
    assert job(spark, awkward, target).where(F.col("action") == "inserted").isEmpty()
    assert_same_rows(read_warehouse_rows(spark, target, table), first_run_rows)


def test_upsert_changes_updated_at_only_for_customers_in_feed(spark, awkward, target):
    actions = {
        row["customer_id"]: row["action"]
        for row in rows(star.dim_customers_upsert(spark, awkward, target))
    }
    before = {
        row["customer_id"]: row["updated_at"]
        for row in read_parquet_rows(awkward, "dim_customers")
    }
    for customer in read_warehouse_rows(spark, target, "dim_customers"):
        is_unchanged = customer["updated_at"] == before.get(customer["customer_id"])
        assert is_unchanged == (actions[customer["customer_id"]] == "kept")


def test_recomputed_customers_show_no_drift(spark, awkward, target):
    assert any(
        row["value_drift"]
        for row in rows(star.dim_customers_recompute(spark, awkward, target))
    )
    assert all(
        row["value_drift"] == 0
        for row in rows(star.dim_customers_recompute(spark, awkward, target))
    )


def test_fact_append_inserts_new_customers_without_updating_existing(
    spark, awkward, target
):
    fact_customer_ids = {
        row["customer_id"] for row in rows(star.fact_append(spark, awkward, target))
    }
    before = read_parquet_rows(awkward, "dim_customers")
    after = {
        row["customer_id"]: row
        for row in read_warehouse_rows(spark, target, "dim_customers")
    }
    assert after.keys() == fact_customer_ids | {row["customer_id"] for row in before}
    assert [after[row["customer_id"]] for row in before] == before


def test_price_is_rounded_for_fact_amount_but_not_lifetime_value(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path / "feed",
        invoice_lines=[make_line(1, quantity=100, unit_price="1.005")],
    )
    assert star.fact_append(spark, source, target).first().total_amount == Decimal(
        "101.00"
    )
    assert read_warehouse_rows(spark, target, "dim_customers")[0][
        "lifetime_value"
    ] == Decimal("100.50")


def test_new_surrogate_keys_do_not_reuse_orphaned_foreign_keys(spark, tmp_path):
    orphans = [make_fact(n, product_id=n, date_id=n) for n in range(1, 21)]
    appended_df = star.fact_append(
        spark,
        write_tables(tmp_path, invoice_lines=[make_line(1)], fact_transactions=orphans),
    )
    assert (
        min(appended_df.select("transaction_id", "product_id", "date_id").first()) > 20
    )


def test_load_fails_on_missing_dimension_rows(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path, invoice_lines=[make_line(1)], **dict.fromkeys(STAR_TABLES, [])
        ),
    )
    with pytest.raises(LookupError, match="1 lines"), warehouse.transaction():
        load_facts(warehouse, get_loadable_lines(warehouse.read("invoice_lines")))
    assert warehouse.read(FACT_TABLE).isEmpty()


def test_fact_merge_is_idempotent(spark, awkward, target):
    inserted_count = total(
        rows(star.fact_merge_new_lines(spark, awkward, target)), "lines_inserted"
    )
    assert (
        total(rows(star.fact_merge_new_lines(spark, awkward, target)), "lines_inserted")
        == 0
    )
    assert (
        len(read_warehouse_rows(spark, target, FACT_TABLE))
        == len(read_parquet_rows(awkward, FACT_TABLE)) + inserted_count
    )


def test_replace_month_rewrites_only_target_partition(spark, awkward, target):
    first_run_rows = rows(
        star.fact_replace_month(spark, awkward, target, month=date(2024, 3, 17))
    )
    files_before = set(Warehouse(spark, target).read(FACT_TABLE).inputFiles())
    assert_same_rows(star.fact_replace_month(spark, awkward, target), first_run_rows)
    changed_files = files_before ^ set(
        Warehouse(spark, target).read(FACT_TABLE).inputFiles()
    )
    assert changed_files and all(
        "/year=2024/month=3/" in path for path in changed_files
    )


def test_replace_month_without_lines_leaves_month_empty(spark, awkward):
    days = [
        row["sale_date"]
        for row in rows(star.fact_replace_month(spark, awkward, month=date(2019, 1, 1)))
    ]
    assert sorted(days) == sorted(
        {row["invoice_date"].date() for row in read_parquet_rows(awkward, FACT_TABLE)}
    )


def test_double_load_repair_splits_facts_into_remaining_and_removed(
    spark, awkward, target
):
    assert not star.fact_double_load_repair(spark, awkward, target).isEmpty()
    assert star.fact_double_load_repair(spark, awkward, target).isEmpty()
    all_rows = read_warehouse_rows(spark, target, FACT_TABLE) + read_warehouse_rows(
        spark, target, "removed_facts"
    )
    assert_same_rows(all_rows, read_parquet_rows(awkward, FACT_TABLE))


def test_repaired_columns_pass_constraint_audit(spark, awkward, target):
    assert not star.fact_derived_columns_repair(spark, awkward, target).isEmpty()
    violations = dict(quality.warehouse_constraint_audit(spark, target).collect())
    assert (
        violations["date_reference"]
        == violations["total_amount"]
        == violations["fact_key"]
        == 0
    )
    assert len(read_warehouse_rows(spark, target, FACT_TABLE)) == len(
        read_parquet_rows(awkward, FACT_TABLE)
    )


@pytest.fixture(scope="module")
def laid_out(spark, awkward, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("laid-out"))
    star.fact_table_layout(spark, awkward, warehouse_dir)
    return warehouse_dir


def test_layout_preserves_fact_rows(spark, awkward, laid_out):
    assert_same_rows(
        read_warehouse_rows(spark, laid_out, FACT_TABLE),
        read_parquet_rows(awkward, FACT_TABLE),
    )


def test_single_month_read_scans_only_its_partition(spark, laid_out):
    files = read_facts_between(
        Warehouse(spark, laid_out), datetime(2023, 5, 2), datetime(2023, 5, 31)
    ).inputFiles()
    assert files and all("/year=2023/month=5/" in path for path in files)


def test_sql_month_filter_prunes_partitions(spark, awkward, laid_out, target):
    statement = (
        "SELECT transaction_id FROM transactions WHERE year = 2023 AND month = 5"
    )
    result_df = run_statement(spark, laid_out, statement)
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2023.*month#\d+ = 5",
        get_physical_plan(result_df),
    )
    expected = rows(run_statement(spark, awkward, statement))
    assert expected
    assert_same_rows(result_df, expected)
    star.fact_append(spark, awkward, target)
    matching_month_df = run_statement(
        spark, target, "SELECT * FROM transactions WHERE month = month(invoice_date)"
    )
    assert (
        matching_month_df.count() == Warehouse(spark, target).read(FACT_TABLE).count()
    )


def assert_files_sorted_by(spark, warehouse_dir: str, column: str) -> None:
    for path in Warehouse(spark, warehouse_dir).read(FACT_TABLE).inputFiles():
        values = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read()[column]
            .drop_null()
            .to_pylist()
        )
        assert values == sorted(values)


def test_each_file_is_sorted_by_customer(spark, laid_out):
    assert_files_sorted_by(spark, laid_out, "customer_id")


def test_fact_append_preserves_product_sort_order(spark, awkward, target):
    star.fact_table_layout(spark, awkward, target, sort_by="product_id")
    star.fact_append(spark, awkward, target)
    assert_files_sorted_by(spark, target, "product_id")


def test_layout_clears_needs_rewrite_in_health_report(spark, awkward, laid_out):
    before, after = (
        rows(star.fact_layout_health(spark, warehouse_dir))
        for warehouse_dir in (awkward, laid_out)
    )
    assert (
        total(before, "row_count")
        == total(after, "rows_in_files")
        == len(read_parquet_rows(awkward, FACT_TABLE))
    )
    assert all(month["needs_rewrite"] for month in before)
    assert not any(month["needs_rewrite"] for month in after)

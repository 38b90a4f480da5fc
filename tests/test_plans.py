"""Test the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest

from tests.support import get_physical_plan
from tillworks import Warehouse, products, reports
from tillworks.feed.cleaning import get_loadable_lines
from tillworks.plans.report_suite import REPORTS
from tillworks.star.facts import resolve_keys_and_partition


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.revenue_yoy, {"date_id", "total_amount"}),
        (reports.top_products, {"product_id", "quantity", "total_amount"}),
        (reports.country_performance, {"customer_id", "total_amount"}),
        (reports.category_trends, {"product_id", "date_id", "total_amount"}),
        (reports.day_of_week_analysis, {"customer_id", "date_id", "total_amount"}),
        (reports.product_frequency, {"product_id", "invoice_date", "total_amount"}),
    ],
)
def test_report_scans_facts_once_with_column_pruning(spark, sample, report, columns):
    assert [
        scan
        for scan in get_scanned_columns(report(spark, sample))
        if "total_amount" in scan
    ] == [columns]


@pytest.mark.parametrize("report", REPORTS)
def test_report_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample, large_scale, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_physical_plan(report(spark, sample))
    )


def test_date_filter_is_pushed_down(spark, sample):
    plan = get_physical_plan(reports.product_frequency(spark, sample))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(invoice_date", plan)


def test_top_products_avoids_global_sort(spark, sample):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_products(spark, sample)
    )


def test_top_products_per_country_uses_partial_window_group_limit(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(products.top_products_per_country(spark, sample)),
    )


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample):
    plan = get_physical_plan(
        get_loadable_lines(Warehouse(spark, sample).read("invoice_lines"))
    )
    assert re.findall("HashAggregate|SortAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_revenue_yoy_uses_single_shuffle(spark, sample):
    assert (
        len(
            re.findall(
                r"\bExchange", get_physical_plan(reports.revenue_yoy(spark, sample))
            )
        )
        == 1
    )


def test_load_range_partitions_before_key_lookups(spark, sample):
    warehouse = Warehouse(spark, sample)
    plan = get_physical_plan(
        resolve_keys_and_partition(
            warehouse, get_loadable_lines(warehouse.read("invoice_lines"))
        )
    )
    assert re.findall("Join|rangepartitioning", plan) == [
        "Join",
        "Join",
        "rangepartitioning",
    ]

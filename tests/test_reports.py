"""Test report sort order, options and publishing, which the SQL comparison tests do not cover."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    distinct_values,
    group_records,
    rows,
    run_sql,
    read_parquet_rows,
    total,
    read_warehouse_rows,
)
from tillworks import plans, reports, star
from tillworks.functions.dates import DAY_NAMES
from tillworks.reports import sql


def nulls_last_key(row: dict, *columns: str) -> list:
    return [(row[column] is None, row[column]) for column in columns]


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (reports.revenue_yoy, lambda row: (row["year"], row["month"])),
        (
            reports.top_products,
            lambda row: (
                -row["total_revenue"],
                nulls_last_key(row, "product_name", "category_name"),
            ),
        ),
        (reports.customer_segments, lambda row: -row["avg_spend"]),
        (reports.country_performance, lambda row: -row["total_revenue"]),
        (
            reports.category_trends,
            lambda row: nulls_last_key(row, "category_name", "year", "month"),
        ),
        (
            reports.day_of_week_analysis,
            lambda row: [*DAY_NAMES, None].index(row["day_of_week"]),
        ),
        (reports.product_frequency, lambda row: -row["purchase_frequency"]),
        (star.monthly_metrics, lambda row: nulls_last_key(row, "year", "month")),
    ],
)
def test_report_rows_are_sorted(spark, awkward, large_scale, job, key):
    actual = rows(job(spark, awkward))
    assert len(actual) > 2 and actual == sorted(actual, key=key)


def test_customer_segments_use_custom_bounds(spark, awkward):
    spend = [
        row["lifetime_value"] or 0
        for row in read_parquet_rows(awkward, "dim_customers")
    ]
    actual = reports.customer_segments(spark, awkward, bounds={"Buyer": 0}).select(
        "customer_segment", "customer_count"
    )
    buyer_count = sum(value > 0 for value in spend)
    assert dict(actual.collect()) == {
        "Buyer": buyer_count,
        "New": len(spend) - buyer_count,
    }


def test_suite_publishes_each_report_and_logs_execution_time(spark, awkward, target):
    timings = rows(plans.report_suite_timed_run(spark, awkward, target))
    assert len(timings) == 7
    for timing in timings:
        expected = run_sql(awkward, getattr(sql, timing["query_name"].upper()))
        assert_same_rows(
            read_warehouse_rows(spark, target, timing["query_name"]), expected
        )
        assert timing.pop("row_count") == expected.num_rows
        assert timing["execution_time_ms"] >= 0 and timing["logged_at"]
    log = read_warehouse_rows(spark, target, "query_performance_log")
    assert_same_rows(log, read_parquet_rows(awkward, "query_performance_log") + timings)
    assert len(distinct_values(log, "log_id")) == len(log)


def test_dashboard_extract_overwrites_previous_output(spark, sample, awkward, target):
    reports.dashboard_extract(spark, sample, target)
    reports.dashboard_extract(spark, awkward, target)
    assert len(read_warehouse_rows(spark, target, "dashboard_extract")) == len(
        read_parquet_rows(awkward, "fact_transactions")
    )


@pytest.fixture(scope="module")
def datasets(spark, awkward) -> dict[str, list[dict]]:
    page_datasets = reports.dashboard_page_datasets(
        spark, awkward, top_count=3
    ).orderBy("position")
    return group_records(rows(page_datasets), lambda row: row["dataset"])


@pytest.mark.parametrize(
    ("dataset", "label"),
    [
        ("headline", lambda fact: "All sales"),
        ("countries", lambda fact: fact["country"]),
        ("segments", lambda fact: fact["customer_segment"]),
        ("categories", lambda fact: fact["category_name"]),
        ("weekdays", lambda fact: fact["day_name"]),
        ("years", lambda fact: fact["year"] and str(fact["year"])),
        (
            "quarters",
            lambda fact: fact["year"]
            and fact["quarter"]
            and f"{fact['year']}-Q{fact['quarter']}",
        ),
        (
            "monthly_trend",
            lambda fact: fact["year"]
            and fact["month"]
            and f"{fact['year']}-{fact['month']:02d}",
        ),
    ],
)
def test_dashboard_dataset_aggregates_denormalized_facts(
    datasets, awkward, dataset, label
):
    facts = rows(run_sql(awkward, sql.DASHBOARD_EXTRACT))
    expected = [
        {
            "label": name,
            "transaction_count": len(sales),
            "total_orders": len(distinct_values(sales, "invoice_no")),
            "unique_customers": len(distinct_values(sales, "customer_id")),
            "total_revenue": total(sales, "total_amount"),
            "revenue_share": float(
                total(sales, "total_amount") / total(facts, "total_amount")
            ),
        }
        for name, sales in group_records(
            facts, lambda fact: label(fact) or "Unknown"
        ).items()
    ]
    assert_same_rows(datasets[dataset], expected)
    assert [row["position"] for row in datasets[dataset]] == list(
        range(1, len(expected) + 1)
    )


def test_dashboard_top_products_are_ranked_by_revenue(datasets, awkward):
    sales_by_product = group_records(
        read_parquet_rows(awkward, "fact_transactions"), lambda fact: fact["product_id"]
    )
    revenues = [
        total(facts, "total_amount")
        for product, facts in sales_by_product.items()
        if product is not None
    ]
    assert [row["total_revenue"] for row in datasets["top_products"]] == sorted(
        revenues, reverse=True
    )[:3]


def test_dashboard_computes_quarterly_yoy_growth(datasets):
    quarters = {row["label"]: row for row in datasets["quarters"]}
    previous, current = (
        quarters[label]["total_revenue"] for label in ("2022-Q2", "2023-Q2")
    )
    assert list(quarters) == sorted(quarters)
    assert quarters["2022-Q2"]["yoy_growth_pct"] is None
    assert quarters["2023-Q2"]["yoy_growth_pct"] == (
        100 * (current - previous) / previous
    ).quantize(Decimal("0.01"))

"""Tests that the approximate jobs stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.support import distinct_values, group_records, rows, read_parquet_rows
from tillworks import feed, reports
from tillworks.operators.sketches import distinct_sketch, merged_distinct_count


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(values: set):
    return pytest.approx(len(values), rel=0.02)


def test_merged_sketches_estimate_high_cardinality(spark):
    overlapping_df = spark.range(0, 400_000).union(spark.range(200_000, 600_000))
    sketches_df = overlapping_df.groupBy(overlapping_df.id % 7).agg(
        distinct_sketch("id").alias("sketch")
    )
    assert sketches_df.agg(merged_distinct_count("sketch")).first()[0] == pytest.approx(
        600_000, rel=0.02
    )


def test_feed_cardinality(spark, source):
    lines = read_parquet_rows(source, "invoice_lines")
    batches = group_records(lines, lambda line: line["batch_id"]) | {None: lines}
    columns = {
        "invoices": "invoice_no",
        "customers": "customer_id",
        "products": "stock_code",
        "countries": "country",
    }
    expected = {
        batch_id: {"lines": len(batch)}
        | {
            f"approx_{name}": approx_count(distinct_values(batch, column))
            for name, column in columns.items()
        }
        for batch_id, batch in batches.items()
    }
    assert {
        row.pop("batch_id"): row
        for row in rows(feed.approx_feed_cardinality(spark, source))
    } == expected


@pytest.mark.parametrize("share", [0.01, 0.0001])
def test_heavy_keys(spark, source, share):
    lines = read_parquet_rows(source, "invoice_lines")
    columns = ("customer_id", "stock_code", "country")
    counts = Counter(
        (column, line[column])
        for line in lines
        for column in columns
        if line[column] is not None
    )
    heavy_hitters = feed.approx_heavy_keys(spark, source, min_share=share).collect()
    estimates = {(column, value): estimate for column, value, estimate in heavy_hitters}
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= share * len(lines)
    }
    for key, estimate in estimates.items():
        assert counts[key] >= share / 2 * len(lines)
        assert estimate == pytest.approx(counts[key], abs=share / 5 * len(lines))


def test_customer_rollup(spark, source):
    facts = read_parquet_rows(source, "fact_transactions")
    facts_by_month = group_records(
        facts, lambda fact: fact["invoice_date"].date().replace(day=1)
    )
    facts_by_period = {("all", min(facts_by_month)): facts}
    for month, month_facts in facts_by_month.items():
        for grain, num_months in {"month": 1, "quarter": 3, "year": 12}.items():
            period_start = date(
                month.year, month.month - (month.month - 1) % num_months, 1
            )
            facts_by_period.setdefault((grain, period_start), []).extend(month_facts)
    expected = {
        period: (
            len(group),
            approx_count(distinct_values(group, "customer_id")),
            approx_count(distinct_values(group, "invoice_no")),
        )
        for period, group in facts_by_period.items()
    }
    assert {
        row[:2]: row[2:]
        for row in reports.approx_customer_rollup(spark, source).collect()
    } == expected


def test_line_value_quantiles(spark, source):
    facts_by_month = group_records(
        read_parquet_rows(source, "fact_transactions"),
        lambda fact: fact["invoice_date"].date().replace(day=1),
    )
    actual = rows(reports.approx_line_value_quantiles(spark, source))
    assert sorted(row["sale_month"] for row in actual) == sorted(facts_by_month)
    for row in actual:
        amounts = sorted(
            fact["total_amount"] for fact in facts_by_month[row["sale_month"]]
        )
        assert row["transaction_count"] == len(amounts)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in amounts
            assert (
                bisect_left(amounts, row[column])
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[column])
                >= (quantile - 0.002) * len(amounts) - 1
            )

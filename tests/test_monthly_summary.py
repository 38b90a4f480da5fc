"""Test that the stored monthly summary stays in sync with the facts and refreshes scan only relevant partitions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_fact,
    make_line,
    rows,
    write_part,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, plans, reports, star
from tillworks.star.monthly import get_current_monthly_metrics


@pytest.fixture
def source(tmp_path) -> str:
    """Write one sale per month for May to August 2023. The August sale's date_id references the May date."""
    days = [date(2023, month, 2) for month in (5, 6, 7, 8)]
    return write_tables(
        tmp_path / "source",
        dim_dates=[
            {
                "date_id": day.month,
                "full_date": day,
                "year": 2023,
                "month": day.month,
                "month_name": f"{day:%B}",
            }
            for day in days
        ],
        fact_transactions=[
            make_fact(
                sale_month, date_id=date_id, invoice_date=datetime(2023, sale_month, 2)
            )
            for sale_month, date_id in [(5, 5), (6, 6), (7, 7), (8, 5)]
        ],
    )


def items_by_month(summary: list[dict]) -> dict[int, int]:
    return {row["month"]: row["total_items"] for row in summary}


def test_repeated_refresh_to_same_target_includes_new_facts(
    spark, tmp_path, source, target
):
    assert items_by_month(rows(star.monthly_metrics(spark, source, target))) == {
        5: 2,
        6: 1,
        7: 1,
    }
    write_part(Path(source), "fact_transactions", [make_fact(9, date_id=6)])
    assert items_by_month(rows(star.monthly_metrics(spark, source, target))) == {
        5: 2,
        6: 2,
        7: 1,
    }
    plans.warehouse_load_incremental(
        spark, write_tables(tmp_path / "feed", invoice_lines=[make_line(1)]), source
    )
    assert items_by_month(rows(star.monthly_metrics(spark, source, target))) == {
        4: 1,
        5: 2,
        6: 2,
        7: 1,
    }


def test_incremental_refreshes_accumulate_in_reporting_table(spark, tmp_path, source):
    april_feed, may_feed = (
        write_tables(
            tmp_path / month,
            invoice_lines=[make_line(1, invoice_date=f"{month}/9/2024 8:05")],
        )
        for month in "45"
    )
    for feed in (april_feed, may_feed, may_feed):
        result = rows(star.monthly_metrics_incremental_refresh(spark, feed, source))
    assert [(row["year"], row["month"]) for row in result if row["refreshed"]] == [
        (2024, 5)
    ]
    growth = reports.revenue_yoy(spark, source)
    assert all("/monthly_metrics/" in path for path in growth.inputFiles())
    assert [
        (row.month, row.total_revenue) for row in growth.where("year = 2024").collect()
    ] == [(4, 3), (5, 3)]
    assert_same_rows(
        read_warehouse_rows(spark, source, "monthly_metrics"),
        rows(star.monthly_metrics(spark, source)),
    )


def test_refresh_scans_only_affected_partitions_and_those_with_mismatched_dates(
    spark, tmp_path, source, target
):
    star.fact_table_layout(spark, source, source)
    star.monthly_metrics(spark, source, target)
    feed = write_tables(
        tmp_path / "feed", invoice_lines=[make_line(1, invoice_date="5/9/2023 8:05")]
    )
    star.fact_append(spark, feed, target)
    refreshed = get_current_monthly_metrics(Warehouse(spark, target))
    scanned_partitions = {
        path.split("/")[-2]
        for path in refreshed.inputFiles()
        if "/fact_transactions" in path
    }
    assert scanned_partitions == {"month=5", "month=8"}
    assert items_by_month(rows(refreshed)) == {5: 3, 6: 1, 7: 1}
    assert_same_rows(refreshed, rows(star.monthly_metrics(spark, target)))

"""Tests that compare job results on a small dataset with hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    make_fact,
    make_line,
    rows,
    run_jobs_concurrently,
    write_tables,
)
from tillworks import products, quality
from tillworks.jobs import JOBS

DAYS = [
    date(2021, 1, 4),
    date(2023, 1, 2),
    date(2023, 1, 7),
    date(2023, 2, 6),
    date(2024, 1, 1),
]

# Invoice, customer, product, index into DAYS, hour, quantity and price. All days except 7 January are Mondays.
SALES = [
    ("A", 1, 1, 0, 10, 10, "2"),
    ("B", 1, 1, 1, 10, 100, "2"),
    ("B", 1, 2, 1, 10, 40, "10"),
    ("C", 2, 1, 2, 15, 25, "2"),
    ("C", 2, 1, 2, 15, 25, "2"),
    ("D", 2, 3, 3, 10, 1, "30"),
    ("E", None, 1, 4, 10, 175, "2.4"),
]

FEED = [
    make_line(1, invoice_no="X", customer_id="1"),
    make_line(2, invoice_no="X", customer_id="1", batch_id=2),
    make_line(3, invoice_no="X", customer_id="2", description="steel jug", quantity=4),
    make_line(
        4,
        invoice_no="B",
        customer_id="1",
        quantity=90,
        unit_price="2",
        invoice_date="1/2/2023 10:00",
    ),
    make_line(
        5, invoice_no="C9", customer_id="1", quantity=-1, invoice_date="4/9/2024 8:35"
    ),
    make_line(6, customer_id=None, stock_code="S2"),
    make_line(7, customer_id="1", stock_code=None),
    make_line(8, customer_id="1", invoice_date="soon"),
]

EXPECTED = {
    "clean_retention": [
        (1, "duplicate", 8, 1, 7, 87.5),
        (2, "null_customer", 7, 1, 6, 75),
        (3, "null_description", 6, 0, 6, 75),
        (4, "bad_date", 6, 1, 5, 62.5),
        (5, "bad_customer", 5, 0, 5, 62.5),
        (6, "cancelled", 5, 1, 4, 50),
        (7, "not_positive", 4, 0, 4, 50),
        (8, "outlier", 4, 0, 4, 50),
    ],
    "feed_duplicate_lines": [(1, 2, "X", "S1", 2, 2)],
    "feed_profile": [
        (
            8,
            1,
            0,
            1,
            0,
            0,
            0,
            0,
            1,
            0,
            2,
            2,
            1,
            "2023-01-02 10:00:00",
            "2024-04-09 08:35:00",
        )
    ],
    "late_arrival_report": [
        (1, 7, 1, 1, 463 * 24 - 1, "2023-01-02 10:00:00", 1),
        (2, 1, 0, 0, 0, "2024-04-09 08:05:00", 0),
    ],
    "load_constraint_rejects": [(7, "stock_code_null", 1)],
    "delivery_drift": [
        (2, "country", 1, 0, False, "Norland", 1, 1),
        (2, "hour", 1, 2 / 7, True, "8", 5 / 7, 1),
    ],
    "fact_orphans": [
        (1, 1, "S1", "2024-04-09", False, False, True),
        (3, 2, "S1", "2024-04-09", False, False, True),
    ],
    "feed_warehouse_reconciliation": [
        ("B", "S1", "differs", 90, 180, 100, 200),
        ("B", "S2", "warehouse_only", None, None, 40, 400),
    ],
    "invoice_header_conflicts": [("X", 3, 2, 1, 1)],
    "product_description_conflicts": [("S1", 3, 2, "TIN JUG", "TIN JUG", 2)],
    "customer_country_conflicts": [
        (2, "Sudmark", "Norland", "2024-04-09 08:05:00", "2024-04-09 08:05:00", "moved")
    ],
    "cancellation_matching": [(5, 1, "S1", 1, 1, 2, 30)],
    "net_revenue_bridge": [
        ("2023-01-01", 180, 0, 0, 180, 0),
        ("2024-04-01", 12, 3, 1.5, 13.5, 0.1),
    ],
    "product_return_rates": [
        ("S1", 3, 1, 189, 1.5, 11 / 54, 55 / 54),
        ("S2", 1, 0, 3, 0, 10 / 51, 50 / 51),
    ],
    "product_identity_groups": [("S1", "S1", 2), ("S2", "S1", 2)],
    "table_row_counts": [
        ("dim_customers", 2),
        ("dim_dates", 5),
        ("dim_products", 3),
        ("fact_transactions", 7),
    ],
    "fact_grain_violations": [("C", 1, 2, 1, 50, 100, 4)],
    "missing_trading_days": [
        ("Norland", "2021-01-05", "2023-01-01", 727),
        ("Sudmark", "2023-01-08", "2023-02-05", 29),
    ],
    "daily_revenue_anomalies": [
        ("2023-01-02", 600, 0, None, False),
        ("2023-02-06", 30, 75, -45 / 45_000**0.5, False),
    ],
    "report_coverage": [
        ("2021-01-01", 1, 20, 0, 0, 0, 0, 1),
        ("2023-01-01", 4, 700, 0, 0, 0, 0, 1),
        ("2023-02-01", 1, 30, 0, 0, 30, 0, 0),
        ("2024-01-01", 1, 420, 420, 0, 0, 0, 0),
    ],
    "revenue_yoy": [
        (2023, 1, "January", 700, 20, 3400),
        (2024, 1, "January", 420, 700, -40),
    ],
    "revenue_yoy_strict": [
        (2023, 1, "January", 700, None, None),
        (2024, 1, "January", 420, 700, -40),
    ],
    "revenue_period_growth": [
        ("month", "2023-02-01", 30, 700, None, -95.71, None, 730),
        ("month", "2024-01-01", 420, None, 700, None, -40, 420),
        ("quarter", "2024-01-01", 420, None, 730, None, -42.47, 420),
        ("year", "2024-01-01", 420, 730, 730, -42.47, -42.47, 420),
    ],
    "revenue_price_volume_bridge": [
        ("2024-01-01", "Kitchen", 700, 50, 70, 0, -400, 0, 420),
        ("2024-01-01", None, 30, 0, 0, 0, -30, 0, 0),
    ],
    "revenue_cube": [
        (False, False, False, None, None, None, 7, 5, 2, 1170, 234),
        (False, True, False, None, "Norland", None, 3, 2, 1, 620, 310),
        (False, True, False, None, "Sudmark", None, 3, 2, 1, 130, 65),
        (False, True, False, None, None, None, 1, 1, 0, 420, 420),
    ],
    "weekday_hour_heatmap": [(0, 10, 5, 4, 1070), (5, 15, 2, 1, 100)],
    "weekly_revenue": [
        ("2021-01-04", 2021, 1, 1, 1, 20, 0, 20),
        ("2023-01-02", 2023, 1, 2, 2, 700, 100, 700),
        ("2023-02-06", 2023, 6, 1, 1, 30, 0, 30),
        ("2024-01-01", 2024, 1, 1, 0, 420, 0, 420),
    ],
    "query_latency_report": [("Weekdays", "2024-03-01", 4, 3, 800, 300, 2000, 2000, 1)],
    "cohort_retention": [
        ("2021-01-01", 0, 1, 1, 1, 20),
        ("2021-01-01", 24, 1, 1, 1, 600),
        ("2023-01-01", 0, 1, 1, 1, 100),
        ("2023-01-01", 1, 1, 1, 1, 30),
    ],
    "customer_order_history": [
        (1, "A", "2021-01-04 10:00:00", 1, 20, 1, None, 20),
        (1, "B", "2023-01-02 10:00:00", 2, 600, 2, 728, 620),
        (2, "C", "2023-01-07 15:00:00", 2, 100, 1, None, 100),
        (2, "D", "2023-02-06 10:00:00", 1, 30, 2, 30, 130),
    ],
    "customer_rfm_scores": [(1, 364, 2, 620, 1, 1, 3), (2, 329, 2, 130, 3, 1, 1)],
    "new_vs_returning_revenue": [
        ("2021-01-01", "new", 1, 1, 20),
        ("2023-01-01", "new", 1, 1, 100),
        ("2023-01-01", "reactivated", 1, 1, 600),
        ("2023-02-01", "retained", 1, 1, 30),
        ("2024-01-01", "unknown", 0, 1, 420),
    ],
    "order_value_percentiles": [
        ("Norland", 2, 310, 20, 20, 600, 600, 600),
        ("Sudmark", 2, 65, 30, 30, 100, 100, 100),
    ],
    "rolling_active_customers": [
        ("2023-01-07", 1, 2, 2),
        ("2023-02-01", 0, 1, 2),
        ("2023-04-02", 0, 0, 1),
    ],
    "segment_migration": [
        (2021, "None", "New", 1, 20),
        (2023, "New", "Regular", 1, 600),
        (2023, "None", "New", 1, 130),
    ],
    "product_abc_classes": [
        (1, 740, 1, 740 / 1170, "A"),
        (2, 400, 2, 1140 / 1170, "A"),
        (3, 30, 3, 1, "C"),
    ],
    "product_price_history": [
        (1, "2021-01-04", "2024-01-01", 2, 3),
        (1, "2024-01-01", None, 2.4, 1),
    ],
    "product_sales_ledger": [
        (1, "2021-01-04", 1, 10, 20, 1, 10, 20),
        (1, "2023-01-02", 1, 100, 200, 2, 110, 220),
        (1, "2023-01-07", 2, 50, 100, 4, 160, 320),
        (1, "2024-01-01", 1, 175, 420, 5, 335, 740),
    ],
    "top_products_per_country": [
        ("Norland", 2021, 1, 1, "S1", "JUG", 20, 10),
        ("Norland", 2023, 1, 2, "S2", "BOX", 400, 40),
        ("Norland", 2023, 2, 1, "S1", "JUG", 200, 100),
        ("Sudmark", 2023, 1, 1, "S1", "JUG", 100, 50),
        ("Sudmark", 2023, 2, 3, "S3", "MAT", 30, 1),
    ],
}

# For jobs with large results, EXPECTED covers only the rows matching these filters.
RESULT_FILTERS = {
    "delivery_drift": "attribute IN ('country', 'hour')",
    "daily_revenue_anomalies": "revenue IN (600, 30)",
    "revenue_yoy": "month = 1 AND year > 2021",
    "revenue_yoy_strict": "month = 1 AND year > 2021",
    "revenue_period_growth": "period_start > '2023-01-01'",
    "revenue_cube": "NOT by_year AND NOT by_category",
    "weekday_hour_heatmap": "transaction_count > 0",
    "rolling_active_customers": "sale_date IN ('2023-01-07', '2023-02-01', '2023-04-02')",
    "product_price_history": "product_id = 1",
    "product_sales_ledger": "product_id = 1",
}


def assert_rows(actual: list[dict], expected: list[tuple]) -> None:
    """Sort the actual rows ascending with nulls last, then compare them with the expected rows by position."""

    def normalize(value):
        return (
            str(value)
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    values = sorted(
        (tuple(map(normalize, row.values())) for row in actual),
        key=lambda row: [(v is None, v) for v in row],
    )
    assert values == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    facts = [
        make_fact(
            n,
            invoice_no=invoice,
            customer_id=customer,
            product_id=product,
            quantity=quantity,
            unit_price=price,
        )
        | {
            "date_id": day_index,
            "invoice_date": datetime(*DAYS[day_index].timetuple()[:3], hour),
        }
        for n, (
            invoice,
            customer,
            product,
            day_index,
            hour,
            quantity,
            price,
        ) in enumerate(SALES, start=1)
    ]
    source = write_tables(
        tmp_path_factory.mktemp("shop"),
        invoice_lines=FEED,
        fact_transactions=facts,
        dim_customers=[
            {"customer_id": 1, "country": "Norland"},
            {"customer_id": 2, "country": "Sudmark"},
        ],
        dim_products=[
            {
                "product_id": n,
                "stock_code": f"S{n}",
                "description": name,
                "category_id": category,
            }
            for n, name, category in [(1, "JUG", 1), (2, "BOX", 1), (3, "MAT", None)]
        ],
        dim_dates=[
            {
                "date_id": n,
                "full_date": day,
                "year": day.year,
                "month": day.month,
                "month_name": f"{day:%B}",
            }
            for n, day in enumerate(DAYS)
        ],
        categories=[{"category_id": 1, "category_name": "Kitchen"}],
        query_performance_log=[
            {
                "log_id": n,
                "query_name": "Weekdays",
                "execution_time_ms": elapsed_ms,
                "logged_at": datetime(2024, 3, 5),
            }
            for n, elapsed_ms in enumerate([100, 2000, None, 300])
        ],
    )
    return run_jobs_concurrently(
        request,
        lambda job: JOBS[job](spark, source).where(RESULT_FILTERS.get(job, "true")),
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_results(worked, job):
    assert_rows(worked[job].result(), EXPECTED[job])


def test_price_outliers_exclude_boundary_values(spark, tmp_path):
    facts = [
        make_fact(n, unit_price=price)
        for n, price in enumerate(["1.99", "2", "10", "11", "50", "50.01"])
    ]
    outliers_df = quality.price_outliers(
        spark, write_tables(tmp_path, fact_transactions=facts)
    )
    assert_rows(rows(outliers_df), [(0, 1, 1.99, 10, "low"), (5, 1, 50.01, 10, "high")])


def test_elasticity_when_halving_price_quadruples_quantity(spark, tmp_path):
    facts = [
        make_fact(n, unit_price=price, quantity=units)
        for n, (price, units) in enumerate([("1", 1), ("0.5", 4)] * 15)
    ]
    elasticity_df = products.price_elasticity(
        spark, write_tables(tmp_path, fact_transactions=facts)
    )
    assert_rows(rows(elasticity_df), [(1, 30, -2, 0, 1)])


def test_basket_pair_confidence_and_lift(spark, tmp_path):
    baskets = [[1, 2, 2]] * 5 + [[1]] * 5 + [[3, 4]] * 4 + [[5]] * 6
    sales = [
        (f"B{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    facts = [
        make_fact(n, invoice_no=invoice, product_id=item)
        for n, (invoice, item) in enumerate(sales)
    ]
    pairs_df = products.basket_pairs(
        spark, write_tables(tmp_path, fact_transactions=facts)
    )
    assert_rows(rows(pairs_df), [(1, 2, 5, 10, 5, 0.5, 1, 2)])

"""Test ingestion of mixed-layout CSV deliveries and export of bulk-load files. Edge-case strings are synthetic."""

import csv
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tests.support import (
    assert_same_rows,
    make_fact,
    write_exports,
    write_tables,
    read_warehouse_rows,
)
from tillworks import plans
from tillworks.feed.deliveries import harmonize_deliveries
from tillworks.schemas import CSV_HEADER


def delivery(times_by_line_id: dict[int, str], reverse_columns: bool = False) -> bytes:
    leading_fields = ["1", "S1", '7" PLATE', "2147483647"]
    trailing_fields = ["1.5", "NA", '" a,b"', "x"]
    records = [
        [*leading_fields, time, *trailing_fields, str(line_id)]
        for line_id, time in times_by_line_id.items()
    ]
    lines = [[*CSV_HEADER, "Note", "LineId"], *records]
    return "\n".join(
        ",".join(reversed(fields) if reverse_columns else fields) for fields in lines
    ).encode()


def test_headers_and_date_format_are_resolved_per_delivery(spark, tmp_path, target):
    month_first = "4/9/2024 8:05"
    year_first = "2024-04-09 08:05"
    sold_at = datetime(2024, 4, 9, 8, 5)
    bad_header_csv = delivery({9: month_first}).replace(b"Quantity", b"quantity")
    write_exports(
        tmp_path / "in/shop-3",
        [delivery({1: year_first, 2: month_first}), delivery({3: year_first}, True)],
    )
    write_exports(
        tmp_path / "in/batch_id=-4",
        [delivery({4: year_first, 5: month_first}) + b"\nshort", bad_header_csv],
    )
    expected = [
        (1, 3, "year_first", sold_at),
        (2, 3, "year_first", None),
        (3, 3, "year_first", sold_at),
        (4, -4, "month_first", None),
        (5, -4, "month_first", sold_at),
    ]
    common_fields = {
        "description": '7" PLATE',
        "quantity": 2**31 - 1,
        "customer_id": None,
        "country": " a,b",
    }
    columns = ["line_id", "batch_id", "date_format", "invoice_date"]
    result_df = harmonize_deliveries(spark, str(tmp_path / "in"), target)
    assert_same_rows(
        result_df,
        [dict(zip(columns, row, strict=True)) | common_fields for row in expected],
    )
    assert [
        row["content"] for row in read_warehouse_rows(spark, target, "refused_files")
    ] == [bad_header_csv]
    assert [
        row["record"] for row in read_warehouse_rows(spark, target, "misshapen_records")
    ] == ["short"]


def simulate_database_load(folder: str) -> dict[str, list[dict]]:
    """Read the files listed in load.sql as a database would, treating unquoted empty fields as null."""
    tables = {}
    script = Path(folder, "load.sql").read_text()
    for table, columns, path in re.findall(
        r"\\copy (\w+) \((.*?)\) FROM '(.*?)'", script
    ):
        with Path(folder, path).open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, quoting=csv.QUOTE_NOTNULL)
        assert header == columns.split(", ")
        tables.setdefault(table, []).extend(
            dict(zip(header, record, strict=True)) for record in records
        )
    return tables


def test_export_preserves_values_and_quarantines_constraint_violations(
    spark, awkward, tmp_path, target
):
    texts = [
        None,
        "",
        " padded\t",
        'say "hi"',
        '"',
        "a,b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "back\\",
        "#1",
        "NULL",
    ]
    texts.append("é😀" * 25)
    valid_cases = [{"invoice_no": text} for text in texts[1:]] + [
        {"customer_id": None, "unit_price": "-3"}
    ]
    violations = {
        "too_long": {"invoice_no": "x" * 51, "quantity": 0},
        "bad_quantity": {"quantity": -1, "date_id": 5},
        "amount_range": {
            "quantity": 1000,
            "unit_price": "-10000000",
            "total_amount": Decimal(0),
        },
        "bad_reference": {"product_id": 2**40},
    }
    sold_at = datetime(1, 2, 3, 4, 5, 6, 789012)
    source = write_tables(
        tmp_path / "source",
        fact_transactions=[
            make_fact(n, invoice_date=sold_at, **overrides)
            for n, overrides in enumerate([*valid_cases, *violations.values()])
        ],
        dim_customers=[
            {"customer_id": n, "country": text} for n, text in enumerate(texts)
        ],
        dim_products=[{"product_id": n, "stock_code": "S1"} for n in (1, 2**40)],
        dim_dates=[{"date_id": 1, "full_date": date(2023, 5, 2)}],
    )
    plans.warehouse_database_export(spark, awkward, target)
    assert sorted(plans.warehouse_database_export(spark, source, target).collect()) == [
        ("dim_customers", "exported", 13, None),
        ("dim_dates", "exported", 1, None),
        ("dim_products", "duplicate_key", 1, None),
        ("dim_products", "exported", 1, None),
        ("fact_transactions", "amount_range", 1, -(10**10)),
        ("fact_transactions", "bad_quantity", 1, -2),
        ("fact_transactions", "bad_reference", 1, 2),
        ("fact_transactions", "exported", 13, 21),
        ("fact_transactions", "too_long", 1, 0),
    ]
    tables = simulate_database_load(target)
    assert list(tables)[-1] == "fact_transactions"
    assert {
        int(row["customer_id"]): row["country"] for row in tables["dim_customers"]
    } == dict(enumerate(texts))
    assert {
        datetime.fromisoformat(row["invoice_date"])
        for row in tables["fact_transactions"]
    } == {sold_at}
    assert {
        row["outcome"]
        for row in read_warehouse_rows(spark, target, "held_back_fact_transactions")
    } == violations.keys()

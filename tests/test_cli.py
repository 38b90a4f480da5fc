"""Tests for the command-line interface."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import make_fact, make_line, write_tables, read_warehouse_rows
from tillworks import Warehouse, cli
from tillworks.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


@pytest.fixture
def source(tmp_path) -> str:
    return write_tables(
        tmp_path / "source",
        invoice_lines=[make_line(1, quantity=5), make_line(2, quantity=6)],
        fact_transactions=[
            make_fact(1, unit_price="1234.50"),
            make_fact(2, unit_price="-4.00"),
        ],
        dim_customers=[],
        dim_dates=[
            {"date_id": 1, "full_date": date(2023, 5, 2), "year": 2023, "month": 5}
        ],
        dim_products=[{"product_id": 1, "stock_code": "S1", "description": "TIN JUG"}],
    )


@pytest.mark.parametrize("job", JOBS)
def test_help_shows_job_docstring(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_and_target_to_job(spark, source, target):
    cli.main(["clean_transactions", source, "--target", target, "--max-quantity", "5"])
    assert [
        row["line_id"]
        for row in read_warehouse_rows(spark, target, "clean_transactions")
    ] == [1]


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="tillworks: no table fact_transactions"):
        cli.main(["top_products", str(tmp_path)])


def test_parses_datetime_arguments(capsys, source):
    cli.main(
        [
            "product_frequency",
            source,
            "--start",
            "2023-05-02",
            "--end",
            "2023-05-02T10:00",
            "--more-than",
            "1",
        ]
    )
    assert "TIN JUG" in capsys.readouterr().out


def test_validation_report_is_human_readable(capsys, source):
    cli.main(["warehouse_validation_report", source])
    report = " ".join(capsys.readouterr().out.split())
    assert "Negative amounts 1" in report and "Revenue 1,230.50" in report


def test_sql_command_can_query_tables_and_analyst_views(source, tmp_path):
    statement = """
        SELECT product_name, day_of_week, count(*) AS sales, (SELECT count(*) FROM fact_transactions) AS facts,
            (SELECT sum(total_orders) FROM mv_monthly_metrics) AS orders
        FROM transactions JOIN products USING (product_id)
        WHERE transaction_date BETWEEN '2023-01-01' AND '2023-12-31' GROUP BY product_name, day_of_week
    """
    cli.main(["sql", source, statement, "--save-as", str(tmp_path / "result")])
    expected = {
        "product_name": "TIN JUG",
        "day_of_week": "Tuesday",
        "sales": 2,
        "facts": 2,
        "orders": 2,
    }
    assert pq.read_table(tmp_path / "result").to_pylist() == [expected]


def test_csv_output_preserves_quotes_and_whitespace(source, tmp_path):
    cli.main(
        [
            "sql",
            source,
            """SELECT ' a "b", c' AS text""",
            "--save-as",
            str(tmp_path / "result"),
            "--csv",
        ]
    )
    (csv_path,) = (tmp_path / "result").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["text"],
        [' a "b", c'],
    ]


def test_compaction_supersedes_appended_folders(spark, capsys, target, monkeypatch):
    monkeypatch.setattr("tillworks.sources.warehouse.MAX_APPENDED_FOLDERS", 2)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        for _ in range(2):
            warehouse.append("numbers", spark.range(3))
    cli.main(["compact", target])
    assert capsys.readouterr().out.count("/numbers/") == 1
    cli.main(["superseded", target])
    output = capsys.readouterr().out
    assert all(folder in output for folder in warehouse.locations("numbers"))
    assert len(read_warehouse_rows(spark, target, "numbers")) == 6

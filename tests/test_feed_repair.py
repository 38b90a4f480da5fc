"""Test the repair of rejected invoice lines. The invalid values are synthetic."""

from tests.support import assert_same_rows, make_line, write_tables
from tillworks import feed
from tillworks.feed.cleaning import get_loadable_lines


def test_invalid_lines_are_repaired_or_excluded(spark, tmp_path):
    lines = [
        make_line(1),
        make_line(2, customer_id=" 8.0"),
        make_line(3, invoice_no="I1", quantity=3, customer_id="TMP-7"),
        make_line(4, invoice_date="2024-04-30 08:05"),
        make_line(5, invoice_date="30/4/2024 8:05", description=None),
        make_line(6, invoice_no="I1", quantity=6, invoice_date="2/30/2024 8:05"),
        make_line(7, invoice_no="I2", customer_id="8.00"),
        make_line(8, customer_id="TMP-9"),
        make_line(9, invoice_no="I1", customer_id=None),
        make_line(10, stock_code="unlisted", description=None),
        make_line(11, customer_id="8.0", quantity=0),
        make_line(12, country=None),
        make_line(13, invoice_no="I12", customer_id="7.0", country=None),
    ]
    products = [{"product_id": 1, "stock_code": "S1", "description": "TIN JUG"}]
    source = write_tables(tmp_path, invoice_lines=lines, dim_products=products)
    expected = [
        make_line(2, customer_id="8", mended="customer_id"),
        make_line(3, invoice_no="I1", quantity=3, mended="customer_id"),
        make_line(4, invoice_date="4/30/2024 8:05", mended="invoice_date"),
        make_line(
            5,
            invoice_date="4/30/2024 8:05",
            description="TIN JUG",
            mended="invoice_date,description",
        ),
        make_line(6, invoice_no="I1", quantity=6, mended="invoice_date"),
    ]
    assert_same_rows(feed.rejected_lines_repair(spark, source), expected)


def test_repaired_lines_are_loadable_and_previously_rejected(
    spark, awkward, large_scale
):
    repaired_df = feed.rejected_lines_repair(spark, awkward)
    assert get_loadable_lines(repaired_df).count() == repaired_df.count() > 0
    assert repaired_df.join(
        feed.rejected_lines(spark, awkward), "line_id", "left_anti"
    ).isEmpty()

"""Test the product jobs that have no reference SQL query. The misspelt names are synthetic test data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_fact,
    make_line,
    rows,
    read_parquet_rows,
    total,
    write_tables,
)
from tillworks import products
from tillworks.products.ledger import product_sales


def test_frequent_itemsets(spark, sample):
    baskets = brute_force.build_baskets(read_parquet_rows(sample, "fact_transactions"))
    expected = [
        {
            "itemset": ",".join(map(str, items)),
            "set_size": len(items),
            "baskets": count,
            "support": count / len(baskets),
        }
        for items, count in brute_force.find_frequent_itemsets(baskets, 20).items()
    ]
    assert expected
    assert_same_rows(products.frequent_itemsets(spark, sample), expected)


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    baskets = [[2, 10, 10, None]] * 7 + [[2, 3]] * 6 + [[4]] * 87 + [[None]]
    sales = [
        (f"B{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    facts = [
        make_fact(n, invoice_no=invoice, product_id=item)
        for n, (invoice, item) in enumerate(sales)
    ]
    source = write_tables(tmp_path, fact_transactions=facts)
    actual = products.frequent_itemsets(spark, source, min_baskets=1, min_support=0.07)
    assert rows(actual) == [
        {"itemset": "2,10", "set_size": 2, "baskets": 7, "support": 0.07}
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_copurchase_rank(request, spark, tables):
    source = request.getfixturevalue(tables)
    pair_counts = brute_force.count_pairs(
        brute_force.build_baskets(read_parquet_rows(source, "fact_transactions")), 2
    )
    ranks = products.product_copurchase_rank(spark, source).withColumnRenamed(
        "product_id", "node"
    )
    assert_same_rows(ranks, brute_force.pagerank(pair_counts))


def test_ledger_returns_product_totals_from_single_file(spark, awkward, target):
    products.product_sales_ledger(spark, awkward, target)
    sales = [
        row
        for row in read_parquet_rows(awkward, "fact_transactions")
        if row["product_id"] == 2
    ]
    days = sorted({row["invoice_date"].date() for row in sales})
    period_sales = [
        row for row in sales if days[3] <= row["invoice_date"].date() <= days[20]
    ]
    actual = product_sales(spark, target, 2, first_day=days[3], last_day=days[20])
    assert actual.first() == (
        len(period_sales),
        total(period_sales, "quantity"),
        total(period_sales, "total_amount"),
    )
    assert product_sales(spark, target, 2).first().transaction_count == len(sales)
    assert product_sales(spark, target, 2, last_day=date(1999, 1, 1)).first() == (
        0,
        0,
        0,
    )

    assert all("/product_sales_ledger/" in path for path in actual.inputFiles())
    file_metadata = [
        pq.read_metadata(path.removeprefix("file://")) for path in actual.inputFiles()
    ]
    product_id_stats = [
        metadata.row_group(0).column(0).statistics for metadata in file_metadata
    ]
    assert (
        len(product_id_stats) > 4
        and sum(stats.min <= 2 <= stats.max for stats in product_id_stats) == 1
    )


# Each case is (stock code, input name, line count, expected canonical name, expected match type).
NAME_CASES = [
    ("A", "RED GLASS LANTERN", 9, "RED GLASS LANTERN", "same"),
    ("A", "LANTERN, RED GLASS", 2, "RED GLASS LANTERN", "word_order"),
    ("A", "RED GLASS LANT.", 2, "RED GLASS LANTERN", "abbreviation"),
    ("A", "RED GLASS LANTREN", 1, "RED GLASS LANTERN", "typo"),
    ("A", "RED GLAS LANTERN", 1, "RED GLASS LANTERN", "typo"),
    ("B", "GLASS LANTERN RED", 3, "RED GLASS LANTERN", "word_order"),
    ("C", "BLUE GLASS LANTERN", 5, "BLUE GLASS LANTERN", "same"),
    ("D", "SET OF 12 CANDLES", 5, "SET OF 12 CANDLES", "same"),
    ("E", "SET OF 13 CANDLES", 1, "SET OF 13 CANDLES", "same"),
    ("F", "OAK CANDLE", 4, "OAK CANDLE", "same"),
    ("G", "OAK HANDLE", 1, "OAK HANDLE", "same"),
    ("H", "OAK CANISTER", 4, "OAK CANISTER", "same"),
    ("I", "OAK CAN.", 1, "OAK CAN.", "same"),
    ("J", "???", 1, "???", "same"),
]


def test_fuzzy_merge_matches_name_variants_but_not_distinct_products(spark, tmp_path):
    sales = [
        (code, f" {name.lower()}\t")
        for code, name, line_count, _, _ in NAME_CASES
        for _ in range(line_count)
    ]
    sales += [("A", None), ("A", " "), (None, "red glass lantern")]
    lines = [
        make_line(n, stock_code=code, description=name)
        for n, (code, name) in enumerate(sales)
    ]
    dim_rows = [
        {"product_id": 1, "stock_code": "K", "description": "Glass Lantern, Blue"}
    ]
    actual = products.product_fuzzy_merge(
        spark, write_tables(tmp_path, invoice_lines=lines, dim_products=dim_rows)
    )
    expected = [
        *NAME_CASES,
        ("K", "GLASS LANTERN, BLUE", 0, "BLUE GLASS LANTERN", "word_order"),
    ]
    assert sorted(
        actual.select("stock_code", "name", "lines", "entry_name", "match").collect()
    ) == sorted(expected)
    assert actual.where("stock_code = 'B'").select(
        "entry_code", "entry_codes"
    ).first() == ("A", 2)

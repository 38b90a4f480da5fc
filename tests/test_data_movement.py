"""Test that jobs minimize shuffle volume and still return correct rows. All names and text are synthetic."""

import random
from functools import partial
from itertools import combinations
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_fact,
    create_df,
    make_line,
    measured,
    rows,
    run_sql,
    settings,
    write_tables,
)
from tillworks import (
    Warehouse,
    feed,
    plans,
    products,
    quality,
    reports,
    star,
    streaming,
)
from tillworks.feed import sql as feed_sql
from tillworks.operators import joins
from tillworks.plans import sql as plans_sql
from tillworks.quality import sql as quality_sql
from tillworks.schemas import CUSTOMERS_TABLE, FACT_TABLE, PRODUCTS_TABLE, STAR_TABLES
from tillworks.star import facts
from tillworks.star import sql as star_sql
from tillworks.streaming import sql as streaming_sql

LINE_COUNT, TEXT_LENGTH = 4000, 2000
TEXT_BYTES = LINE_COUNT * TEXT_LENGTH


def generate_texts(count: int, length: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ascii_uppercase, k=length)) for _ in range(count)]


def write_listing_tables(
    folder, product_names: list[str], listing_names: list[str]
) -> str:
    return write_tables(
        folder,
        dim_products=[
            {"product_id": n, "stock_code": f"S{n}", "description": name}
            for n, name in enumerate(product_names)
        ],
        product_listings=[
            {"listing_id": n, "description": name}
            for n, name in enumerate(listing_names)
        ],
    )


def test_pagerank_shuffles_edges_only_once(spark, tmp_path, large_scale):
    sales = [
        make_fact(n, invoice_no=f"F{n // 300}", product_id=n % 300) for n in range(600)
    ]
    source = write_tables(tmp_path / "in", fact_transactions=sales)
    edges = dict.fromkeys(combinations(range(300), 2), 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}), measured(
        spark, tmp_path
    ) as shuffle_metrics:
        actual = rows(
            products.product_copurchase_rank(spark, source).withColumnRenamed(
                "product_id", "node"
            )
        )
    assert_same_rows(actual, brute_force.pagerank(edges))
    assert shuffle_metrics.rows < 7 * len(edges)


def test_dashboard_task_size_stays_bounded_as_facts_grow(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", dim_customers=[], dim_products=[], dim_dates=[], categories=[]
    )
    id_columns = {
        "transaction_id": F.col("id"),
        "customer_id": F.col("id"),
        "invoice_no": F.col("id").cast("string"),
    }
    sales_df = spark.range(600_000).withColumns(
        id_columns | {"total_amount": F.lit(2).cast("decimal(12,2)")}
    )
    sales_df.write.parquet(f"{source}/fact_transactions.parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), measured(
        spark, tmp_path
    ) as shuffle_metrics:
        actual = rows(
            reports.dashboard_page_datasets(spark, source).where("dataset = 'headline'")
        )
    assert_same_rows(
        actual,
        [
            {
                "total_orders": 600_000,
                "unique_customers": 600_000,
                "total_revenue": 1_200_000,
            }
        ],
    )
    assert shuffle_metrics.most_rows_read < 250_000


@pytest.fixture(scope="module")
def wordy_feed(tmp_path_factory) -> str:
    """Write an empty warehouse and invoice lines with long descriptions, including some invalid and duplicate lines."""
    names = generate_texts(40, TEXT_LENGTH)
    lines = [
        make_line(n, stock_code=f"S{n % 40}", description=names[n % 40], quantity=n % 7)
        for n in range(LINE_COUNT)
    ]
    lines += [
        lines[n] | {"line_id": LINE_COUNT + n, "batch_id": 1 + n % 2} for n in range(20)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wordy"),
        invoice_lines=lines,
        **dict.fromkeys(STAR_TABLES, []),
    )


@pytest.fixture
def assert_text_stays(spark, tmp_path):
    """Return a helper asserting that a job matches its reference SQL and avoids shuffling most of the source text."""

    def check_job(job, source: str, reference_sql: str) -> None:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}), measured(
            spark, tmp_path
        ) as shuffle_metrics:
            actual = rows(job(spark, source))
        assert_same_rows(actual, run_sql(source, reference_sql))
        assert shuffle_metrics.bytes < TEXT_BYTES / 4

    return check_job


def test_restartable_load_shuffles_few_full_rows(assert_text_stays, wordy_feed):
    assert_text_stays(
        plans.warehouse_load_restartable,
        wordy_feed,
        plans_sql.WAREHOUSE_LOAD_RESTARTABLE,
    )


def test_grain_check_groups_only_duplicate_candidates(assert_text_stays, tmp_path):
    invoices = generate_texts(LINE_COUNT, TEXT_LENGTH)
    sales = [
        make_fact(n, invoice_no=invoices[n % LINE_COUNT])
        for n in range(LINE_COUNT + 20)
    ]
    source = write_tables(tmp_path / "in", fact_transactions=sales)
    assert_text_stays(
        quality.fact_grain_violations, source, quality_sql.FACT_GRAIN_VIOLATIONS
    )


def test_streaming_load_shuffles_few_full_rows(assert_text_stays, wordy_feed):
    assert_text_stays(
        streaming.stream_fact_load, wordy_feed, streaming_sql.STREAM_FACT_LOAD
    )


def test_lookup_join_avoids_shuffling_hot_keys(spark, tmp_path):
    keys = [(n, n if n % 20 == 0 else n % 30 or None) for n in range(40_000)]
    sales_df = create_df(spark, keys, id="bigint", key="bigint")
    lookup_df = create_df(
        spark,
        [(key, f"name {key}") for key in (None, 5, *range(5, 2000))],
        key="bigint",
        name="string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}), measured(
        spark, tmp_path
    ) as shuffle_metrics:
        actual = rows(
            joins.lookup_join_hot_keys(sales_df, lookup_df, "key", spread_by="id")
        )
    assert_same_rows(actual, rows(sales_df.join(lookup_df, "key", "left")))
    assert shuffle_metrics.rows < len(keys) / 4


def test_retention_groups_only_duplicate_candidates(assert_text_stays, wordy_feed):
    assert_text_stays(feed.clean_retention, wordy_feed, feed_sql.CLEAN_RETENTION)


def test_profile_groups_only_duplicate_candidates(assert_text_stays, wordy_feed):
    assert_text_stays(feed.feed_profile, wordy_feed, feed_sql.FEED_PROFILE)


def test_quarantine_shuffles_few_full_rows(assert_text_stays, wordy_feed):
    assert_text_stays(feed.rejected_lines, wordy_feed, feed_sql.REJECTED_LINES)


def test_incremental_load_shuffles_few_full_rows(assert_text_stays, wordy_feed):
    assert_text_stays(
        plans.warehouse_load_incremental,
        wordy_feed,
        plans_sql.WAREHOUSE_LOAD_INCREMENTAL,
    )


def test_sort_task_size_stays_bounded_as_input_grows(
    spark, wordy_feed, target, monkeypatch
):
    monkeypatch.setattr(facts, "_FACTS_PER_TASK", 300, raising=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        summary = rows(plans.warehouse_load_incremental(spark, wordy_feed, target))
    assert_same_rows(summary, run_sql(wordy_feed, plans_sql.WAREHOUSE_LOAD_INCREMENTAL))
    facts_df = Warehouse(spark, target).read(FACT_TABLE)
    assert (
        facts_df.select("transaction_id").distinct().count()
        == summary[0]["transactions_loaded"]
    )
    assert (
        facts_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        < 600
    )


def test_fact_append_shuffles_few_full_rows(assert_text_stays, wordy_feed):
    assert_text_stays(star.fact_append, wordy_feed, star_sql.FACT_APPEND)


def test_fact_append_aggregates_only_new_dimension_members(
    spark, assert_text_stays, tmp_path, target
):
    names = generate_texts(LINE_COUNT, TEXT_LENGTH)
    source = write_tables(
        tmp_path / "in",
        invoice_lines=[
            make_line(
                n, stock_code=f"S{n // 2}", description=name, customer_id=str(n % 100)
            )
            for n, name in enumerate(names)
        ],
        dim_products=[
            {"product_id": n, "stock_code": f"S{n}"} for n in range(5, 20_000)
        ],
        dim_customers=[{"customer_id": n} for n in range(3, 100)],
        dim_dates=[],
        fact_transactions=[],
    )
    assert_text_stays(
        partial(star.fact_append, target=target), source, star_sql.FACT_APPEND
    )
    warehouse = Warehouse(spark, target)
    assert_same_rows(
        warehouse.read(PRODUCTS_TABLE).dropna(subset="description"),
        [{"stock_code": f"S{n}", "description": names[2 * n]} for n in range(5)],
    )
    assert_same_rows(
        warehouse.read(CUSTOMERS_TABLE).dropna(subset="total_orders"),
        [
            {"customer_id": n, "total_orders": 40, "lifetime_value": 120}
            for n in range(3)
        ],
    )

"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    create_df,
    make_line,
    rows,
    run_jobs_concurrently,
    run_sql,
    read_parquet_rows,
    total,
    write_part,
    write_tables,
    read_warehouse_rows,
)
from tillworks import Warehouse, star, streaming
from tillworks.jobs import JOBS
from tillworks.reports.views import run_statement
from tillworks.schemas import STAR_TABLES
from tillworks.sources.files import FileSystem
from tillworks.streaming import folders, sql
from tillworks.streaming.runner import Pace
from tillworks.streaming.totals import DAILY_QUALITY_TABLE

STATEMENTS = {
    job: getattr(sql, job.upper())
    for job in streaming.__all__
    if hasattr(sql, job.upper())
}


@pytest.fixture(scope="module")
def in_pieces(request, spark, awkward, tmp_path_factory):
    """Run each stream on the end of the feed, then restart it on the rest with one file per micro-batch."""
    lines = sorted(
        read_parquet_rows(awkward, "invoice_lines"), key=lambda row: row["line_id"]
    )
    first_chunk = lines[:400]
    middle_chunk = lines[400:900]
    last_chunk = lines[900:]
    dimensions_and_facts = {
        table: read_parquet_rows(awkward, table) for table in STAR_TABLES
    }
    root = tmp_path_factory.mktemp("streams")

    def run_stream(job: str):
        source = root / job / "source"
        target = str(root / job / "target")
        write_tables(source, **dimensions_and_facts)
        write_part(source, "invoice_lines", last_chunk)
        JOBS[job](spark, str(source), target)
        write_part(source, "invoice_lines", first_chunk)
        write_part(source, "invoice_lines", middle_chunk)
        return JOBS[job](spark, str(source), target, pace=Pace(files_per_batch=1))

    return run_jobs_concurrently(request, run_stream)


@pytest.mark.parametrize("job", STATEMENTS)
def test_out_of_order_micro_batches_match_reference_sql(in_pieces, awkward, job):
    assert_same_rows(in_pieces[job].result(), run_sql(awkward, STATEMENTS[job]))


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, tmp_path, target, monkeypatch, after_commit
):
    source = write_tables(
        tmp_path / "feed",
        invoice_lines=[make_line(1), make_line(2), make_line(3, invoice_no="I1")],
    )
    commit = FileSystem.publish_text

    def simulate_crash(*args):
        if after_commit:
            commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(FileSystem, "publish_text", simulate_crash)
        streaming.stream_monthly_metrics(spark, source, target)

    write_part(
        Path(source), "invoice_lines", [make_line(4, invoice_no="I2"), make_line(5)]
    )
    (metrics,) = rows(streaming.stream_monthly_metrics(spark, source, target))
    assert (
        metrics["total_items"],
        metrics["total_orders"],
        metrics["unique_customers"],
    ) == (3, 3, 1)


def test_running_stream_picks_up_new_files(spark, tmp_path, target):
    def wait_for(lines: int) -> None:
        deadline = time.monotonic() + 120
        while not future.done() and time.monotonic() < deadline:
            warehouse = Warehouse(spark, target)
            if (
                warehouse.has(DAILY_QUALITY_TABLE)
                and total(rows(warehouse.read(DAILY_QUALITY_TABLE)), "lines") == lines
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the table never showed {lines} lines")

    source = write_tables(tmp_path / "feed", invoice_lines=[make_line(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_quality_monitor,
            spark,
            source,
            target,
            pace=Pace(every="1 second"),
        )
        try:
            wait_for(lines=1)
            write_part(Path(source), "invoice_lines", [make_line(2), make_line(3)])
            wait_for(lines=3)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_missing_checkpoint_raises_instead_of_reprocessing(spark, tmp_path, target):
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        warehouse.marks[f"{DAILY_QUALITY_TABLE}.last_batch"] = 0
    with pytest.raises(FileNotFoundError, match="is gone"):
        streaming.stream_quality_monitor(
            spark, write_tables(tmp_path / "feed", invoice_lines=[make_line(1)]), target
        )


def test_late_lines_are_quarantined(spark, tmp_path, target):
    lines = [
        make_line(1, invoice_date="4/8/2024 9:00"),
        make_line(2, invoice_date="4/8/2024 8:59"),
    ]
    hourly_rows = rows(
        streaming.stream_hourly_revenue(
            spark, write_tables(tmp_path / "feed", invoice_lines=lines), target
        )
    )
    assert total(hourly_rows, "lines") == 1
    assert read_warehouse_rows(spark, target, "late_lines") == [lines[1]]


def test_fact_stream_quarantines_unloadable_lines(spark, tmp_path, target):
    lines = [
        make_line(1),
        make_line(2, invoice_no="I1"),
        make_line(3, quantity=0),
        make_line(4, stock_code=None),
    ]
    assert (
        streaming.stream_fact_load(
            spark, write_tables(tmp_path / "feed", invoice_lines=lines), target
        ).count()
        == 1
    )
    reasons = {
        row["line_id"]: row["reason"]
        for row in read_warehouse_rows(spark, target, "unloadable_lines")
    }
    assert reasons == {2: "duplicate", 3: "not_positive", 4: "stock_code_null"}


def test_fact_stream_result_excludes_batch_loaded_facts(spark, tmp_path, target):
    source = write_tables(tmp_path / "feed", invoice_lines=[make_line(1)])
    streaming.stream_fact_load(spark, source, target)
    star.fact_append(
        spark,
        write_tables(tmp_path / "batch", invoice_lines=[make_line(2), make_line(3)]),
        target,
    )
    write_part(Path(source), "invoice_lines", [make_line(4)])
    assert sorted(
        row.invoice_no
        for row in streaming.stream_fact_load(spark, source, target).collect()
    ) == ["I1", "I4"]


def test_superseded_upgrade_is_retracted_in_changelog(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "feed", invoice_lines=[make_line(2, quantity=400)], dim_customers=[]
    )
    streaming.stream_segment_upgrades(spark, source, target)
    write_part(Path(source), "invoice_lines", [make_line(1, quantity=500)])
    assert [
        row.line_id
        for row in streaming.stream_segment_upgrades(spark, source, target).collect()
    ] == [1]
    changelog = [
        (row["entry_no"], row["line_id"], row["change"])
        for row in read_warehouse_rows(spark, target, "segment_upgrades")
    ]
    assert sorted(changelog) == [(1, 2, 1), (2, 1, 1), (2, 2, -1)]
    assert run_statement(
        spark, target, "SELECT line_id FROM standing_segment_upgrades"
    ).collect() == [(1,)]


@pytest.mark.parametrize(
    "stream", [streaming.stream_customer_totals, streaming.stream_segment_upgrades]
)
def test_micro_batch_writes_only_affected_customers(spark, tmp_path, target, stream):
    def list_data_files() -> set[str]:
        return {str(path) for path in Path(target).glob("*/write=*/**/*.parquet")}

    lines = [make_line(n, customer_id=str(n)) for n in range(200)]
    source = write_tables(tmp_path / "feed", invoice_lines=lines, dim_customers=[])
    stream(spark, source, target)
    files_before = list_data_files()
    write_part(Path(source), "invoice_lines", [make_line(200)])
    stream(spark, source, target)
    assert {
        row["customer_id"]
        for path in list_data_files() - files_before
        for row in pq.ParquetFile(path).read().to_pylist()
    } == {7}


def test_hourly_revenue_uses_no_state_store_and_reads_only_affected_partitions(
    spark, tmp_path, target
):
    next_day = {
        "invoice_date": "4/10/2024 8:05",
        "received_at": datetime(2024, 4, 10, 9),
    }
    source = write_tables(
        tmp_path / "feed", invoice_lines=[make_line(1), make_line(2, **next_day)]
    )
    streaming.stream_hourly_revenue(spark, source, target)
    epoch_day = (date(2024, 4, 9) - date(1970, 1, 1)).days
    (unaffected_file,) = Path(target).glob(
        f"hourly_counted_lines/*/folder={epoch_day}/*.parquet"
    )
    unaffected_file.write_text("damaged on purpose, so that reading it would fail")
    write_part(
        Path(source),
        "invoice_lines",
        [make_line(3, invoice_no="I2", **next_day), make_line(4, **next_day)],
    )
    hourly_rows = rows(streaming.stream_hourly_revenue(spark, source, target))
    assert {row["hour_start"].day: row["lines"] for row in hourly_rows} == {9: 1, 10: 2}
    assert not list(Path(target).glob("_streams/*/state"))


def test_log_compacts_recent_writes_without_rewriting_older_ones(
    spark, target, monkeypatch
):
    monkeypatch.setattr(folders, "MERGED_WRITES", 3)
    warehouse = Warehouse(spark, target)
    location_history = []
    for value in range(10):
        folders.append_to_log(
            warehouse,
            "log",
            create_df(spark, [(value,)], n="int"),
            lambda df: df.coalesce(1),
        )
        location_history.append(warehouse.locations("log"))
    assert list(map(len, location_history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert location_history[2][0] == location_history[7][0]
    assert sorted(row["n"] for row in rows(warehouse.read("log"))) == list(range(10))

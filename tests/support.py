"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillworks import Warehouse
from tillworks.operators.frames import create_literal_df
from tillworks.schemas import TABLE_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 6

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(38,2)": pa.decimal128(38, 2),
}


def make_line(line_id: int, **overrides) -> dict:
    """Build an invoice line with valid defaults and the given field overrides."""
    row = {
        "line_id": line_id,
        "batch_id": 1,
        "received_at": datetime(2024, 4, 9, 9),
        "invoice_no": f"I{line_id}",
        "stock_code": "S1",
        "description": "tin jug",
        "quantity": 2,
        "invoice_date": "4/9/2024 8:05",
        "unit_price": "1.5",
        "customer_id": "7",
        "country": "Norland",
    } | overrides
    return row | {"unit_price": row["unit_price"] and Decimal(row["unit_price"])}


def make_fact(transaction_id: int, **overrides) -> dict:
    """Build a fact row with valid defaults and the given field overrides."""
    row = {
        "transaction_id": transaction_id,
        "invoice_no": f"F{transaction_id}",
        "customer_id": 7,
        "product_id": 1,
        "date_id": 1,
        "invoice_date": datetime(2023, 5, 2, 10),
        "quantity": 1,
        "unit_price": "2.00",
        "created_at": datetime(2023, 6, 1),
    } | overrides
    price = Decimal(row["unit_price"])
    return {"total_amount": price * row["quantity"]} | row | {"unit_price": price}


def write_part(folder: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table atomically, since a streaming query may be reading it."""
    table_path = folder / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    filename = f"part-{len(list(table_path.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path / f".{filename}")
    (table_path / f".{filename}").rename(table_path / filename)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write Parquet tables, splitting larger ones round-robin across three files so nothing relies on row order."""
    for table, rows in tables.items():
        n_parts = 3 if len(rows) > 20 else 1
        for part in range(n_parts):
            write_part(folder, table, rows[part::n_parts])
    return str(folder)


def write_exports(folder: Path, contents: list[bytes]) -> str:
    """Add CSV files to a folder, using filenames that contain special characters and sort in write order."""
    folder.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(contents, start=len(list(folder.iterdir()))):
        (folder / f"export [{index:03d}] 5%+é.csv").write_bytes(content)
    return str(folder)


def create_df(spark, values: list[tuple], **columns: str) -> DataFrame:
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in values], columns
    )


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_warehouse_rows(spark, folder: str, table: str) -> list[dict]:
    """Read a table's rows through a new Warehouse instance."""
    return rows(Warehouse(spark, folder).read(table))


def group_records(
    records: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return dict(groups)


def distinct_values(records: Iterable[dict], column: str) -> set:
    return {record[column] for record in records} - {None}


def total(records: Iterable[dict], column: str):
    return sum(record[column] for record in records)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Return a future of result rows for each ``job`` parameter of the selected tests that use the calling fixture.

    Jobs run concurrently because one small job leaves most cores idle. A job's exception is raised in its own test.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    tests = (test for test in module_tests if request.fixturename in test.fixturenames)
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {job: pool.submit(lambda name: rows(run_job(name)), job) for job in jobs}


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: pa.Table | list[dict]
) -> None:
    """Assert that rows match on the expected columns, ignoring order. Only floats are compared with a tolerance."""
    actual = actual if isinstance(actual, list) else rows(actual)
    expected = expected if isinstance(expected, list) else rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    float_columns = {
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    }

    def sort_key(row: dict) -> list:
        return [
            (row[name] is None, row[name])
            for name in columns
            if name not in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        for name in columns:
            if name in float_columns and None not in (
                actual_row[name],
                expected_row[name],
            ):
                matches = math.isclose(
                    actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = actual_row[name] == expected_row[name]
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark, folder: Path):
    """Yield a metrics object that is populated from the Spark event log when the block exits.

    ``bytes`` and ``rows`` are shuffle write totals, and ``most_rows_read`` is the largest shuffle read of any task.
    ``rows_scanned`` and ``bytes_scanned`` are the totals read from files.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    (log_dir := folder / "events").mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = (log_dir / "block").read_bytes().splitlines()
    task_end_events = (
        json.loads(event)
        for event in events
        if event.startswith(b'{"Event":"SparkListenerTaskEnd"')
    )
    tasks = [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
    metrics.bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.rows_scanned = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.bytes_scanned = sum(task["Input Metrics"]["Bytes Read"] for task in tasks)
    metrics.most_rows_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)

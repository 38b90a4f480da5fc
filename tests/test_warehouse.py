"""Tests that warehouse transactions are atomic and scratch space stays inside the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import make_fact, create_df, write_tables, read_warehouse_rows
from tillworks import Warehouse
from tillworks.sources import warehouse as warehouse_module
from tillworks.sources.scratch import ScratchDir, get_shared_dir


def numbers(spark, *values: int):
    return create_df(spark, [(value,) for value in values], n="int")


def read_committed_values(spark, warehouse_dir: str, table: str) -> list[int]:
    return sorted(row["n"] for row in read_warehouse_rows(spark, warehouse_dir, table))


def test_transaction_writes_are_visible_only_after_commit(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.publish("left", numbers(spark, 1))
    with warehouse.transaction():
        warehouse.append("left", numbers(spark, 2))
        warehouse.replace("right", numbers(spark, 3))
        assert read_committed_values(spark, target, "left") == [1]
        assert not Warehouse(spark, target).has("right")
    assert (
        read_committed_values(spark, target, "left"),
        read_committed_values(spark, target, "right"),
    ) == ([1, 2], [3])


def test_failed_transaction_rolls_back(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.publish("table", numbers(spark, 1))
    with pytest.raises(OSError, match="disk full"), warehouse.transaction():
        warehouse.replace("table", numbers(spark, 2))
        warehouse.marks["progress"] = 1
        raise OSError("disk full")
    assert read_committed_values(spark, target, "table") == [1]
    assert warehouse.read("table").first().n == 1 and not warehouse.marks
    assert len(warehouse.superseded_folders()) == 1


def test_conflicting_commit_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.publish("table", numbers(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.publish("table", numbers(spark, 2))
    assert read_committed_values(spark, target, "table") == [1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    warehouse = Warehouse(spark, target)
    snapshot_df = warehouse.publish("table", numbers(spark, 1))
    warehouse.publish("table", snapshot_df.select((F.col("n") + 1).alias("n")))
    assert snapshot_df.first().n == 1 and read_committed_values(
        spark, target, "table"
    ) == [2]


def test_partition_overwrite_preserves_other_partitions(spark, target):
    def create_parity_df(*values: int):
        return numbers(spark, *values).withColumn("parity", F.col("n") % 2)

    warehouse = Warehouse(spark, target)
    warehouse.publish("table", create_parity_df(1, 2, 3, 4), ["parity"])
    with warehouse.transaction():
        warehouse.replace(
            "table",
            create_parity_df(9),
            ["parity"],
            lambda partition: partition["parity"] == "1",
        )
    assert read_committed_values(spark, target, "table") == [2, 4, 9]


def test_compaction_merges_appended_directories(spark, target, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDED_FOLDERS", 3)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction():
        for value in range(3):
            warehouse.append("table", numbers(spark, value))
        warehouse.compact("table")
    assert len(warehouse.locations("table")) == 1 and read_committed_values(
        spark, target, "table"
    ) == [0, 1, 2]


def test_working_copy_does_not_modify_source(spark, tmp_path, target):
    source = write_tables(tmp_path / "source", fact_transactions=[make_fact(1)])
    files_before = sorted(Path(source).rglob("*"))
    working_copy = Warehouse.working_copy(spark, source, target)
    assert working_copy.read("fact_transactions").count() == 1
    working_copy.publish(
        "fact_transactions", working_copy.read("fact_transactions").where(F.lit(False))
    )
    assert sorted(Path(source).rglob("*")) == files_before
    assert (
        Warehouse.working_copy(spark, source, target).read("fact_transactions").count()
        == 0
    )


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(FileNotFoundError, match="dim_dates"):
        Warehouse(spark, target).read("dim_dates")


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    before = set(shared_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.stage(numbers(spark, 1, 2)).count() == 2
        assert len(set(shared_dir.iterdir()) - before) == 1
    assert set(shared_dir.iterdir()) == before


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_shared_dir_is_under_spark_warehouse_unless_overridden(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/tables"}, sparkContext=context
    )
    monkeypatch.setenv("TILLWORKS_WORK_DIR", "/data/work")
    assert get_shared_dir(session) == "/data/work"
    monkeypatch.delenv("TILLWORKS_WORK_DIR")
    assert get_shared_dir(session) == "file:/data/tables/tillworks"

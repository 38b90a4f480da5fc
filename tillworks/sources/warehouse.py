"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a load must never leave its tables partially updated. Spark therefore
writes every change to a new directory, and a small commit file then lists the directories of each table::

    <warehouse>/<table>.parquet                      a plain table, read until a commit includes that table
    <warehouse>/<table>/write=<id>/[year=2024/...]   the immutable files of one write
    <warehouse>/_commits/<number>.json               the highest number is the current state

A warehouse supports one writer at a time and any number of readers. Files are never overwritten or deleted.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks import schemas
from tillworks.operators.frames import union_all
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import get_shared_dir

logger = logging.getLogger(__name__)

PartitionFilter = Callable[[dict[str, str]], bool]

MAX_APPENDED_FOLDERS = 30

_INHERITED_TABLES = schemas.STAR_TABLES + schemas.OPTIONAL_TABLES


class Warehouse:
    """A snapshot of a directory's tables at the latest commit, plus this instance's uncommitted changes.

    ``marks`` holds properties: small JSON values, such as id high-water marks, that are committed with the
    tables. A property named ``<table>.<name>`` belongs to that table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = FileSystem(spark, folder)
        self.folder = self.files.qualified(folder)
        self._latest_scans: dict[str, tuple[tuple, DataFrame]] = {}
        self._load()

    @classmethod
    def for_output(cls, spark: SparkSession, target: str | None) -> Self:
        """Open the warehouse at ``target``, or a new one in the shared directory if no target is given."""
        if not target:
            target = f"{get_shared_dir(spark)}/warehouse-{uuid4().hex}"
            logger.info("no target given: writing to %s", target)
        return cls(spark, target)

    @classmethod
    def working_copy(cls, spark: SparkSession, source: str, target: str | None) -> Self:
        """Open the warehouse that a job writes to.

        Until it has written a star table of its own, it tracks ``source`` as a shallow clone, copying no data.
        """
        warehouse = cls.for_output(spark, target)
        if not any(map(warehouse._owns, schemas.STAR_TABLES)):
            with warehouse.transaction():
                warehouse._inherit(cls(spark, source))
        return warehouse

    def has(self, table: str) -> bool:
        return table in self._tables or self.files.exists(self._plain_location(table))

    def tables(self) -> list[str]:
        return sorted({*self._tables, *filter(self.has, schemas.TABLE_SCHEMAS)})

    def columns(self, table: str) -> dict[str, str]:
        """Return a table's column names and types."""
        return (
            self._tables[table]["columns"]
            if table in self._tables
            else schemas.TABLE_SCHEMAS[table]
        )

    def locations(self, table: str) -> list[str]:
        """Return a table's current Parquet directories, which are all an external tool needs to read it."""
        if table in self._tables:
            return [
                path if ":" in path else f"{self.folder}/{path}"
                for path in self._tables[table]["folders"]
            ]
        if self.has(table):
            return [self._plain_location(table)]
        if table in schemas.OPTIONAL_TABLES:
            return []
        raise FileNotFoundError(f"no table {table} in {self.folder}")

    def partitions(self, table: str) -> list[dict[str, str]]:
        """Return the partition values of each table directory, or an empty dict for an unpartitioned one."""
        return [_parse_partition_values(location) for location in self.locations(table)]

    def read(
        self, table: str, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a table, pruning partitions before file listing. The latest scan is reused to avoid listing again."""
        locations = [
            location
            for location in self.locations(table)
            if partition_filter is None
            or not _parse_partition_values(location)
            or partition_filter(_parse_partition_values(location))
        ]
        scan_key = (self.columns(table), locations)
        cached_key, df = self._latest_scans.get(table, (None, None))
        if cached_key != scan_key:
            df = self._scan(*scan_key)
            self._latest_scans[table] = (scan_key, df)
        return df

    def read_partitioned(
        self, table: str, partition_columns: dict[str, Column]
    ) -> DataFrame:
        """Read a table with its integer partition columns, so that filters on them trigger partition pruning.

        For unpartitioned directories, the columns are computed from the given expressions.
        """
        locations_by_base_path: dict[str, list[str]] = {}
        for location in filter(_parse_partition_values, self.locations(table)):
            locations_by_base_path.setdefault(_parse_base_path(location), []).append(
                location
            )
        columns = self.columns(table) | dict.fromkeys(partition_columns, "int")
        scans = [
            self._scan(columns, locations)
            for locations in locations_by_base_path.values()
        ]
        if not scans or not all(self.partitions(table)):
            scans.append(
                self.read(table, lambda _: False).withColumns(partition_columns)
            )
        return union_all(scans)

    def forget(self, *tables: str) -> None:
        """Drop tables and their properties from the next commit without deleting their files."""
        self._tables = {
            name: entry for name, entry in self._tables.items() if name not in tables
        }
        self.marks = {
            name: value
            for name, value in self.marks.items()
            if name.partition(".")[0] not in tables
        }

    def create(self, table: str, columns: dict[str, str] | None = None) -> None:
        """Create an empty table, replacing any existing one. ``columns`` is optional if its schema is declared."""
        self._set(table, columns or schemas.TABLE_SCHEMAS[table], [])

    def ensure(self, *tables: str, columns: dict[str, str] | None = None) -> None:
        """Create each table if it does not exist."""
        for table in tables:
            if not self.has(table):
                self.create(table, columns)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        return self._write(
            table, df, partition_by, self.locations(table) if self.has(table) else []
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        partition_filter: PartitionFilter | None = None,
    ) -> DataFrame:
        """Replace a table, or only the partitions that match a filter, and return the written rows."""
        candidates = self.locations(table) if partition_filter else []
        retained_locations = [
            location
            for location in candidates
            if not partition_filter(_parse_partition_values(location))
        ]
        return self._write(table, df, partition_by, retained_locations)

    def compact(self, table: str) -> None:
        """Compact an unpartitioned table into one directory once frequent appends have fragmented it."""
        if self.has(table) and len(self.locations(table)) >= MAX_APPENDED_FOLDERS:
            self.replace(table, self.read(table).hint("rebalance"))

    def rewrite_latest(
        self,
        table: str,
        num_writes: int,
        change: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Apply ``change`` to a table's last ``num_writes`` writes and replace them with a single write."""
        locations = self.locations(table)
        latest_write_ids = list(dict.fromkeys(map(_parse_write_id, locations)))[
            -num_writes:
        ]
        df = self._scan(
            self.columns(table),
            [
                location
                for location in locations
                if _parse_write_id(location) in latest_write_ids
            ],
        )
        retained_locations = [
            location
            for location in locations
            if _parse_write_id(location) not in latest_write_ids
        ]
        self._write(table, change(df), partition_by, retained_locations)

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table in its own transaction."""
        with self.transaction():
            return self.replace(table, df, partition_by)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it raises."""
        try:
            yield
            state = json.dumps({"tables": self._tables, "marks": self.marks}, indent=1)
            self.files.publish_text(
                f"{self.folder}/_commits/{self._version + 1:012d}.json", state
            )
            self._version += 1
        except BaseException:
            self._load()
            raise

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or failed writes, which a retention policy can remove once they have no readers."""
        active_paths = {
            "/".join(path.split("/")[:2])
            for entry in self._tables.values()
            for path in entry["folders"]
        }
        write_paths = self.files.matching(f"{self.folder}/*/write=*")
        return [
            path
            for path in write_paths
            if path.removeprefix(f"{self.folder}/") not in active_paths
        ]

    def _load(self) -> None:
        commit_path = self.files.last_matching(f"{self.folder}/_commits/*.json")
        state = (
            json.loads(self.files.read_text(commit_path))
            if commit_path
            else {"tables": {}, "marks": {}}
        )
        self._version = (
            int(commit_path.rpartition("/")[2].removesuffix(".json"))
            if commit_path
            else 0
        )
        self._tables: dict[str, dict] = state["tables"]
        self.marks: dict[str, Any] = state["marks"]

    def _owns(self, table: str) -> bool:
        return self.has(table) and not self._tables.get(table, {}).get("inherited")

    def _inherit(self, source: Self) -> None:
        """Shallow-clone the source's tables and properties, invalidating the monthly summary if a star table changes."""
        for table in filter(source.has, _INHERITED_TABLES):
            if (
                not self.has(table)
                or not self._owns(table)
                and self.locations(table) != source.locations(table)
            ):
                self.forget(
                    table,
                    *[schemas.MONTHLY_METRICS_TABLE] * (table in schemas.STAR_TABLES),
                )
                self._set(table, source.columns(table), source.locations(table))
                self._tables[table]["inherited"] = True
                self.marks |= {
                    name: value
                    for name, value in source.marks.items()
                    if name.startswith(f"{table}.")
                }

    def _plain_location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _set(self, table: str, columns: dict[str, str], locations: list[str]) -> None:
        folders = [location.removeprefix(f"{self.folder}/") for location in locations]
        self._tables[table] = {"columns": columns, "folders": folders}

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str], kept: list[str]
    ) -> DataFrame:
        """Write rows to a new directory. Extra columns, such as audit columns, are stored but do not extend a declared schema."""
        location = f"{self.folder}/{table}/write=w{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(location)
        new_locations = self.files.matching(
            location + "".join(f"/{column}=*" for column in partition_by)
        )
        column_types = dict(df.dtypes)
        self._set(
            table, schemas.TABLE_SCHEMAS.get(table, column_types), kept + new_locations
        )
        return self._scan(column_types, new_locations)

    def _scan(self, columns: dict[str, str], locations: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        if any(
            columns.keys() & _parse_partition_values(location).keys()
            for location in locations
        ):
            return (
                reader.option("basePath", _parse_base_path(locations[0]))
                .parquet(*locations)
                .select(*columns)
            )
        return reader.parquet(*locations)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a single table. Use one :class:`Warehouse` to read several tables at the same commit."""
    return Warehouse(spark, folder).read(table)


def _parse_base_path(location: str) -> str:
    return location.rpartition("/write=")[0]


def _parse_write_id(location: str) -> str:
    return location.rpartition("/write=")[2].partition("/")[0]


def _parse_partition_values(location: str) -> dict[str, str]:
    _, separator, write_subpath = location.rpartition("/write=")
    return (
        dict(part.split("=", 1) for part in write_subpath.split("/")[1:])
        if separator
        else {}
    )

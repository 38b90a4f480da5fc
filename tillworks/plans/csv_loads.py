"""End-to-end loads from CSV exports. The ``loaded_files`` table tracks which files have been ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.exports import REFUSED_FILES, ValidatedExports, validate_exports
from tillworks.plans.loads import QUARANTINE, LoadError, load_feed
from tillworks.plans.run_log import (
    FACT_VALIDATION_METRICS,
    DIMENSION_LOAD_METRICS,
    ROW_COUNT_METRICS,
    LoadRun,
    logged_run,
)
from tillworks.schemas import STAR_TABLES
from tillworks.session import run_concurrently
from tillworks.sources.csv_exports import open_exports
from tillworks.sources.csv_fields import Dialect, Encoding
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse
from tillworks.star.monthly import mark_stale

LOADED_FILES_TABLE = "loaded_files"

_LOADED_FILE_COLUMNS = {"digest": "string", "file_name": "string", "run_id": "string"}


def load_exports(run: LoadRun, source: str, dialect: Dialect, strict: bool) -> None:
    """Run the valid exports through every load stage as one batch, skipping content that is already loaded."""
    warehouse = run.warehouse
    spark = run.warehouse.spark
    run.enter("extract")
    with ScratchDir(spark) as scratch:
        exports = open_exports(spark, source, scratch)
        if warehouse.locations(LOADED_FILES_TABLE):
            exports = exports.without(warehouse.read(LOADED_FILES_TABLE), scratch)
        validated = validate_exports(exports, scratch, dialect)
        new_files_df = (
            validated.sound_files()
            .groupBy("digest")
            .agg(F.min("file_name").alias("file_name"))
        )
        lines, run.figures["files_refused"], *_ = run_concurrently(
            spark,
            lambda: validated.as_feed(scratch),
            validated.unsound_files().count,
            lambda: warehouse.append(
                LOADED_FILES_TABLE, new_files_df.withColumn("run_id", F.lit(run.id))
            ),
            lambda: _quarantine_invalid_files(run, validated),
        )
        if strict and run.figures["files_refused"]:
            raise LoadError(f"{run.figures['files_refused']} files are not sound")
        load_feed(run, lines, scratch, strict)


def warehouse_build_from_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: Encoding = "utf-8",
    by_name: bool = False,
    date_format: str = "",
    strict: bool = False,
) -> DataFrame:
    """Run a full warehouse build from the CSV exports in ``source`` and return the run summary.

    Any existing star schema and quarantine in ``target`` are replaced. Invalid files go to
    ``refused_files`` and unloadable records to ``unloadable_lines``; with ``strict``, corrupt input fails the
    build instead. ``by_name`` resolves columns by header name, and ``date_format`` specifies an alternative
    format for the sale timestamp, such as ``yyyy-MM-dd HH:mm:ss``.
    """
    warehouse = Warehouse.for_output(spark, target)
    with logged_run(warehouse, "build") as run:
        warehouse.forget(*STAR_TABLES, QUARANTINE, REFUSED_FILES)
        for table in STAR_TABLES:
            warehouse.create(table)
        warehouse.create(LOADED_FILES_TABLE, _LOADED_FILE_COLUMNS)
        mark_stale(warehouse)
        load_exports(run, source, Dialect(encoding, by_name, date_format), strict)
    return run.logged_row().select(
        "files_refused",
        "rows_extracted",
        *ROW_COUNT_METRICS,
        "month_count",
        *FACT_VALIDATION_METRICS,
    )


def warehouse_load_from_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: Encoding = "utf-8",
    by_name: bool = False,
    date_format: str = "",
    strict: bool = False,
) -> DataFrame:
    """Load the CSV exports in ``source`` into an existing warehouse and return the run summary.

    Files whose content was ingested by an earlier build or load are skipped regardless of name, so rerunning
    the job on a landing directory does not duplicate facts. This check reads every file once, so archive
    old files periodically; ``refused_files`` retains the invalid files from all runs.
    See :func:`warehouse_build_from_csv` for the options.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with logged_run(warehouse, "CSV load") as run:
        warehouse.ensure(LOADED_FILES_TABLE, columns=_LOADED_FILE_COLUMNS)
        load_exports(run, source, Dialect(encoding, by_name, date_format), strict)
    return run.logged_row().select(
        "files_refused",
        "rows_extracted",
        "transactions_loaded",
        *DIMENSION_LOAD_METRICS,
        *ROW_COUNT_METRICS,
        *FACT_VALIDATION_METRICS,
    )


def _quarantine_invalid_files(run: LoadRun, validated: ValidatedExports) -> None:
    """Append invalid files to ``refused_files``, skipping digests quarantined by an earlier run."""
    warehouse = run.warehouse
    invalid_files_df = validated.unsound_files()
    if warehouse.has(REFUSED_FILES):
        invalid_files_df = invalid_files_df.join(
            warehouse.read(REFUSED_FILES).select("digest"), "digest", "left_anti"
        )
    warehouse.append(
        REFUSED_FILES,
        validated.exports.with_bytes(invalid_files_df).withColumn(
            "run_id", F.lit(run.id)
        ),
    )

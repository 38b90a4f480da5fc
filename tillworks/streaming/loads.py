"""Streaming ingestion of CSV exports into a staging table, and of invoice lines into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import (
    filter_valid_lines,
    flag_loaded,
    normalize_lines,
    with_reject_reasons,
)
from tillworks.feed.exports import (
    REFUSED_FILES,
    STAGED_RECORDS,
    ValidatedExports,
    validate_exports,
)
from tillworks.feed.rules import any_of, first_violation, get_load_rules
from tillworks.functions.dates import to_day
from tillworks.functions.fields import sale_time
from tillworks.operators.frames import observe_metrics, union_all
from tillworks.operators.joins import fits_broadcast
from tillworks.plans.loads import QUARANTINE
from tillworks.schemas import (
    FACT_TABLE,
    FILES_TABLE,
    LINES_TABLE,
    RAW_TYPES,
    STAR_TABLES,
)
from tillworks.session import run_concurrently
from tillworks.sources.csv_exports import (
    Exports,
    read_archived_exports,
    find_empty_files,
    read_exports,
    escape_glob,
)
from tillworks.sources.csv_fields import cast_fields
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse
from tillworks.star.dimensions import (
    DIMENSIONS,
    add_missing_members,
    count_dimension_keys,
)
from tillworks.star.facts import load_facts, with_natural_keys
from tillworks.star.ids import init_id_high_water_marks, last_id
from tillworks.streaming.runner import Pace, run_stream, read_table_stream
from tillworks.streaming.sightings import (
    FINGERPRINT_COLUMNS,
    sightings,
    with_fingerprint,
)

STAGED_FILES_TABLE = "staged_files"

_LAST_FILE_ID_PROPERTY = f"{STAGED_FILES_TABLE}.last_id"

# ID ranges assigned by the fact stream, as (exclusive start, inclusive end) pairs. Gaps belong to other loads.
_STREAMED_ID_RANGES_PROPERTY = "fact_stream.id_ranges"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_csv_ingest(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Ingest CSV exports as they arrive, appending each valid file's records to ``staged_records`` exactly once.

    ``source`` is a landing directory of CSV files, or contains an ``invoice_files`` archive. Files are
    deduplicated by content, regardless of name; invalid files go to ``refused_files``. Files must be
    delivered atomically. Returns the staged file, record and unit counts per sale date.
    """
    warehouse = Warehouse.for_output(spark, target)
    warehouse.ensure(
        STAGED_FILES_TABLE, columns={"digest": "string", "file_id": "bigint"}
    )
    warehouse.ensure(
        STAGED_RECORDS,
        columns={"file_id": "bigint", "record_no": "bigint", **RAW_TYPES},
    )
    is_archive = Warehouse(spark, source).has(FILES_TABLE)

    def process_batch(batch_df: DataFrame, scratch: ScratchDir) -> None:
        if is_archive:
            exports = read_archived_exports(batch_df, scratch)
        else:
            exports = _read_batch_exports(
                warehouse,
                batch_df.union(_find_new_empty_files(warehouse, source)),
                scratch,
            )
        _stage_new_files(warehouse, validate_exports(exports, scratch))

    file_stream = (
        read_table_stream(spark, source, FILES_TABLE, pace)
        if is_archive
        else _read_path_stream(spark, source, pace)
    )
    run_stream("csv_ingest", file_stream, warehouse, process_batch, pace)
    return (
        warehouse.read(STAGED_RECORDS)
        .groupBy(to_day(sale_time()).alias("sale_date"))
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("records"),
            F.count_if(F.isnull("customer_id")).alias("guest_records"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def stream_fact_load(
    spark: SparkSession, source: str, target: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Run the load as a stream: clean incoming lines, extend the dimensions and append each fact exactly once.

    Rejected lines, including duplicates, are quarantined in ``unloadable_lines``. Returns the facts
    appended by all runs of this stream, excluding those added by other loads.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    warehouse.ensure(*STAR_TABLES)
    lines = read_table_stream(spark, source, LINES_TABLE, pace)
    first_occurrences = sightings(
        with_fingerprint(filter_valid_lines(lines)), FINGERPRINT_COLUMNS
    ).where("is_new")

    def process_batch(batch_df: DataFrame, scratch: ScratchDir) -> None:
        """Load one micro-batch, matching lines to first occurrences here as a stream cannot join its own aggregate."""
        new_lines = batch_df.where("is_new")
        is_new = F.col("is_loaded")
        flagged_lines = flag_loaded(
            batch_df.where(F.isnotnull("batch_id")).drop("is_new"),
            new_lines,
            scratch,
            "fault",
        )
        rejects = with_reject_reasons(flagged_lines.where(~is_new), "fault").withColumn(
            "run_id", F.lit("stream")
        )
        cleaned_lines, observation = observe_metrics(
            normalize_lines(flagged_lines.where(is_new)).select("line_id", *RAW_TYPES),
            lines=F.count("*"),
        )
        staged_lines, *_ = run_concurrently(
            spark,
            lambda: scratch.stage(cleaned_lines),
            lambda: warehouse.append(QUARANTINE, rejects),
            lambda: init_id_high_water_marks(warehouse),
        )
        keys = [dimension.key for dimension in DIMENSIONS.values()]
        key_counts = (
            None
            if fits_broadcast(staged_lines)
            else count_dimension_keys(staged_lines, keys, scratch)
        )
        add_missing_members(warehouse, staged_lines, key_counts)
        previous_id = last_id(warehouse, FACT_TABLE)
        load_facts(
            warehouse, staged_lines, size_hint=observation.get["lines"], uses=key_counts
        )
        id_ranges = warehouse.marks.setdefault(_STREAMED_ID_RANGES_PROPERTY, [])
        if id_ranges and id_ranges[-1][1] == previous_id:
            previous_id, _ = id_ranges.pop()
        id_ranges.append([previous_id, last_id(warehouse, FACT_TABLE)])

    checked_lines = lines.withColumn("fault", first_violation(get_load_rules()))
    combined_stream = union_all(
        [checked_lines, first_occurrences.select("line_id", "is_new")]
    )
    run_stream("fact_load", combined_stream, warehouse, process_batch, pace)
    id_ranges = warehouse.marks.get(_STREAMED_ID_RANGES_PROPERTY, [[0, 0]])
    is_streamed = any_of(
        F.col("transaction_id").between(start + 1, end) for start, end in id_ranges
    )
    streamed_facts = warehouse.read(FACT_TABLE).where(is_streamed)
    return with_natural_keys(warehouse, streamed_facts).select(
        "invoice_no",
        "customer_id",
        "stock_code",
        "full_date",
        "invoice_date",
        "quantity",
        "unit_price",
        "total_amount",
    )


def _read_path_stream(spark: SparkSession, landing_dir: str, pace: Pace) -> DataFrame:
    """Stream new file paths, at most ``files_per_batch`` per micro-batch; contents are read later, split by split."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(
            maxFilesPerTrigger=pace.files_per_batch, recursiveFileLookup=True
        )
        .load(landing_dir)
        .select("path")
    )


def _find_new_empty_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """List zero-byte files not yet rejected, since they trigger a micro-batch but produce no row in it."""
    empty_files = find_empty_files(warehouse.spark, landing_dir)
    if not warehouse.has(REFUSED_FILES):
        return empty_files
    return empty_files.join(warehouse.read(REFUSED_FILES), "file_name", "left_anti")


def _read_batch_exports(
    warehouse: Warehouse, batch_df: DataFrame, scratch: ScratchDir
) -> Exports:
    """Read a micro-batch of file paths as exports, continuing from the last assigned file ID."""
    paths = [escape_glob(row.path) for row in batch_df.collect()]
    last_file_id = warehouse.marks.get(_LAST_FILE_ID_PROPERTY, 0)
    warehouse.marks[_LAST_FILE_ID_PROPERTY] = last_file_id + len(paths)
    return read_exports(warehouse.spark, paths, scratch, last_file_id + 1)


def _stage_new_files(warehouse: Warehouse, validated: ValidatedExports) -> None:
    """Append the records of valid files with a new content digest, and quarantine invalid files."""
    unique_files = (
        validated.sound_files().groupBy("digest").agg(F.min("file_id").alias("file_id"))
    )
    warehouse.compact(STAGED_FILES_TABLE)
    new_files, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            STAGED_FILES_TABLE,
            unique_files.join(
                warehouse.read(STAGED_FILES_TABLE), "digest", "left_anti"
            ),
        ),
        lambda: warehouse.append(
            REFUSED_FILES, validated.exports.with_bytes(validated.unsound_files())
        ),
    )
    warehouse.append(
        STAGED_RECORDS,
        validated.records_of(new_files).select("file_id", "record_no", *cast_fields()),
    )

"""Validate, stage and profile the shop's CSV exports.

Every job accepts either a directory of CSV files or a directory containing an ``invoice_files`` archive table.
See :class:`~tillworks.sources.csv_fields.Dialect` for the ``by_name`` and ``date_format`` options.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.fields import sale_time
from tillworks.functions.text import as_utf8, encode_latin1
from tillworks.operators.frames import explode_records, union_all
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.schemas import CSV_HEADER, RAW_FIELDS
from tillworks.session import run_concurrently
from tillworks.sources.csv_exports import Exports, open_exports
from tillworks.sources.csv_fields import (
    HEADER_NAMES,
    Dialect,
    Encoding,
    parse_records,
    cast_fields,
)
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.sources.warehouse import Warehouse

VALID = "sound"
STAGED_RECORDS = "staged_records"
REFUSED_FILES = "refused_files"

_VALIDATION_COLUMNS = (
    "file_id",
    "file_name",
    "digest",
    "verdict",
    "records",
    "malformed_records",
    "first_malformed",
)


@dataclass(frozen=True)
class ValidatedExports:
    """The result of parsing exports once: a validation verdict per file, and all records after each header row."""

    exports: Exports
    verdicts: DataFrame
    records: DataFrame

    def records_of(self, files: DataFrame) -> DataFrame:
        """Return the records of the given files, joined with the other columns of ``files``."""
        return lookup_join(
            self.records, files, "file_id", spread_by="record_no", how="inner"
        )

    def files_with_header(self) -> DataFrame:
        return self.verdicts.where(F.isnotnull("records"))

    def files_without_header(self) -> DataFrame:
        """Return the verdicts and digests of files without a valid header.

        If there are none, the plan is an empty relation, so joins against it do not scan the exports.
        """
        headerless = self.verdicts.where(F.isnull("records"))
        if headerless.isEmpty():
            headerless = headerless.limit(0)
        if "digest" not in headerless.columns:
            file_digests = self.exports.files.join(
                headerless, "file_id", "left_semi"
            ).select("file_id", "digest")
            headerless = headerless.join(file_digests, "file_id")
        return headerless.select(*_VALIDATION_COLUMNS)

    def unsound_files(self) -> DataFrame:
        return self.verdicts.where(F.col("verdict") != VALID)

    def sound_files(self) -> DataFrame:
        return self.verdicts.where(F.col("verdict") == VALID)

    def sound_records(self) -> DataFrame:
        return self.records_of(self.sound_files().select("file_id"))

    def as_feed(self, scratch: ScratchDir) -> DataFrame:
        """Convert valid files to raw invoice lines, one batch per file. line_id is ordered by file_id, then record_no."""
        record_counts = self.sound_files().select("file_id", "records")
        offsets = add_running_aggregates(
            record_counts,
            [],
            ["file_id"],
            sums={"offset": F.col("records")},
            scratch=scratch,
        )
        return self.records_of(
            scratch.stage(offsets.select("file_id", "offset"))
        ).select(
            (F.col("offset") + F.col("record_no")).alias("line_id"),
            F.col("file_id").alias("batch_id"),
            *cast_fields(),
        )


def validate_exports(
    exports: Exports,
    scratch: ScratchDir,
    dialect: Dialect = Dialect(),
    header_names: Mapping[str, str] = HEADER_NAMES,
    *,
    tallies: Mapping[str, Column] | None = None,
    digests: bool = True,
) -> ValidatedExports:
    """Parse all records into scratch space and validate each file. See :func:`validate_files` for ``tallies``.

    Computing ``digests`` requires a second scan of every file, so jobs that do not compare files can disable it.
    """
    parsed = scratch.stage(
        parse_records(exports.records, scratch, dialect, header_names)
    )
    validated_files = validate_files(exports.files, parsed, tallies)
    verdicts = scratch.stage(
        validated_files if digests else validated_files.drop("digest")
    )
    return ValidatedExports(exports, verdicts, parsed.where(F.col("record_no") > 0))


def validate_files(
    files: DataFrame, parsed: DataFrame, tallies: Mapping[str, Column] | None = None
) -> DataFrame:
    """Classify each file as ``empty``, ``bad_header``, ``malformed`` or ``sound`` (valid).

    Files with a valid header also get record counts. Each entry in ``tallies`` adds a count of the records
    that match its condition.
    """
    is_data_row, tallies = F.col("record_no") > 0, tallies or {}
    malformed_record_no = F.when(
        is_data_row & F.col("is_malformed"), F.col("record_no")
    )
    counts = parsed.groupBy("file_id").agg(
        F.bool_or("is_header").alias("has_header"),
        F.count_if(is_data_row).alias("records"),
        F.count(malformed_record_no).alias("malformed_records"),
        F.min(malformed_record_no).alias("first_malformed"),
        *(
            F.count_if(is_data_row & condition).alias(name)
            for name, condition in tallies.items()
        ),
    )
    verdict = (
        F.when(F.col("size") == 0, "empty")
        .when(F.col("has_header").isNull(), "bad_header")
        .when(F.col("malformed_records") > 0, "malformed")
        .otherwise(VALID)
    )
    files_with_counts = files.join(counts.where("has_header"), "file_id", "left")
    return files_with_counts.withColumn("verdict", verdict).select(
        *_VALIDATION_COLUMNS, *tallies
    )


def stage_with_rejects(
    warehouse: Warehouse, table: str, df: DataFrame, validated: ValidatedExports
) -> DataFrame:
    """Write ``df`` to ``table``, and quarantine files without a valid header and records with the wrong field count."""
    records = validated.records_of(validated.files_with_header().select("file_id"))
    # Unlike dropna, this filter is pushed down to Parquet, which skips row groups with no rejected records.
    rejected_records = records.select(
        "file_id", "record_no", F.col("misshapen").alias("record")
    ).where(F.isnotnull("record"))
    rejected_files = validated.exports.with_bytes(validated.files_without_header())
    written, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(table, df),
        lambda: warehouse.replace("misshapen_records", rejected_records),
        lambda: warehouse.replace(REFUSED_FILES, rejected_files),
    )
    return written


def csv_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: Encoding = "utf-8",
    by_name: bool = False,
    date_format: str = "",
) -> DataFrame:
    """Parse the exports permissively into the typed ``staged_records`` table, preserving each record's position.

    Unparseable numbers become null. Files without a valid header go to ``refused_files``, and
    records whose field count differs from the header's go to ``misshapen_records``.
    """
    warehouse = Warehouse.for_output(spark, target)
    with ScratchDir(spark) as scratch, warehouse.transaction():
        validated = validate_exports(
            open_exports(spark, source, scratch),
            scratch,
            Dialect(encoding, by_name, date_format),
        )
        records = validated.records_of(validated.files_with_header().select("file_id"))
        typed_records = records.where(F.isnull("misshapen")).select(
            "file_id", "record_no", *cast_fields()
        )
        return stage_with_rejects(warehouse, STAGED_RECORDS, typed_records, validated)


def csv_file_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    by_name: bool = False,
) -> DataFrame:
    """Run strict pre-load validation on the exports.

    The result lists each file's verdict, its first malformed record and any earlier file that it duplicates.
    Invalid files are quarantined with their raw bytes in ``refused_files`` and do not block the other files.
    """
    with ScratchDir(spark) as scratch:
        exports = open_exports(spark, source, scratch)
        parsed = parse_records(exports.records, scratch, Dialect(by_name=by_name))
        verdicts = stage(validate_files(exports.files, parsed))
        rejected_files = exports.with_bytes(verdicts.where(F.col("verdict") != VALID))
        Warehouse.for_output(spark, target).publish(REFUSED_FILES, rejected_files)
    originals = verdicts.groupBy("digest").agg(F.min("file_id").alias("original"))
    copy_of = F.nullif("original", "file_id").alias("copy_of")
    return lookup_join(verdicts, originals, "digest", spread_by="file_id").select(
        "file_id", "verdict", "records", "malformed_records", "first_malformed", copy_of
    )


def csv_encoding_audit(
    spark: SparkSession, source: str, *, by_name: bool = False
) -> DataFrame:
    """Report descriptions and countries in valid files that lose bytes when decoded as UTF-8.

    Each row includes the lossless Latin-1 decoding for comparison.
    """
    records = _read_valid_records(spark, source, Dialect("latin-1", by_name))
    audited_fields = {"Description": "description", "Country": "country"}
    text_values = explode_records(
        *(
            {"column_name": name, "as_latin1": F.col(field)}
            for name, field in audited_fields.items()
        )
    )
    return (
        records.select("file_id", "record_no", text_values)
        .withColumn("as_utf8", as_utf8(encode_latin1("as_latin1")))
        .withColumn("dropped_bytes", F.length("as_latin1") - F.octet_length("as_utf8"))
        .where(F.col("dropped_bytes") > 0)
        .select(
            "file_id",
            "record_no",
            "column_name",
            "as_utf8",
            "as_latin1",
            "dropped_bytes",
        )
    )


def csv_profile(
    spark: SparkSession,
    source: str,
    *,
    encoding: Encoding = "latin-1",
    by_name: bool = False,
    date_format: str = "",
) -> DataFrame:
    """Profile the valid exports, reporting each column's inferred type, null count and distinct count.

    Every row also includes the total record count, the duplicate record count and the range of sale times.
    """
    records = _read_valid_records(
        spark, source, Dialect(encoding, by_name, date_format)
    )
    value_counts = (
        records.groupBy(*RAW_FIELDS)
        .agg(F.count("*").alias("copies"))
        .select("copies", F.posexplode(F.array(*RAW_FIELDS)).alias("index", "value"))
        .groupBy("index", "value")
        .agg(F.sum("copies").alias("records"), F.count("*").alias("distinct_records"))
    )
    value, index = F.col("value"), F.col("index")
    column_indices = spark.range(len(RAW_FIELDS), numPartitions=1).select(
        F.col("id").cast("int").alias("index")
    )
    sold_at = F.when(index == RAW_FIELDS.index("invoice_date"), sale_time("value"))
    inferred_type = (
        F.when(F.bool_and(value.rlike(r"\A-?[0-9]+\z")), "integer")
        .when(F.bool_and(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")), "decimal")
        .otherwise("text")
    )
    global_window = Window.partitionBy()
    return (
        union_all([value_counts, column_indices])
        .fillna(0)
        .groupBy(
            F.lit(list(CSV_HEADER))[index].alias("column_name"),
            (index + 1).alias("position"),
        )
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum(F.when(value.isNull(), F.col("records"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum("records").alias("row_count"),
            F.sum(F.col("records") - F.col("distinct_records")).alias("duplicate_rows"),
            F.min(F.min(sold_at)).over(global_window).alias("first_invoice"),
            F.max(F.max(sold_at)).over(global_window).alias("last_invoice"),
        )
        .orderBy("position")
    )


def _read_valid_records(
    spark: SparkSession, source: str, dialect: Dialect
) -> DataFrame:
    """Read the records of valid files. The result is lazy, so its scratch space is kept until the application ends."""
    scratch = ScratchDir(spark)
    return validate_exports(
        open_exports(spark, source, scratch), scratch, dialect
    ).sound_records()

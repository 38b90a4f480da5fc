"""Read CSV exports from a directory or an archive table.

Identical bytes produce the same records, digest and stored copy, regardless of file size or source.
"""

import codecs
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import as_latin1, encode_latin1
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.schemas import FILES_TABLE
from tillworks.sources.csv_fields import join_header_layouts
from tillworks.sources.csv_records import (
    content_lines,
    split_files_into_lines,
    assign_line_numbers,
    split_files_into_records,
    assemble_records,
)
from tillworks.sources.files import list_scan_files
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse

# Files up to this size are parsed by a single task; larger files are split across tasks.
SINGLE_TASK_BYTES = 8 * 2**20
_MIN_SPLITS = 8

# Approximate part size for the stored copy of a file that is read line by line.
PART_BYTES = 32 * 2**20

# File extensions that Spark's text reader decompresses instead of returning the raw bytes.
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_DIGEST_SEEDS = (1, 2)


@dataclass(frozen=True)
class Exports:
    """A set of CSV files.

    ``files`` has file_id, file_name, size, digest (a content hash) and content. The content is null for files
    stored in ``lines`` instead. For ``records``, see :mod:`tillworks.sources.csv_records`.
    """

    files: DataFrame
    records: DataFrame
    lines: DataFrame | None = None

    def without(self, known_files: DataFrame, scratch: ScratchDir) -> "Exports":
        """Exclude exports whose ``digest`` is in ``known_files``. Excluded files are hashed but never parsed."""
        new_files = lookup_join(
            self.files,
            known_files.select("digest"),
            "digest",
            spread_by="file_id",
            how="left_anti",
        )
        new_file_ids = scratch.stage(new_files.select("file_id"))
        records = lookup_join(
            self.records,
            new_file_ids,
            "file_id",
            spread_by="record_no",
            how="left_semi",
        )
        return replace(
            self,
            files=self.files.join(new_file_ids, "file_id", "left_semi"),
            records=records,
        )

    def with_bytes(self, selected_files: DataFrame) -> DataFrame:
        """Join each file's bytes as ``content`` on file_id, returning one row per zero-based ``part``."""
        files = self.files.join(selected_files, "file_id", "left_semi")
        parts = files.where(F.isnotnull("content")).select(
            "file_id", F.lit(0).cast("bigint").alias("part"), "content"
        )
        if self.lines is not None:
            sized_lines = lookup_join(
                self.lines,
                files.select("file_id", "size"),
                "file_id",
                spread_by="line_no",
                how="inner",
            )
            parts = parts.unionByName(_reassemble_file_parts(sized_lines))
        return selected_files.join(parts, "file_id")


def open_exports(spark: SparkSession, source: str, scratch: ScratchDir) -> Exports:
    """Read exports from the directory's archive table if it exists, otherwise from its files."""
    warehouse = Warehouse(spark, source)
    if warehouse.has(FILES_TABLE):
        return read_archived_exports(warehouse.read(FILES_TABLE), scratch)
    return read_exports(spark, [source], scratch)


def read_archived_exports(archive: DataFrame, scratch: ScratchDir) -> Exports:
    """Read exports from a DataFrame of file_id, file_name and content."""
    sized_files = archive.withColumn("size", F.length("content").cast("bigint"))
    files = _get_metadata_from_content(sized_files)
    is_large = F.col("size") > SINGLE_TASK_BYTES
    records = split_files_into_records(files.where(~is_large))
    if files.where(is_large).count() == 0:
        return Exports(files, records)
    lines = assign_line_numbers(
        split_files_into_lines(files.where(is_large), SINGLE_TASK_BYTES // _MIN_SPLITS),
        scratch,
    )
    return Exports(files, records.unionByName(assemble_records(lines)))


def read_exports(
    spark: SparkSession,
    patterns: list[str],
    scratch: ScratchDir,
    first_id: int = 1,
    names: Mapping[str, str] | None = None,
) -> Exports:
    """Read exports recursively from the given paths, assigning file IDs from ``first_id`` in file name order.

    If the header ``names`` used for parsing are provided, each record includes its file's header layout.
    """
    scan = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    listing = _assign_file_ids(_build_file_listing(scan), first_id, scratch)
    file_columns = (_decode_file_url(), F.col("length").alias("size"), "content")
    scanned_files = scan.select(*file_columns).join(listing, "path")
    is_large = (F.col("size") > SINGLE_TASK_BYTES) & ~F.col("path").rlike(_COMPRESSED)
    # Spark only prunes files for a predicate on size alone, so large compressed files need a second scan.
    whole_files = scanned_files.where(F.col("size") <= SINGLE_TASK_BYTES)
    oversized_files = scanned_files.where(F.col("size") > SINGLE_TASK_BYTES)
    has_large, has_compressed = oversized_files.agg(
        F.bool_or(is_large), F.bool_or(~is_large)
    ).first()
    if has_compressed:
        compressed_files = scan.where(
            F.col("_metadata.file_name").rlike(_COMPRESSED)
            & (F.col("length") > SINGLE_TASK_BYTES)
        )
        whole_files = union_all(
            [whole_files, compressed_files.select(*file_columns).join(listing, "path")]
        )

    empty_files = _filter_empty_files(listing, scan).withColumns(
        {"size": F.lit(0), "content": F.lit(b"")}
    )
    files = _get_metadata_from_content(union_all([whole_files, empty_files]))
    records = split_files_into_records(whole_files, names)
    if not has_large:
        return Exports(files, records)
    large_files = scratch.stage(scanned_files.where(is_large).drop("content"))
    lines = assign_line_numbers(
        _read_large_file_lines(spark, patterns, large_files), scratch
    )
    files = union_all([files, _get_metadata_from_lines(large_files, lines)])
    large_file_records = (
        join_header_layouts(assemble_records(lines), scratch, names)
        if names
        else assemble_records(lines)
    )
    return Exports(files, records.unionByName(large_file_records), lines)


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file under a directory."""
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _filter_empty_files(_build_file_listing(scan), scan).select("file_name")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _build_file_listing(scan: DataFrame) -> DataFrame:
    return (
        list_scan_files(scan)
        .select(_decode_file_url("url"))
        .withColumn("file_name", F.col("path"))
    )


def _assign_file_ids(
    listing: DataFrame, first_id: int, scratch: ScratchDir
) -> DataFrame:
    indexed_files = add_running_aggregates(
        listing, [], ["path"], sums={"files_before": F.lit(1)}, scratch=scratch
    )
    return scratch.stage(
        indexed_files.select(
            (F.col("files_before") + first_id).alias("file_id"), "file_name", "path"
        )
    )


def _filter_empty_files(listing: DataFrame, scan: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but skips during the scan."""
    return listing.join(scan.select(_decode_file_url()), "path", "left_anti")


def _read_large_file_lines(
    spark: SparkSession, patterns: list[str], large: DataFrame
) -> DataFrame:
    """Read the lines of large files by input split, decoded as Latin-1 (one character per byte)."""
    scan = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
    is_large = (F.col("_metadata.file_size") > SINGLE_TASK_BYTES) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED)
    lines = scan.where(is_large).select(
        _decode_file_url(),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        as_latin1(F.col("value").cast("binary")).alias("text"),
    )
    return lookup_join(
        lines, large.select("path", "file_id"), "path", spread_by="split", how="inner"
    )


def _get_metadata_from_content(files: DataFrame) -> DataFrame:
    def hash_lines(seed: int) -> Column:
        hashes = F.transform(
            "lines", lambda text, index: _line_hash(seed, index + 1, text)
        )
        return F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    files_with_lines = files.withColumn("lines", content_lines())
    return files_with_lines.select(
        "file_id",
        "file_name",
        "size",
        _digest(*map(hash_lines, _DIGEST_SEEDS)),
        "content",
    )


def _get_metadata_from_lines(large: DataFrame, lines: DataFrame) -> DataFrame:
    hash_exprs = {
        f"half_{seed}": F.bit_xor(_line_hash(seed, F.col("line_no"), F.col("text")))
        for seed in _DIGEST_SEEDS
    }
    file_hashes = lines.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    )
    return large.join(file_hashes, "file_id").select(
        "file_id", "file_name", "size", _digest(*map(F.col, hash_exprs))
    )


def _line_hash(seed: int, line_no: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(seed), line_no.cast("bigint"), text)


def _digest(*hashes: Column) -> Column:
    """Build a digest from the file size and a 128-bit hash of the numbered lines.

    The hash can be aggregated across splits. The size accounts for bytes outside the lines.
    """
    return F.concat_ws(":", "size", *hashes).alias("digest")


def _reassemble_file_parts(lines: DataFrame) -> DataFrame:
    """Reassemble lines into file parts, using ``size`` to infer a byte-order mark or a missing trailing newline."""
    line_no = F.col("line_no")
    length = F.length("text") + 1
    block = F.shiftright(line_no, 16)
    with_offsets = add_running_aggregates(
        lines,
        ["file_id"],
        [line_no],
        sums={"before": length},
        totals={"total": length},
        block=block,
    )
    bom = F.when(
        F.col("size") > F.col("total"), codecs.BOM_UTF8.decode("latin-1")
    ).otherwise("")
    has_newline = F.length(bom) + F.col("before") + length <= F.col("size")
    restored_line = F.concat_ws(
        "", F.when(line_no == 1, bom), "text", F.when(has_newline, "\n")
    ).alias("text")
    part_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, restored_line)))["text"], ""
    )
    part = F.floor(F.col("before") / PART_BYTES).alias("part")
    return with_offsets.groupBy("file_id", part).agg(
        encode_latin1(part_text).alias("content")
    )


def _decode_file_url(url_column: str = "_metadata.file_path") -> Column:
    """Decode a Spark file URL into a ``path`` column, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(url_column, F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/")).alias("path")

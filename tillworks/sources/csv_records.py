"""Split CSV files into numbered records.

Spark's CSV reader cannot report which record of which file is malformed, cannot drop invalid bytes, and reads
a file with quoted line breaks in a single task. This module therefore extracts records as raw bytes. A line break
ends a record unless it is inside a quoted field. An unclosed quote consumes the rest of the file; only the first
line of that final record is reported. Whole-file and line-by-line reads produce the same records.

Each record has a file_id, a record_no (0 for the header position; empty lines are skipped) and its ``raw`` bytes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions.text import UTF8_SEQUENCE, as_latin1, encode_latin1
from tillworks.operators.frames import repartition_by_keys
from tillworks.operators.joins import lookup_join
from tillworks.sources.csv_fields import (
    INVALID_UTF8_PATTERN,
    LAYOUT_COLUMNS,
    record_pattern,
    parse_header_layouts,
)
from tillworks.sources.scratch import ScratchDir

_BOM_PATTERN = r"\A\xEF\xBB\xBF"
_LINE_PATTERN = r"(?!\z)([^\n]*+)\n?"
_COMPLETE_RECORD_PATTERN = record_pattern(INVALID_UTF8_PATTERN)

# The empty second group matches only for an unclosed record, and lets the match consume the rest of the file.
_RECORD_PATTERN = rf"({_COMPLETE_RECORD_PATTERN}|[^\n]*+())(?:\2(?s:.*)|\n?)"

# A line is blank if at most a trailing carriage return remains after dropping invalid bytes.
_NON_BLANK_PATTERN = rf"[^\r\x80-\xFF]|\r(?![\x80-\xFF]*\z)|{UTF8_SEQUENCE}"

_OUTSIDE, _INSIDE = _CASES = (0, 1)


def split_files_into_records(
    files: DataFrame, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Split whole files (file_id, content) into records, including the layout if header ``names`` are provided."""
    records = F.filter(
        F.regexp_extract_all(_decode_content(), F.lit(_RECORD_PATTERN), 1),
        lambda record: record.rlike(_NON_BLANK_PATTERN),
    )
    if not names:
        return _to_records(
            files.select("file_id", F.posexplode(records).alias("record_no", "text"))
        )
    file_records = files.select("file_id", records.alias("records")).withColumn(
        "raw", encode_latin1(F.get("records", 0))
    )
    # With an inner explode of a column, Spark would split each file again just to check that it has records.
    exploded = parse_header_layouts(file_records, names).select(
        "*", F.posexplode_outer("records").alias("record_no", "text")
    )
    return _to_records(exploded.where(F.isnotnull("record_no")), *LAYOUT_COLUMNS)


def content_lines() -> Column:
    """Split ``content`` into lines as Spark's text reader does, decoded as Latin-1 (one character per byte)."""
    return F.regexp_extract_all(_decode_content(), F.lit(_LINE_PATTERN), 1)


def split_files_into_lines(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split the content of large files into lines. The task that reads a file only chunks it at line boundaries."""
    chunks = F.regexp_extract_all(
        _decode_content(), F.lit(rf"(?s).{{0,{split_bytes}}}[^\n]*+\n?"), 0
    )
    splits = repartition_by_keys(
        files.select("file_id", F.posexplode(chunks).alias("split", "slice")),
        "file_id",
        "split",
    )
    lines = F.regexp_extract_all("slice", F.lit(_LINE_PATTERN), 1)
    return splits.select(
        "file_id", "split", F.posexplode(lines).alias("position", "text")
    )


def assign_line_numbers(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign a file-level ``line_no`` and ``record_no`` to lines read by split (file_id, split, position, text).

    Also flags whether each line ``continues`` a record, ``ends_inside`` quotes, or belongs to an ``unclosed``
    record. A split's initial quote state is unknown, so its records are counted for both states. Aggregates
    over the preceding splits then resolve the actual state without a second shuffle.
    """
    split_lines = scratch.stage(_count_within_splits(lines))
    with_offsets = lookup_join(
        split_lines,
        scratch.stage(_compute_split_offsets(split_lines)),
        "place",
        spread_by="line_in_split",
        how="inner",
    )
    initial_state = F.col("case")
    record_no = F.col("records_before") + F.col("records")[initial_state] - 1
    return with_offsets.select(
        "place.file_id",
        "text",
        (F.col("lines_before") + F.col("line_in_split")).alias("line_no"),
        record_no.alias("record_no"),
        (F.col("entries")[initial_state] == _INSIDE).alias("continues"),
        (_exit_state(initial_state) == _INSIDE).alias("ends_inside"),
        record_no.eqNullSafe(F.col("unclosed_record")).alias("unclosed"),
    )


def assemble_records(numbered_lines: DataFrame) -> DataFrame:
    """Assemble records from the output of :func:`assign_line_numbers`. Only multiline records need aggregation."""
    is_continuation = F.col("continues")
    lines = numbered_lines.where(
        F.when(is_continuation, ~F.col("unclosed")).otherwise(
            F.col("text").rlike(_NON_BLANK_PATTERN)
        )
    )
    is_multiline = is_continuation | F.col("ends_inside")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    multiline_records = (
        lines.where(is_multiline)
        .groupBy("file_id", "record_no")
        .agg(record_text.alias("text"))
    )
    return _to_records(lines.where(~is_multiline)).unionByName(
        _to_records(multiline_records)
    )


def _count_within_splits(lines: DataFrame) -> DataFrame:
    """Compute line numbers, quote states and running record counts within each split.

    ``exits``, ``entries`` and ``records`` hold one value per possible initial quote state.
    """
    split_window = Window.partitionBy("file_id", "split").orderBy("position")
    text = F.col("text")
    exit_states = (
        (~line.rlike(rf"\A{_COMPLETE_RECORD_PATTERN}")).cast("int")
        for line in (text, F.concat(F.lit('"'), text))
    )
    start_flags = (
        F.col("has_text") & (F.col("entries")[state] == _OUTSIDE) for state in _CASES
    )
    annotated_lines = lines.withColumns(
        {"exits": F.array(*exit_states), "has_text": text.rlike(_NON_BLANK_PATTERN)}
    )
    return _with_entry_states(annotated_lines, split_window).select(
        F.struct("file_id", "split").alias("place"),
        F.row_number().over(split_window).alias("line_in_split"),
        text,
        "exits",
        "entries",
        F.array(
            *(
                F.count_if(starts_record).over(split_window)
                for starts_record in start_flags
            )
        ).alias("records"),
    )


def _compute_split_offsets(split_lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``case``), line and record offsets, and any unclosed record number."""
    file_window = Window.partitionBy("place.file_id").orderBy("place.split")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = split_lines.groupBy("place").agg(
        F.count("*").alias("lines"),
        F.array(
            *(F.max_by(_exit_state(state), "line_in_split") for state in _CASES)
        ).alias("exits"),
        F.array(*(F.max(F.col("records")[state]) for state in _CASES)).alias("records"),
    )
    initial_state = F.col("entries")[_OUTSIDE]
    line_count = F.col("lines")
    record_count = F.col("records")[initial_state]
    ends_in_quotes = F.last(_exit_state(_OUTSIDE)).over(unbounded_window) == _INSIDE
    return _with_entry_states(splits, file_window).select(
        "place",
        initial_state.alias("case"),
        (F.sum(line_count).over(file_window) - line_count).alias("lines_before"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        F.when(ends_in_quotes, F.sum(record_count).over(unbounded_window) - 1).alias(
            "unclosed_record"
        ),
    )


def _with_entry_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the entry quote state of each segment (line or split), for both initial states of the first segment.

    ``exits`` maps a segment's entry state to its exit state. A segment preserves the state, flips it, or resets
    it to a fixed value.
    """
    from_outside, from_inside = (F.col("exits")[state] for state in _CASES)
    flips = (from_outside > from_inside).cast("int")
    reset_state = F.when(
        from_outside == from_inside, from_outside + F.col("flips_before")
    )
    last_reset_state = F.last(reset_state, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_states = (
        (F.coalesce("settled", F.lit(state)) + F.col("flips_before")) % 2
        for state in _CASES
    )
    return (
        segments.withColumn("flips_before", F.sum(flips).over(window) - flips)
        .withColumn("settled", last_reset_state)
        .withColumn("entries", F.array(*entry_states).cast("array<int>"))
    )


def _exit_state(initial_state: Column | int) -> Column:
    return F.col("exits")[F.col("entries")[initial_state]]


def _decode_content() -> Column:
    return F.regexp_replace(as_latin1("content"), _BOM_PATTERN, "")


def _to_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "file_id",
        F.col("record_no").cast("bigint"),
        encode_latin1("text").alias("raw"),
        *extra_columns,
    )

"""Parse CSV records into fields.

The same grammar applies to records of any length. A quote opens a quoted field only at the start of the field, so
``7" PLATE`` is plain text. In a quoted field, quotes are escaped by doubling, and text after the closing quote is kept.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.fields import reformat_sale_time
from tillworks.functions.text import UTF8_SEQUENCE, as_latin1, as_utf8
from tillworks.operators.frames import alias_columns
from tillworks.operators.joins import lookup_join
from tillworks.schemas import CSV_HEADER, RAW_FIELDS, RAW_TYPES
from tillworks.sources.scratch import ScratchDir

Encoding = Literal["utf-8", "latin-1"]

# Strings that are parsed as null when they match an entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validation patterns for the two numeric fields.
NUMBER_PATTERNS = {
    "quantity": r"\A-?[0-9]{1,9}\z",
    "unit_price": r"\A-?[0-9]{1,14}(\.[0-9]{1,4})?\z",
}

# The header name of each raw field.
HEADER_NAMES = dict(zip(RAW_FIELDS, CSV_HEADER, strict=True))

# Columns that describe a file's header layout; see :func:`parse_header_layouts`.
LAYOUT_COLUMNS = ("width", "places")

# Matches the bytes that UTF-8 decoding drops, in text decoded as Latin-1 (one character per byte).
INVALID_UTF8_PATTERN = rf"(?:(?=[\x80-\xFF])(?!{UTF8_SEQUENCE})[\x80-\xFF])*+"


@dataclass(frozen=True)
class Dialect:
    """CSV format options for exports.

    With ``by_name``, the header may list columns in any order and include extra ones. ``date_format`` is a Spark
    datetime pattern; matching sale times are reformatted month-first at minute precision, and others are unchanged.
    """

    encoding: Encoding = "utf-8"
    by_name: bool = False
    date_format: str = ""

    def __post_init__(self):
        if self.encoding not in get_args(Encoding):
            raise ValueError(
                f"unknown encoding {self.encoding!r}: use one of {get_args(Encoding)}"
            )


def record_pattern(skip_pattern: str = "") -> str:
    """Build a regex matching a record with no unclosed quotes up to end of line, ignoring ``skip_pattern`` next to quotes."""
    field = _field_pattern(skip_pattern)
    return rf'(?:[^"\n]*+|{field}(?:,{field})*+)(?=\n|\z)'


def parse_records(
    records: DataFrame,
    scratch: ScratchDir,
    dialect: Dialect = Dialect(),
    names: Mapping[str, str] = HEADER_NAMES,
) -> DataFrame:
    """Parse records into a string column for each of the header ``names``, with missing values as null.

    UTF-8 decoding drops invalid bytes. ``is_header`` and ``is_malformed`` always use the UTF-8 text, so file
    validation does not depend on the encoding. ``misshapen`` holds the full record if its field count differs from
    the expected header's. Resolving columns by name takes an extra pass, unless the records include their layout.
    """
    if dialect.by_name and "places" not in records.columns:
        records = join_header_layouts(records, scratch, names)
    tokenized = _split_records(records)
    if dialect.by_name:
        is_header, field_count, positions = (
            F.isnotnull("places"),
            F.col("width"),
            F.col("places"),
        )
    else:
        is_header, field_count, positions = (
            F.col("text") == ",".join(names.values()),
            len(names),
            range(len(names)),
        )
    fields_column = "utf8"
    if dialect.encoding == "latin-1":
        fields_column = "latin1"
        tokenized = tokenized.withColumn(
            fields_column, _strip_carriage_return(as_latin1("raw"))
        )
        tokenized = tokenized.withColumn(
            fields_column, _extract_fields(fields_column, INVALID_UTF8_PATTERN)
        )

    def get_field(column: str, name: str) -> Column:
        value = F.get(column, positions[list(names).index(name)])
        return F.when(~value.isin(*NULL_MARKERS), value)

    field_count_matches = F.size("utf8").eqNullSafe(field_count)
    quantity = get_field("utf8", "quantity")
    price = get_field("utf8", "unit_price")
    is_well_formed = (
        field_count_matches
        & (quantity.isNotNull() & quantity.rlike(NUMBER_PATTERNS["quantity"]))
        & (price.isNull() | price.rlike(NUMBER_PATTERNS["unit_price"]))
    )
    parsed = tokenized.select(
        "file_id",
        "record_no",
        ((F.col("record_no") == 0) & is_header).alias("is_header"),
        (~is_well_formed).alias("is_malformed"),
        F.when(~field_count_matches, F.col("text")).alias("misshapen"),
        *(get_field(fields_column, name).alias(name) for name in names),
    )
    if not dialect.date_format:
        return parsed
    return parsed.withColumn(
        "invoice_date",
        F.coalesce(reformat_sale_time(dialect.date_format), "invoice_date"),
    )


def cast_fields() -> list[Column]:
    """Cast parsed fields to the feed's declared types. Invalid numbers become null."""
    numeric_columns = {
        field: F.when(
            F.col(field).rlike(pattern), F.col(field).try_cast(RAW_TYPES[field])
        )
        for field, pattern in NUMBER_PATTERNS.items()
    }
    return alias_columns(
        {field: numeric_columns.get(field, F.col(field)) for field in RAW_FIELDS}
    )


def parse_header_layouts(headers: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Replace each ``raw`` header with its field count (``width``) and the positions of ``names`` (``places``).

    Both are null if any name is missing from the header.
    """
    return _extract_layouts(_split_records(headers), names).drop("raw", "text", "utf8")


def join_header_layouts(
    records: DataFrame, scratch: ScratchDir, names: Mapping[str, str]
) -> DataFrame:
    """Join each record to the header layout parsed from its file's first record."""
    layouts = parse_header_layouts(
        records.where(F.col("record_no") == 0).select("file_id", "raw"), names
    )
    return lookup_join(
        records,
        scratch.stage(layouts.where(F.isnotnull("places"))),
        "file_id",
        spread_by="record_no",
    )


def _split_records(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "text", _strip_carriage_return(as_utf8(F.col("raw")))
    ).withColumn("utf8", _extract_fields("text"))


def _extract_layouts(tokenized: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Add the header layout columns. A duplicate header name resolves to its first occurrence."""
    positions = F.array(
        *(F.array_position("utf8", name).cast("int") - 1 for name in names.values())
    )
    has_all_names = F.array_min(positions) >= 0
    return tokenized.withColumns(
        {
            "width": F.when(has_all_names, F.size("utf8")),
            "places": F.when(has_all_names, positions),
        }
    )


def _quoted_content_pattern(skip_pattern: str) -> str:
    return rf'(?:[^"]++|"{skip_pattern}")*+'


def _field_pattern(skip_pattern: str) -> str:
    return rf'(?:{skip_pattern}"{_quoted_content_pattern(skip_pattern)}"|(?!{skip_pattern}"))[^,\n]*+'


def _extract_fields(column: str, skip_pattern: str = "") -> Column:
    """Split a record into an array of unquoted fields, or return null if it has an unclosed quote."""
    record = F.col(column)
    quoted_pattern = (
        rf'(?s)\A({skip_pattern})"({_quoted_content_pattern(skip_pattern)})"(.*)'
    )

    def unquote(field: Column) -> Column:
        prefix, content, suffix = (
            F.regexp_extract(field, quoted_pattern, group) for group in (1, 2, 3)
        )
        unescaped = F.regexp_replace(content, rf'"({skip_pattern})"', '"$1')
        return F.when(
            field.rlike(rf'\A{skip_pattern}"'), F.concat(prefix, unescaped, suffix)
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_field_pattern(skip_pattern)}),"), 1
    )
    is_complete = record.rlike(rf"\A{record_pattern(skip_pattern)}")
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_complete, F.transform(raw_fields, unquote)
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)

"""Text normalization and character encoding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches valid UTF-8 sequences of two to four bytes (RFC 3629), with each byte read as a Latin-1 character.
UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a product name to match the warehouse format."""
    return F.upper(trim_whitespace(text))


def as_latin1(data: Column | str) -> Column:
    """Decode bytes losslessly as Latin-1, one character per byte."""
    return F.decode(data, "ISO-8859-1")


def encode_latin1(text: Column | str) -> Column:
    """Encode text as Latin-1 bytes. Inverse of :func:`as_latin1`."""
    return F.encode(text, "ISO-8859-1")


def as_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes. Replacement characters in the input are preserved."""
    text = data.cast("string")
    repaired = encode_latin1(
        F.regexp_replace(as_latin1(data), rf"({UTF8_SEQUENCE})|[\x80-\xFF]", "$1")
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired.cast("string"))

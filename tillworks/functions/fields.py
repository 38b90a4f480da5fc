"""Parsers for the string fields of raw invoice lines. Malformed values return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale times use the month-first format M/d/yyyy H:mm; customer IDs contain only digits.
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?!0000)[0-9]{4}"
_CLOCK = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
SALE_TIME_PATTERN = rf"\A{_MONTH}/[0-9]{{1,2}}/{_YEAR} {_CLOCK}\z"
CUSTOMER_PATTERN = r"\A[0-9]{1,18}\z"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}\z"

# Matches sale times on days 1-28, which are valid in every month.
_EARLY_IN_MONTH_PATTERN = rf"\A{_MONTH}/(?:1[0-9]|2[0-8]|0?[1-9])/{_YEAR} {_CLOCK}\z"


def sale_time(text: Column | str = "invoice_date") -> Column:
    """Parse a sale time as ``timestamp_ntz``, returning null if it is invalid."""
    year_first = F.regexp_replace(text, r"\A([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return F.when(
        F.rlike(text, F.lit(SALE_TIME_PATTERN)), year_first.try_cast("timestamp_ntz")
    )


def parse_year_first_time(column: str = "invoice_date") -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm`` format, returning null if it is invalid."""
    text = F.col(column)
    return F.when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))


def reformat_sale_time(date_format: str, column: str = "invoice_date") -> Column:
    """Convert from a Spark datetime pattern to the feed format. Parses as UTC to ignore the session time zone."""
    instant = F.try_to_timestamp(
        F.concat(F.col(column), F.lit(" Z")), F.lit(f"{date_format} X")
    )
    seconds = F.unix_seconds(instant).cast("interval second")
    return format_sale_time(F.lit("1970-01-01").cast("timestamp_ntz") + seconds)


def is_sale_time(column: str = "invoice_date") -> Column:
    """Check whether :func:`sale_time` can parse the value. A regex fast path avoids parsing most values."""
    text = F.col(column)
    return text.isNotNull() & (
        text.rlike(_EARLY_IN_MONTH_PATTERN) | sale_time(text).isNotNull()
    )


def format_sale_time(time: Column) -> Column:
    """Convert a timestamp to a string in the feed format. Inverse of :func:`sale_time`."""
    parts = (
        extract(time) for extract in (F.month, F.dayofmonth, F.year, F.hour, F.minute)
    )
    return F.when(time.isNotNull(), F.format_string("%d/%d/%04d %d:%02d", *parts))


def parse_customer_id(text: Column | str = "customer_id") -> Column:
    """Parse the customer ID as a bigint so that leading zeros are ignored."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(CUSTOMER_PATTERN), text.try_cast("bigint"))


def is_valid_customer_id(column: str = "customer_id") -> Column:
    """Check whether :func:`parse_customer_id` can parse the value."""
    return F.col(column).isNotNull() & F.col(column).rlike(CUSTOMER_PATTERN)


def is_cancellation(column: str = "invoice_no") -> Column:
    """Check whether the invoice number starts with an uppercase C. Returns false for null."""
    return F.coalesce(F.col(column).startswith("C"), F.lit(False))

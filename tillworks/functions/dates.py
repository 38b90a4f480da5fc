"""Calendar expressions for dates and timestamps without a time zone.

Spark's ``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap; these expressions do not.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, as stored in the date dimension.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_HOUR = 3600


def to_day(time: Column | str = "invoice_date") -> Column:
    """Convert a timestamp to a date."""
    return F.to_date(time)


def to_month_start(time: Column | str = "invoice_date") -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_day(time), "month")


def is_in_months(months: Iterable[date], time: Column | str = "invoice_date") -> Column:
    """Check whether a timestamp falls in one of ``months``, each given as any date in that month."""
    return to_year_month(time).isin(
        [month.year * 100 + month.month for month in months]
    )


def to_year_month(time: Column | str) -> Column:
    """Convert a timestamp to a ``yyyyMM`` integer, such as 202404."""
    return F.year(time) * 100 + F.month(time)


def hour_of(time: Column | str = "invoice_date") -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(time).cast("timestamp_ntz") + hours_interval(F.hour(time))


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of whole hours."""
    return F.lit(hours).cast("interval hour")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))


def day_name(day: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.element_at(F.lit(list(DAY_NAMES)), F.weekday(day) + 1)


def weekday_number(name: Column) -> Column:
    """Map a weekday name to its ISO number (Monday is 1, Sunday is 7), or null if unrecognized."""
    return F.nullif(F.array_position(F.lit(list(DAY_NAMES)), name), F.lit(0))


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


def time_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. ``week`` is the ISO week, while ``year`` is the calendar year."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": month_name(day),
        "week": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_week": F.weekday(day),
        "day_name": day_name(day),
        "is_weekend": is_weekend(day),
    }

"""Test column expressions against plain Python. The malformed strings and bytes are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import create_df, rows
from tillworks.functions.dates import (
    calendar_attributes,
    hour_of,
    seconds_between,
    time_text,
)
from tillworks.functions.fields import (
    parse_customer_id,
    is_cancellation,
    is_valid_customer_id,
    is_sale_time,
    sale_time,
    format_sale_time,
)
from tillworks.functions.money import rounded_quotient
from tillworks.functions.segments import spend_segment
from tillworks.functions.text import as_utf8, normalize_name


def evaluate(spark, data_type: str, values: list, expression) -> list:
    """Evaluate an expression over column ``x`` and return one result per input value."""
    result_df = create_df(spark, [(value,) for value in values], x=data_type).select(
        expression.alias("y")
    )
    return [row["y"] for row in rows(result_df)]


def test_quotients_round_half_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randrange(-(10**9), 10**9)) / 100, rng.randrange(-400, 400))
        for _ in range(2000)
    ]
    pairs += [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("49999.99"), 10**7),
        (Decimal(10**22), 3),
    ]
    result_df = create_df(spark, pairs, a="decimal(38,2)", b="bigint").select(
        rounded_quotient(F.col("a"), F.col("b"))
    )
    with localcontext(prec=60):
        expected = [
            (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
            for a, b in pairs
        ]
    assert [row[0] for row in result_df.collect()] == expected


def test_sale_time_parses_month_first_or_returns_null(spark):
    cases = {
        "4/9/2024 8:05": datetime(2024, 4, 9, 8, 5),
        "04/09/2024 08:05": datetime(2024, 4, 9, 8, 5),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "1/1/0001 0:00": datetime(1, 1, 1),
    }
    malformed = [
        "13/1/2024 8:05",
        "2/29/2023 8:05",
        "4/9/2024 24:00",
        "4/9/24 8:05",
        "4/9/2024 8:05\n",
        "",
        None,
    ]
    cases |= dict.fromkeys(malformed)
    assert evaluate(spark, "string", list(cases), sale_time("x")) == list(
        cases.values()
    )


def test_sale_time_validates_month_day_and_hour_ranges(spark):
    numbers = ["00", "02", "09", *map(str, range(33))]
    years = ["0000", "1900", "2000", "2023", "2024"]
    texts = [
        f"{month}/{day}/{year} 8:05"
        for month in numbers
        for day in numbers
        for year in years
    ]
    texts += [
        None,
        *(
            f"1/1/2024 {hour}:{minute}"
            for hour in numbers
            for minute in ("00", "5", "59", "60")
        ),
    ]
    expected = [brute_force.parse_sale_time(text) for text in texts]
    assert evaluate(spark, "string", texts, sale_time("x")) == expected
    assert evaluate(spark, "string", texts, is_sale_time("x")) == [
        time is not None for time in expected
    ]


def test_sale_time_round_trips_through_string(spark):
    times = [
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31, 23, 59),
        None,
    ]
    assert (
        evaluate(spark, "timestamp_ntz", times, sale_time(format_sale_time(F.col("x"))))
        == times
    )


def test_customer_ids_must_be_digits_only(spark):
    texts = ["007", "9" * 18, "9" * 19, "7.0", " 7", "7\n", "-7", "", None]
    assert evaluate(spark, "string", texts, parse_customer_id("x")) == [
        7,
        10**18 - 1,
        *[None] * 7,
    ]
    assert evaluate(spark, "string", texts, is_valid_customer_id("x")) == [
        True,
        True,
        *[False] * 7,
    ]


def test_cancellation_requires_uppercase_c_prefix(spark):
    assert evaluate(
        spark, "string", ["C1", "c1", " C1", "", None], is_cancellation("x")
    ) == [True, *[False] * 4]


def test_normalize_name_trims_unicode_whitespace(spark):
    names = ["\t tin  jug ", "　straße ", "a\nb\n", " ", "", "x", "​zero width"]
    assert evaluate(spark, "string", names, normalize_name("x")) == [
        name.strip().upper() for name in names
    ]


def test_as_utf8_drops_invalid_bytes_like_python(spark):
    rng = random.Random(2)
    tokens = [
        b"a",
        "é".encode(),
        "€".encode(),
        "😀".encode(),
        "�".encode(),
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
    tokens += [
        bytes([byte]) for byte in (0x80, 0xA3, 0xC3, 0xE0, 0xE2, 0xF0, 0xF4, 0x90, 0xFF)
    ]
    data = [b"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(2000)]
    assert evaluate(spark, "binary", data, as_utf8(F.col("x"))) == [
        raw.decode(errors="ignore") for raw in data
    ]


def test_calendar_attributes(spark):
    days = [date(2020, 12, 25) + timedelta(days=n) for n in range(0, 1500, 3)]
    attributes = F.struct(
        *(column.alias(name) for name, column in calendar_attributes("x").items())
    )
    assert evaluate(spark, "date", days, attributes) == [
        {
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%B}",
            "week": day.isocalendar().week,
            "day_of_month": day.day,
            "day_of_week": day.weekday(),
            "day_name": f"{day:%A}",
            "is_weekend": day.weekday() > 4,
        }
        for day in days
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (hour_of, datetime(2024, 3, 10, 2)),
        (time_text, "2024-03-10 02:30:00"),
        (
            lambda time: seconds_between(
                F.lit("2024-03-10 00:00").cast("timestamp_ntz"), time
            ),
            9000,
        ),
    ],
)
def test_timestamp_functions_ignore_dst_gap(spark, expression, expected):
    assert evaluate(
        spark, "timestamp_ntz", [datetime(2024, 3, 10, 2, 30)], expression(F.col("x"))
    ) == [expected]


def test_spend_segment_upper_bounds_are_inclusive(spark):
    amounts = [
        None,
        *map(Decimal, ["-1", "500", "500.01", "2000", "2000.01", "5000", "5000.01"]),
    ]
    expected = ["New", "New", "New", "Regular", "Regular", "Premium", "Premium", "VIP"]
    assert (
        evaluate(spark, "decimal(12,2)", amounts, spend_segment(F.col("x"))) == expected
    )

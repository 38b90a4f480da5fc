"""Validation rules for raw invoice lines. Each rule is true when violated and false otherwise, never null."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.dates import hours_interval, seconds_between
from tillworks.functions.fields import (
    is_cancellation,
    is_valid_customer_id,
    is_sale_time,
)
from tillworks.functions.money import booked_amount, booked_price
from tillworks.functions.text import trim_whitespace
from tillworks.schemas import AMOUNT_BOUND, MAX_TEXT_LENGTH, PRICE_BOUND

# Larger quantities are treated as data entry errors.
MAX_QUANTITY = 10_000

# A line that arrives more than this long after its sale is late.
ALLOWED_DELAY_HOURS = 24

DUPLICATE = "duplicate"

RejectRules = dict[str, Column]


def get_cleaning_rules(max_quantity: int = MAX_QUANTITY) -> RejectRules:
    """Return the cleaning rules for deduplicated lines, in order of precedence."""
    quantity = F.col("quantity")
    return {
        "null_customer": F.col("customer_id").isNull(),
        "null_description": F.col("description").isNull(),
        "bad_date": ~is_sale_time(),
        "bad_customer": F.col("customer_id").isNotNull() & ~is_valid_customer_id(),
        "cancelled": is_cancellation(),
        "not_positive": ~_null_to_false((quantity > 0) & (F.col("unit_price") > 0)),
        "outlier": _null_to_false(quantity > max_quantity),
    }


def get_size_rules() -> RejectRules:
    """Return the length and range rules for warehouse columns. A cheap check guards each expensive one."""
    safe_bound = math.isqrt(AMOUNT_BOUND - 1)
    has_large_number = ~(
        F.col("unit_price").between(-safe_bound, safe_bound)
        & F.col("quantity").between(-safe_bound, safe_bound)
    )
    return {
        "invoice_no_length": _is_too_long("invoice_no"),
        "stock_code_length": _is_too_long("stock_code"),
        "country_length": _is_too_long("country")
        & _is_too_long(trim_whitespace("country")),
        "price_range": _null_to_false(
            has_large_number & (F.abs(booked_price()) >= PRICE_BOUND)
        ),
        "amount_range": _null_to_false(
            has_large_number & (F.abs(booked_amount()) >= AMOUNT_BOUND)
        ),
    }


def get_constraint_rules() -> RejectRules:
    """Return the warehouse's not-null and size constraints, which even cleaned lines can violate."""
    null_rules = {
        "invoice_no_null": F.col("invoice_no").isNull(),
        "stock_code_null": F.col("stock_code").isNull(),
    }
    return null_rules | get_size_rules()


def get_load_rules() -> RejectRules:
    """Return all rules a deduplicated line must pass to be loaded into the fact table."""
    return get_cleaning_rules() | get_constraint_rules()


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_violation(rules: RejectRules) -> Column:
    """Return the name of the first violated rule, or null if the line passes all rules."""
    return F.coalesce(*(F.when(violated, name) for name, violated in rules.items()))


def delay_seconds(sold_at: Column) -> Column:
    """Return the delay in seconds between the sale and ``received_at``."""
    return seconds_between(sold_at, F.col("received_at"))


def is_late(sold_at: Column) -> Column:
    """Check whether a line exceeded the allowed arrival delay. Lines without a sale time are not late."""
    return _null_to_false(
        F.col("received_at") - sold_at > hours_interval(ALLOWED_DELAY_HOURS)
    )


def _is_too_long(text: Column | str) -> Column:
    return _null_to_false(F.length(text) > MAX_TEXT_LENGTH)


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))

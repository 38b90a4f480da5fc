"""Exact monetary arithmetic. Amounts use decimal types, so sums do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
UNROUNDED_MONEY = "decimal(38,4)"


def money_sum(amount: Column | str = "total_amount") -> Column:
    """Sum amounts exactly, returning null if there are no rows."""
    return F.sum(amount).cast(MONEY)


def money_sum_if(condition: Column, amount: str = "total_amount") -> Column:
    """Sum amounts exactly over rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast(MONEY)


def unrounded_amount() -> Column:
    """Return the quantity multiplied by the raw unit price."""
    return F.col("quantity") * F.col("unit_price")


def booked_price() -> Column:
    """Return the unit price as stored in the warehouse, rounded half away from zero to cents."""
    return F.round("unit_price", 2)


def booked_amount() -> Column:
    """Return the line amount as stored in the warehouse, rounding the price before multiplying."""
    return F.col("quantity") * booked_price()


def rounded_quotient(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide and round half away from zero, returning null if the divisor is 0.

    Spark rounds high-precision decimal quotients to six places, so double rounding can be off by a cent.
    Subtracting the remainder first truncates the quotient exactly at one extra digit, which is all
    that rounding needs.
    """
    numerator, denominator = (
        operand.cast("decimal(30,4)") for operand in (dividend, divisor)
    )
    scaled = numerator * 10 ** (places + 1)
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator).cast(
        "decimal(32,0)"
    )
    return (truncated * F.lit(Decimal(1).scaleb(-places - 1))).cast(
        f"decimal(38,{places})"
    )


def growth_pct(value: Column, base: Column) -> Column:
    """Return the percentage growth over ``base`` to two decimal places, or null if ``base`` is null or 0."""
    return rounded_quotient((value - base) * 100, base)

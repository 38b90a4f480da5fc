"""Helpers for time-based train/test splits of the fact table, so models are evaluated on unseen sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day

# Forecast horizon of the customer models, and the length of the holdout period at the end of the data.
HORIZON_DAYS = 180


def get_last_sale_date(facts: DataFrame) -> date | None:
    return facts.agg(to_day(F.max("invoice_date"))).first()[0]


def days_before(last_sale_date: date | None, days: int) -> Column:
    """Return the date ``days`` days before the last sale date, or null if there are no sales."""
    return F.date_sub(
        F.lit(last_sale_date and last_sale_date.isoformat()).cast("date"), days
    )

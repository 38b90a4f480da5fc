"""Daily time series helpers. A series has one row per calendar day, so its size is independent of sales volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the first date to the last, filling missing days with zeros."""
    measures = [name for name in df.columns if name != date_col]
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    filled = df.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    )
    is_original_row = F.col("_day") == F.col(date_col)
    return filled.select(
        F.col("_day").alias(date_col),
        *(
            F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
            for name in measures
        )
    )

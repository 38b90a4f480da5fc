"""Daily demand forecast per category."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.models.backtest import days_before, get_last_sale_date
from tillworks.operators.joins import lookup_join
from tillworks.schemas import FACT_TABLE, PRODUCTS_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
FORECAST_DAYS = 4 * DAYS_PER_WEEK
LEVEL_WINDOW_DAYS = 8 * DAYS_PER_WEEK
SEASONAL_PERIOD_DAYS = 52 * DAYS_PER_WEEK


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast daily units per category for the last four weeks, using only earlier sales.

    The forecast is the category's mean over the previous eight weeks, scaled by weekday and seasonal
    factors. The factors are pooled across categories, which is far more stable than estimating them per
    category. The output also includes the actual units and a naive forecast that repeats the previous week.
    """
    warehouse = Warehouse(spark, source)
    facts = warehouse.read(FACT_TABLE)
    first_test_day = days_before(get_last_sale_date(facts), FORECAST_DAYS - 1)
    product_categories = (
        warehouse.read(PRODUCTS_TABLE).select("product_id", "category_id").dropna()
    )
    daily_units = stage(
        lookup_join(
            facts,
            product_categories,
            "product_id",
            spread_by="transaction_id",
            how="inner",
        )
        .groupBy("category_id", F.datediff(to_day(), first_test_day).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    day = F.col("day")
    category_stats = daily_units.groupBy("category_id").agg(
        F.min(day).alias("first_day"),
        _sum_units_between(-LEVEL_WINDOW_DAYS, 0).alias("level_units"),
        F.map_from_entries(
            F.collect_list(F.when(day >= -DAYS_PER_WEEK, F.struct(day, "units")))
        ).alias("units_by_day"),
    )

    def get_units(day_offset: Column) -> Column:
        return F.coalesce(F.try_element_at("units_by_day", day_offset), F.lit(0))

    level = F.greatest("level_units", F.lit(0)) / F.least(
        -F.col("first_day"), F.lit(LEVEL_WINDOW_DAYS)
    )
    return (
        category_stats.where(F.col("first_day") < 0)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))))
        .select(
            "category_id",
            F.date_add(first_test_day, day).alias("sale_date"),
            get_units(day).alias("actual_quantity"),
            get_units(day % DAYS_PER_WEEK - DAYS_PER_WEEK).alias("naive_quantity"),
            (
                level
                * F.lit(_compute_weekday_factors(daily_units))[day % DAYS_PER_WEEK]
            ).alias("forecast_quantity"),
        )
    )


def _compute_weekday_factors(daily_units: DataFrame) -> list[float]:
    """Return the seven weekday multipliers for a category's level, starting at the first forecast day.

    A single prior year is weak evidence of seasonality, so the seasonal ratio is damped by taking its square root.
    """
    weekday_stats = (
        daily_units.where(F.col("day") < 0)
        .groupBy(F.pmod("day", F.lit(DAYS_PER_WEEK)).alias("weekday"))
        .agg(
            F.min("day").alias("first_day"),
            _sum_units_between(-SEASONAL_PERIOD_DAYS, 0).alias("year"),
            _sum_units_between(
                -SEASONAL_PERIOD_DAYS - LEVEL_WINDOW_DAYS, -SEASONAL_PERIOD_DAYS
            ).alias("before"),
            _sum_units_between(
                -SEASONAL_PERIOD_DAYS, FORECAST_DAYS - SEASONAL_PERIOD_DAYS
            ).alias("after"),
        )
        .collect()
    )
    units = {row.weekday: max(row.year, 0) for row in weekday_stats}
    if not any(units.values()):
        return [1.0] * DAYS_PER_WEEK
    mean_before = sum(row.before for row in weekday_stats) / LEVEL_WINDOW_DAYS
    mean_after = sum(row.after for row in weekday_stats) / FORECAST_DAYS
    covers_last_year = (
        min(row.first_day for row in weekday_stats)
        <= -SEASONAL_PERIOD_DAYS - LEVEL_WINDOW_DAYS
    )
    seasonal_factor = (
        math.sqrt(mean_after / mean_before)
        if covers_last_year and mean_before > 0 and mean_after > 0
        else 1.0
    )
    return [
        seasonal_factor * DAYS_PER_WEEK * units.get(weekday, 0) / sum(units.values())
        for weekday in range(DAYS_PER_WEEK)
    ]


def _sum_units_between(start: int, stop: int) -> Column:
    return F.sum(
        F.when(F.col("day").between(start, stop - 1), F.col("units")).otherwise(0)
    )

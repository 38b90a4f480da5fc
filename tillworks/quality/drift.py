"""Detect distribution drift between each feed batch and prior batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.feed.rules import get_cleaning_rules, first_violation
from tillworks.functions.fields import sale_time
from tillworks.functions.text import trim_whitespace
from tillworks.operators.frames import explode_records
from tillworks.operators.joins import lookup_join
from tillworks.schemas import LINES_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table

# Inclusive lower bounds of the bands used to bucket prices and quantities.
PRICE_BANDS = (0, 1, 2, 5, 10, 50, 500)
QUANTITY_BANDS = (1, 2, 6, 12, 25, 100, 1000)


def delivery_drift(
    spark: SparkSession, source: str, *, max_distance: float = 0.15
) -> DataFrame:
    """Compare each batch's country, price, quantity, hour and rule violation distributions with all prior batches.

    This catches exports that pass row-level validation but are priced in cents, use another time zone or
    omit an entire market. ``distance`` is the total variation distance: the fraction of the batch's lines
    that would have to change value to match the baseline distribution. ``rising_value`` is the value
    whose share increased most, from ``earlier_share`` to ``share``. The first batch produces no rows.
    """
    shares = _compute_current_and_baseline_shares(
        stage(_count_attribute_values(read_table(spark, source, LINES_TABLE)))
    )
    share_delta = F.col("share") - F.col("earlier_share")
    largest_increase = F.min(
        F.struct(-share_delta, F.isnull("value"), "value", "earlier_share", "share")
    )
    distance = F.sum(F.greatest(share_delta, F.lit(0.0)))
    return shares.groupBy("batch_id", "attribute", "lines").agg(
        distance.alias("distance"),
        (distance > max_distance).alias("has_drifted"),
        largest_increase["value"].alias("rising_value"),
        largest_increase["earlier_share"].alias("earlier_share"),
        largest_increase["share"].alias("share"),
    )


def _count_attribute_values(lines: DataFrame) -> DataFrame:
    """Count lines by batch, attribute and value."""
    attributes = {
        "country": trim_whitespace("country"),
        "price_band": _band_label("unit_price", PRICE_BANDS),
        "quantity_band": _band_label("quantity", QUANTITY_BANDS),
        "hour": F.hour(sale_time()).cast("string"),
        "fault": first_violation(get_cleaning_rules()),
    }
    values = explode_records(
        *({"attribute": name, "value": value} for name, value in attributes.items())
    )
    return (
        lines.select("batch_id", values)
        .groupBy("batch_id", "attribute", "value")
        .agg(F.count("*").alias("uses"))
    )


def _compute_current_and_baseline_shares(counts: DataFrame) -> DataFrame:
    batch_sizes = (
        counts.where(F.col("attribute") == "fault")
        .groupBy("batch_id")
        .agg(F.sum("uses").alias("lines"))
        .withColumn("earlier_lines", _sum_over_prior_batches("lines"))
        .where(F.col("earlier_lines") > 0)
    )
    history = counts.withColumn(
        "earlier_uses", _sum_over_prior_batches("uses", "attribute", "value")
    )
    return lookup_join(
        history,
        batch_sizes,
        "batch_id",
        spread_by="value",
        how="inner",
        keys_from=counts,
    ).withColumns(
        {
            "share": F.col("uses") / F.col("lines"),
            "earlier_share": F.col("earlier_uses") / F.col("earlier_lines"),
        }
    )


def _sum_over_prior_batches(measure: str, *partition_cols: str) -> Column:
    """Sum ``measure`` over prior batches, assuming one row per batch in each window partition."""
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(measure).over(prior_window), F.lit(0))


def _band_label(column: str, lower_bounds: tuple[int, ...]) -> Column:
    """Return a value's band label, such as ``from 5``, or null if it is below the lowest bound."""
    return F.coalesce(
        *(
            F.when(F.col(column) >= bound, f"from {bound}")
            for bound in reversed(lower_bounds)
        )
    )

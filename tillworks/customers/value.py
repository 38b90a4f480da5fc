"""Customer value metrics: RFM scores, order statistics and spend segment migration.

All facts with a customer_id are included, even if the customer is missing from the dimension.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.functions.money import MONEY, money_sum, rounded_quotient
from tillworks.functions.segments import spend_segment
from tillworks.operators.frames import explode_records
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import (
    add_running_aggregates,
    exact_percentile,
    compute_value_distribution,
)
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse, read_table
from tillworks.star.attributes import read_customer_countries


def filter_customer_facts(facts: DataFrame) -> DataFrame:
    return facts.where(F.isnotnull("customer_id"))


def aggregate_orders(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per customer and invoice, with its earliest sale time, line count and value."""
    return (
        filter_customer_facts(facts)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("order_time"),
            F.count("*").alias("lines"),
            money_sum().alias("order_value"),
        )
    )


def compute_rfm_measures(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency (in days, as of the table's latest sale), distinct invoices and total spend."""
    as_of_date = facts.agg(to_day(F.max("invoice_date"))).scalar()
    return (
        filter_customer_facts(facts)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_sale"),
            F.count_distinct("invoice_no").alias("frequency"),
            money_sum().alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(as_of_date, to_day("last_sale")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value.

    The score is 1 plus the number of full quintiles of customers with a strictly worse value, so ties get the
    same score. This needs only four exact cut points per measure and avoids a global ranking of customers.
    """
    customers = stage(compute_rfm_measures(read_table(spark, source, FACT_TABLE)))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.select(
        explode_records(
            *(
                {"score": name, "merit": measure.cast(MONEY)}
                for name, measure in measures.items()
            )
        )
    )
    quintiles = F.array(
        *(exact_percentile("merit", percent) for percent in (20, 40, 60, 80))
    )
    cut_points = dict(
        compute_value_distribution(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > cut_point).cast("int")
                for cut_point in cut_points.get(name, ())
            ),
            start=F.lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in measures})


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and running lifetime value."""
    orders = aggregate_orders(read_table(spark, source, FACT_TABLE))
    history = add_running_aggregates(
        orders,
        ["customer_id"],
        ["order_time", "invoice_no"],
        sums={"orders_before": F.lit(1), "value_before": F.col("order_value")},
        maxima={"previous_day": to_day("order_time")},
    )
    return history.select(
        *orders.columns,
        (F.col("orders_before") + 1).alias("order_number"),
        F.datediff(to_day("order_time"), "previous_day").alias("days_since_previous"),
        (F.col("value_before") + F.col("order_value"))
        .cast(MONEY)
        .alias("running_value"),
    )


def order_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact order value percentiles per country, since wholesale orders skew the mean."""
    warehouse = Warehouse(spark, source)
    facts = warehouse.read(FACT_TABLE)
    countries = read_customer_countries(warehouse)
    orders = lookup_join(
        aggregate_orders(facts),
        countries,
        "customer_id",
        spread_by="invoice_no",
        how="inner",
        keys_from=facts,
    )
    value = F.col("order_value")
    occurrences = F.col("occurrences")
    return (
        compute_value_distribution(orders, ["country"], "order_value")
        .groupBy("country")
        .agg(
            F.sum(occurrences).alias("orders"),
            rounded_quotient(F.sum(value * occurrences), F.sum(occurrences)).alias(
                "mean_value"
            ),
            *(
                exact_percentile("order_value", percent).alias(f"p{percent}")
                for percent in (25, 50, 75, 99)
            ),
            F.max(value).alias("max_value"),
        )
    )


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Count yearly customer transitions between spend segments, based on cumulative spend.

    ``from_segment`` is ``"None"`` in the year of a customer's first purchase. Segments carry forward in inactive years.
    """
    facts = filter_customer_facts(read_table(spark, source, FACT_TABLE)).withColumn(
        "year", F.year("invoice_date")
    )
    trading_years = facts.select("year").distinct().agg(F.collect_list("year")).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    prior_spend = F.sum("revenue").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = (
        facts.groupBy("customer_id", "year")
        .agg(money_sum().alias("revenue"))
        .select(
            F.col("year").alias("active_year"),
            F.lead("year").over(customer_window).alias("next_active_year"),
            F.when(prior_spend.isNull(), "None")
            .otherwise(spend_segment(prior_spend))
            .alias("from_segment"),
            spend_segment(F.sum("revenue").over(customer_window)).alias("to_segment"),
            "revenue",
        )
        .groupBy("active_year", "next_active_year", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    year = F.col("year")
    is_active = F.col("year") == F.col("active_year")
    return (
        transitions.withColumn("years", trading_years)
        .withColumn("year", F.explode("years"))
        .where(
            (year >= F.col("active_year"))
            & F.coalesce(year < F.col("next_active_year"), F.lit(True))
        )
        .withColumn(
            "from_segment",
            F.when(is_active, F.col("from_segment")).otherwise(F.col("to_segment")),
        )
        .groupBy("year", "from_segment", "to_segment")
        .agg(
            F.sum("customers").alias("customers"),
            money_sum(F.when(is_active, F.col("revenue")).otherwise(0)).alias(
                "revenue"
            ),
        )
    )

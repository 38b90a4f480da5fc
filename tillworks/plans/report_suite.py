"""Scheduled run of the standard business reports."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.frames import create_literal_df, observe_metrics
from tillworks.reports import business
from tillworks.schemas import TIMING_LOG_TABLE
from tillworks.sources.warehouse import Warehouse
from tillworks.star.ids import last_id, update_id_high_water_mark

REPORTS = (
    business.revenue_yoy,
    business.top_products,
    business.customer_segments,
    business.country_performance,
    business.category_trends,
    business.day_of_week_analysis,
    business.product_frequency,
)

_TIMING_COLUMNS = {
    "query_name": "string",
    "row_count": "bigint",
    "log_id": "bigint",
    "execution_time_ms": "int",
}


def report_suite_timed_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the seven business reports on the ``source`` warehouse, publish them to ``target``, and log their timings.

    Each report is written to a table of the same name, and all are committed atomically. Reports run
    sequentially so that each is timed in isolation. Returns the rows appended to the timing log.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with warehouse.transaction():
        timings = []
        for log_id, report in enumerate(
            REPORTS, start=last_id(warehouse, TIMING_LOG_TABLE) + 1
        ):
            start_time = time.monotonic()
            report_df, observation = observe_metrics(
                report(spark, source), row_count=F.count("*")
            )
            warehouse.replace(report.__name__, report_df)
            elapsed_ms = round((time.monotonic() - start_time) * 1000)
            timing = {
                "query_name": report.__name__,
                "log_id": log_id,
                "execution_time_ms": elapsed_ms,
            }
            timings.append(timing | observation.get)
            update_id_high_water_mark(warehouse, TIMING_LOG_TABLE, log_id)
        warehouse.compact(TIMING_LOG_TABLE)
        timings_df = create_literal_df(spark, timings, _TIMING_COLUMNS).withColumn(
            "logged_at", F.localtimestamp()
        )
        return warehouse.append(TIMING_LOG_TABLE, timings_df.hint("rebalance"))

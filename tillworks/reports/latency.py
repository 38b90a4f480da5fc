"""Report latency metrics from the timing log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import to_month_start
from tillworks.operators.ordered import exact_percentile, compute_value_distribution
from tillworks.schemas import TIMING_LOG_TABLE
from tillworks.sources.warehouse import read_table


def query_latency_report(
    spark: SparkSession, source: str, *, target_ms: int = 2000
) -> DataFrame:
    """Return monthly latency per report, with exact percentiles and the number of runs that missed the target."""
    runs = read_table(spark, source, TIMING_LOG_TABLE).withColumn(
        "log_month", to_month_start("logged_at")
    )
    latency = F.col("execution_time_ms")
    occurrences = F.col("occurrences")
    timed_runs = F.max("group_rows")
    return (
        compute_value_distribution(
            runs, ["query_name", "log_month"], "execution_time_ms"
        )
        .groupBy("query_name", "log_month")
        .agg(
            F.sum(occurrences).alias("runs"),
            timed_runs.alias("timed_runs"),
            F.try_divide(
                F.sum(latency.cast("decimal(10,0)") * occurrences).cast("double"),
                timed_runs,
            ).alias("mean_ms"),
            exact_percentile("execution_time_ms", 50).alias("p50_ms"),
            exact_percentile("execution_time_ms", 95).alias("p95_ms"),
            F.max(latency).alias("max_ms"),
            F.sum(F.when(latency >= target_ms, occurrences).otherwise(0)).alias(
                "slow_runs"
            ),
        )
    )

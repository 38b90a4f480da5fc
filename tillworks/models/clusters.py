"""Behavioural customer segmentation by clustering, as an alternative to fixed spend thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.customers.value import compute_rfm_measures
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_clusters(
    spark: SparkSession, source: str, *, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers by recency, frequency and spend with k-means, numbering clusters by ascending mean spend.

    Features are log-transformed and standardised so that a few wholesalers do not dominate the result.
    """
    customers = stage(compute_rfm_measures(read_table(spark, source, FACT_TABLE)))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if count == 0:
        return customers.withColumn("cluster", F.lit(0))

    scaled_features = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    predictions = (
        KMeans(k=clusters, seed=seed, maxIter=50, tol=0.005)
        .fit(features_df)
        .transform(features_df)
    )
    cluster_spend = (
        predictions.groupBy("prediction").agg(F.avg("monetary").alias("mean")).collect()
    )
    clusters_by_spend = [
        row.prediction for row in sorted(cluster_spend, key=lambda row: row.mean)
    ]
    cluster_id = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return predictions.select(
        *customers.columns, cluster_id.cast("int").alias("cluster")
    )

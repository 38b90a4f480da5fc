"""Customer churn prediction and spend forecasting.

Both models use only facts up to a cutoff, ``HORIZON_DAYS`` before the last sale. They are trained on
customer snapshots at an earlier forecast origin and the outcomes that followed, then applied at the cutoff.
The actual outcome is returned alongside each prediction.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.customers.value import filter_customer_facts
from tillworks.functions.dates import to_day
from tillworks.functions.money import money_sum_if
from tillworks.models.backtest import HORIZON_DAYS, days_before, get_last_sale_date
from tillworks.schemas import FACT_TABLE
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table

DAYS_PER_YEAR = 365

# Training origins in days before the cutoff, in order of preference. A one-year offset matches the forecast season.
TRAINING_OFFSETS_DAYS = (DAYS_PER_YEAR, HORIZON_DAYS)

REGULARIZATION = 0.001


def build_customer_snapshots(facts: DataFrame) -> DataFrame:
    """Aggregate each customer's history and next-horizon outcomes at the cutoff (``origin`` 0) and training origins."""
    cutoff = days_before(get_last_sale_date(facts), HORIZON_DAYS)
    days_before_origin = F.col("days_before_cutoff") - F.col("origin")
    periods = {
        "past": days_before_origin >= 0,
        "recent": days_before_origin.between(0, HORIZON_DAYS - 1),
        "earlier": days_before_origin.between(HORIZON_DAYS, DAYS_PER_YEAR - 1),
        "next": days_before_origin.between(-HORIZON_DAYS, -1),
    }
    return stage(
        filter_customer_facts(facts)
        .groupBy(
            "customer_id", F.datediff(cutoff, to_day()).alias("days_before_cutoff")
        )
        .agg(F.sum("total_amount").alias("total_amount"))
        .withColumn("origin", F.explode(F.lit([0, *TRAINING_OFFSETS_DAYS])))
        .groupBy("customer_id", "origin")
        .agg(
            F.min(F.when(periods["past"], days_before_origin)).alias("recency_days"),
            F.max(F.when(periods["past"], days_before_origin)).alias("tenure_days"),
            *(
                F.count_if(in_period).alias(f"{period}_visits")
                for period, in_period in periods.items()
            ),
            *(
                money_sum_if(in_period).alias(f"{period}_spend")
                for period, in_period in periods.items()
            ),
        )
        .where(F.col("past_visits") > 0)
    )


def customer_churn_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's probability of making no purchase in the next six months, with the actual outcome.

    Uses logistic regression on recency, tenure and purchase frequency. If the training data does not contain
    both classes, no model can be fitted and the probability falls back to a heuristic that increases with recency.
    """
    recency = F.col("recency_days")
    count_columns = (
        "recency_days",
        "tenure_days",
        "past_visits",
        "recent_visits",
        "earlier_visits",
    )
    features = {f"log_{name}": F.log1p(name) for name in count_columns} | {
        "recency_years": recency / DAYS_PER_YEAR
    }
    snapshots = build_customer_snapshots(
        read_table(spark, source, FACT_TABLE)
    ).withColumn("churned", F.col("next_visits") == 0)
    estimator = GeneralizedLinearRegression(family="binomial", regParam=REGULARIZATION)
    scored = _fit_and_predict(
        snapshots.withColumn("label", F.col("churned").cast("double")),
        features,
        estimator,
    )
    probability = F.coalesce("prediction", recency / (recency + HORIZON_DAYS))
    return scored.select(
        "customer_id",
        recency,
        "churned",
        F.round(probability, 8).alias("churn_probability"),
    )


def customer_value_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the next six months, and their spend in the previous six.

    Uses linear regression on recent spend and the lifetime spend rate scaled by the probability that the customer
    is still active. Errors grow with spend, so high spenders get lower sample weights. If the training data has
    fewer than two distinct labels, no model can be fitted and recent spend is carried forward.
    """
    recent_spend, earlier_spend, past_spend = (
        F.greatest(F.col(f"{period}_spend").cast("double"), F.lit(0.0))
        for period in ("recent", "earlier", "past")
    )
    lifetime_rate = past_spend * HORIZON_DAYS / (F.col("tenure_days") + HORIZON_DAYS)
    features = {
        "recent": recent_spend,
        "active_rate": lifetime_rate * _active_probability(),
    }
    snapshots = build_customer_snapshots(
        read_table(spark, source, FACT_TABLE)
    ).withColumns(
        {
            "label": F.col("next_spend").cast("double"),
            "weight": 1 / (1 + recent_spend + earlier_spend + lifetime_rate),
        }
    )
    estimator = LinearRegression(
        fitIntercept=False, weightCol="weight", regParam=REGULARIZATION
    )
    scored = _fit_and_predict(snapshots, features, estimator)
    prediction = F.greatest(
        F.coalesce(F.nanvl("prediction", recent_spend), recent_spend), F.lit(0.0)
    )
    return scored.select(
        "customer_id",
        F.col("recent_spend").alias("previous_spend"),
        F.col("next_spend").alias("actual_spend"),
        F.round(prediction, 2).alias("predicted_spend"),
    )


def _active_probability() -> Column:
    """Estimate the probability that a customer is still active.

    It decays with time since the last purchase, and does so faster for frequent buyers.
    The formula follows the BG/NBD model (Fader, Hardie and Lee, Marketing Science 2005).
    """
    adjusted_tenure = F.col("tenure_days") + HORIZON_DAYS
    visits = F.col("past_visits")
    churn_odds = (
        adjusted_tenure / (adjusted_tenure - F.col("recency_days"))
    ) ** visits / visits
    return 1 / (1 + churn_odds)


def _fit_and_predict(
    snapshots: DataFrame,
    features: dict,
    estimator: GeneralizedLinearRegression | LinearRegression,
) -> DataFrame:
    """Fit on the first training origin whose labels vary, then score the snapshots at the cutoff.

    ``prediction`` is null if there is no such origin.
    """
    has_distinct_labels = dict(
        snapshots.groupBy("origin").agg(F.min("label") < F.max("label")).collect()
    )
    training_origin = next(filter(has_distinct_labels.get, TRAINING_OFFSETS_DAYS), None)
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(snapshots.withColumns(features))
    cutoff_df = features_df.where(F.col("origin") == 0)
    if training_origin is None:
        return cutoff_df.withColumn("prediction", F.lit(None).cast("double"))
    return estimator.fit(
        features_df.where(F.col("origin") == training_origin)
    ).transform(cutoff_df)

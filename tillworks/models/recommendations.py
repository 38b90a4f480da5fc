"""Per-customer recommendations of products not yet purchased."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import to_day
from tillworks.models.backtest import HORIZON_DAYS, days_before, get_last_sale_date
from tillworks.operators.baskets import BOTH_SIDES
from tillworks.operators.frames import explode_records, repartition_by_keys, union_all
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import add_running_aggregates
from tillworks.products.baskets import get_basket_items, compute_pair_supports
from tillworks.schemas import FACT_TABLE
from tillworks.session import run_concurrently
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import read_table

# Minimum support (in baskets) and confidence for an association rule A -> B.
MIN_RULE_BASKETS = 5
MIN_CONFIDENCE = 0.1

# Smoothing pseudo-count of baskets without B, so a rarely sold A cannot produce high-confidence rules.
PRIOR_BASKET_COUNT = 10

# Weight of the association rules relative to a product's overall popularity.
RULE_WEIGHT = 3.0

_NUM_BEST_SELLERS = 100
_RANKS_PER_ROW = 10_000


def product_recommendations(
    spark: SparkSession,
    source: str,
    *,
    count: int = 10,
    holdout_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Recommend the top ``count`` products that each customer has not yet purchased.

    A product's score is the share of all customers who bought it, plus a weighted term for the mean
    confidence of the rules from the customer's purchases to that product. The last ``holdout_days`` of
    sales are held out for evaluation; pass 0 to train on all data.

    The ranking is exact without scoring every customer-product pair: a product with no matching rule
    can only qualify as one of the most popular products that the customer has not purchased.
    """
    facts = read_table(spark, source, FACT_TABLE)
    history = facts.dropna(subset=["customer_id", "product_id"]).where(
        to_day() <= days_before(get_last_sale_date(facts), holdout_days)
    )
    rules, (purchases, popularity, customers) = run_concurrently(
        spark,
        lambda: _mine_association_rules(history),
        lambda: _summarize_purchases(history),
    )

    enriched_purchases = lookup_join(
        purchases, customers, "customer_id", spread_by="product_id"
    )
    rule_candidates = lookup_join(
        enriched_purchases,
        rules,
        "product_id",
        spread_by="customer_id",
        how="inner",
        keys_from=purchases,
    ).select(
        "customer_id",
        F.col("partner").alias("product_id"),
        (F.col("confidence") / F.col("products")).alias("affinity"),
    )
    already_purchased = purchases.withColumn("owned", F.lit(True))
    candidates = (
        union_all(
            [
                rule_candidates,
                _get_popular_candidates(customers, popularity, count),
                already_purchased,
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.coalesce(F.sum("affinity"), F.lit(0.0)).alias("affinity"),
            F.count("owned").alias("owned"),
        )
        .where(F.col("owned") == 0)
    )
    share_of_customers = F.col("buyers") / customers.agg(F.count("*")).scalar()
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        lookup_join(candidates, popularity, "product_id", spread_by="customer_id")
        .withColumn(
            "score", F.round(share_of_customers + RULE_WEIGHT * F.col("affinity"), 12)
        )
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("position"),
            "product_id",
            "score",
        )
        .where(F.col("position") <= count)
    )


def _mine_association_rules(history: DataFrame) -> DataFrame:
    """Return association rules from ``product_id`` to ``partner``, with their smoothed ``confidence``."""
    directed_rules = (
        {
            "product_id": F.col(f"product_{side}"),
            "partner": F.col(f"product_{other}"),
            "confidence": F.col("pair_baskets")
            / (F.col(f"baskets_{side}") + PRIOR_BASKET_COUNT),
        }
        for side, other in BOTH_SIDES
    )
    pairs = compute_pair_supports(get_basket_items(history), MIN_RULE_BASKETS)
    return stage(
        pairs.select(explode_records(*directed_rules)).where(
            F.col("confidence") >= MIN_CONFIDENCE
        )
    )


def _summarize_purchases(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct purchases, product popularity and per-customer counts.

    Popularity is each product's buyer count and zero-based rank. The counts are of products and best sellers purchased.
    """
    purchases = stage(history.select("customer_id", "product_id").distinct())
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popularity = stage(
        add_running_aggregates(
            buyer_counts, [], [F.desc("buyers"), "product_id"], sums={"rank": F.lit(1)}
        )
    )
    customers = stage(
        lookup_join(purchases, popularity, "product_id", spread_by="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("rank") < _NUM_BEST_SELLERS).alias("best_sellers"),
        )
    )
    return purchases, popularity, customers


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular products per customer to guarantee ``count`` unpurchased ones."""
    best_sellers_needed = F.col("best_sellers") + count
    last_rank = (
        F.when(best_sellers_needed <= _NUM_BEST_SELLERS, best_sellers_needed).otherwise(
            F.col("products") + count
        )
        - 1
    )
    chunks = customers.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_rank, F.lit(_RANKS_PER_ROW)))
    )
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_ROW - 1, last_rank)
    )
    ranks = repartition_by_keys(chunks, "customer_id", "start").select(
        "customer_id", F.explode(chunk_ranks).alias("rank")
    )
    return lookup_join(
        ranks, popularity, "rank", spread_by="customer_id", how="inner"
    ).select("customer_id", "product_id")

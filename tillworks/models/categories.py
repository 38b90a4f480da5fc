"""Predict product categories from product descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import normalize_name
from tillworks.operators.joins import lookup_join
from tillworks.schemas import CATEGORIES_TABLE, PRODUCTS_TABLE
from tillworks.sources.scratch import ScratchDir, stage
from tillworks.sources.warehouse import Warehouse
from tillworks.star.dimensions import assign_categories

PREDICTED_CATEGORIES_TABLE = "predicted_categories"

HOLDOUT_FRACTION = 0.2

# Smoothing pseudo-count of negative examples per term, which down-weights terms seen only once or twice.
PRIOR_PRODUCT_COUNT = 3

# A term's weight is its precision raised to this power, so one discriminative term outweighs many weak ones.
TERM_WEIGHT_EXPONENT = 4


def tokenize_description(description: Column | str) -> Column:
    return F.regexp_extract_all(normalize_name(description), F.lit(r"(?U)\w+"), 0)


def extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, including a bigram of the last word and an empty end marker."""
    next_words = F.slice(F.array_append(words, ""), 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    return F.array_union(words, bigrams)


def fit_term_weights(train_df: DataFrame) -> DataFrame:
    """Compute each term's most frequent category (``label``) and weight (``vote``) from labelled products' ``terms``."""
    top_category = F.min(
        F.struct((-F.col("count")).alias("fewest"), "known_category_id")
    )
    precision = F.max("count") / (F.sum("count") + PRIOR_PRODUCT_COUNT)
    weight = (precision**TERM_WEIGHT_EXPONENT).cast("decimal(8,7)")
    return (
        train_df.select(F.explode("terms").alias("term"), "known_category_id")
        .groupBy("term", "known_category_id")
        .count()
        .groupBy("term")
        .agg(top_category["known_category_id"].alias("label"), weight.alias("vote"))
    )


def predict_categories(warehouse: Warehouse) -> DataFrame:
    """Return the known category, holdout flag and predicted category of each product that has a description.

    Categories assigned by earlier predictions count as unlabelled, so the model never trains on its own output.
    """
    categories = warehouse.read(CATEGORIES_TABLE).select(
        "category_id", F.col("category_id").alias("known_category_id")
    )
    named_products = warehouse.read(PRODUCTS_TABLE).where(F.isnotnull("description"))
    if warehouse.has(PREDICTED_CATEGORIES_TABLE):
        join_keys = ["product_id", "category_id"]
        past_predictions = (
            warehouse.read(PREDICTED_CATEGORIES_TABLE)
            .groupBy(*join_keys)
            .agg(F.lit(True).alias("was_predicted"))
        )
        manual_category = F.when(F.isnull("was_predicted"), F.col("category_id"))
        named_products = named_products.join(
            past_predictions, join_keys, "left"
        ).withColumn("category_id", manual_category)
    products = lookup_join(
        named_products, categories, "category_id", spread_by="product_id"
    )
    is_labelled = F.isnotnull("known_category_id")
    split_hash = F.hash("product_id")
    holdout_threshold = (
        products.where(is_labelled)
        .agg(F.percentile_approx(split_hash, HOLDOUT_FRACTION))
        .scalar()
    )
    products = stage(
        products.withColumn("words", tokenize_description("description")).select(
            "product_id",
            "known_category_id",
            (is_labelled & (split_hash < holdout_threshold)).alias("held_out"),
            extract_ngrams(F.col("words")).alias("terms"),
        )
    )
    train_df = products.where(is_labelled & ~F.col("held_out"))
    terms = products.select("product_id", F.explode("terms").alias("term"))
    top_labels = (
        lookup_join(
            terms,
            stage(fit_term_weights(train_df)),
            "term",
            spread_by="product_id",
            how="inner",
        )
        .groupBy("product_id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label"))
    )
    fallback_category = train_df.agg(
        F.mode("known_category_id", deterministic=True)
    ).scalar()
    return products.join(top_labels, "product_id", "left").select(
        "product_id",
        "known_category_id",
        "held_out",
        F.coalesce("label", fallback_category).alias("predicted_category_id"),
    )


def product_category_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Classify every product that has a description, so uncategorised products can appear in category reports.

    Each unigram and bigram casts a weighted vote for its most frequent category. Descriptions with no known
    terms fall back to the most frequent category overall. About 20% of the labelled products, selected by a
    hash of their id, are flagged ``held_out`` and excluded from training for an unbiased accuracy estimate.
    """
    return predict_categories(Warehouse(spark, source))


def dim_products_categorize(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_precision: float = 0.8
) -> DataFrame:
    """Fill missing categories in the product dimension with predictions and return the updated products.

    A category is assigned only if its precision on the holdout set is at least ``min_precision``.
    Each change is recorded in ``predicted_categories`` to distinguish it from a manual assignment.
    An existing category is never overwritten, even if it is missing from the categories table.
    """
    warehouse = Warehouse.working_copy(spark, source, target)
    with ScratchDir(spark) as scratch, warehouse.transaction():
        predictions = predict_categories(warehouse).withColumnRenamed(
            "predicted_category_id", "category_id"
        )
        predictions = scratch.stage(predictions)
        is_correct = F.col("category_id") == F.col("known_category_id")
        eligible_categories = (
            predictions.where("held_out")
            .groupBy("category_id")
            .agg((F.count_if(is_correct) / F.count("*")).alias("held_out_precision"))
            .where(F.col("held_out_precision") >= min_precision)
        )
        unlabelled = predictions.join(
            warehouse.read(PRODUCTS_TABLE).where(F.isnull("category_id")),
            "product_id",
            "left_semi",
        )
        assignments = lookup_join(
            unlabelled,
            eligible_categories,
            "category_id",
            spread_by="product_id",
            how="inner",
        )
        changes = warehouse.append(
            PREDICTED_CATEGORIES_TABLE,
            assignments.select("product_id", *eligible_categories.columns),
        )
        assign_categories(warehouse, changes)
    return changes

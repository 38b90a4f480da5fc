"""Test model quality against naive baselines on holdout data, and check for data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    distinct_values,
    make_fact,
    group_records,
    rows,
    read_parquet_rows,
    total,
    write_tables,
    read_warehouse_rows,
)
from tillworks import models

MEASURES = ["recency_days", "frequency", "monetary"]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def days_before_last_sale(facts: list[dict], days: int) -> date:
    return max(sale["invoice_date"] for sale in facts).date() - timedelta(days=days)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_beat_recency_and_constant_baselines(spark, large_sample):
    scores = to_pandas(models.customer_churn_scores(spark, large_sample))
    probability = scores.churn_probability
    churned = scores.churned
    assert probability.between(0, 1).all()
    assert compute_roc_auc(probability, churned) > compute_roc_auc(
        scores.recency_days, churned
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_value_forecast_beats_previous_spend_baseline(spark, large_sample):
    spend = to_pandas(models.customer_value_forecast(spark, large_sample)).astype(float)
    errors = (
        spend[["predicted_spend", "previous_spend"]]
        .sub(spend.actual_spend, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_spend < errors.previous_spend
    assert spend.predicted_spend.sum() == pytest.approx(
        spend.actual_spend.sum(), rel=0.2
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    forecast = to_pandas(models.category_demand_forecast(spark, large_sample))
    errors = (
        forecast[["forecast_quantity", "naive_quantity"]]
        .sub(forecast.actual_quantity, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_quantity < errors.naive_quantity


def test_clusters_have_lower_inertia_than_spend_quartiles(spark, large_sample):
    customers = to_pandas(models.customer_clusters(spark, large_sample))
    log_features = np.log1p(customers[MEASURES].astype(float).clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    spend = customers.monetary.astype(float)
    centroids = points.groupby(customers.cluster).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (
        len(centroids) == 4
        and spend.groupby(customers.cluster).mean().is_monotonic_increasing
    )
    assert (nearest_cluster == customers.cluster).mean() >= 0.95
    assert compute_inertia(customers.cluster) < compute_inertia(
        pd.qcut(spend.rank(method="first"), 4, labels=False)
    )


def test_recommendations_approach_popularity_baseline_hits_with_higher_coverage(
    spark, large_sample
):
    facts = pd.read_parquet(f"{large_sample}/fact_transactions.parquet")
    is_training = facts.invoice_date.dt.floor("D") <= facts.invoice_date.max().floor(
        "D"
    ) - timedelta(days=180)
    training, holdout = (
        set(
            split[["customer_id", "product_id"]]
            .dropna()
            .astype(int)
            .itertuples(index=False, name=None)
        )
        for split in (facts[is_training], facts[~is_training])
    )
    buyer_counts = Counter(product for _, product in training)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = set()
    for customer in {customer for customer, _ in training}:
        candidates = (
            product
            for product in popular_products
            if (customer, product) not in training
        )
        baseline |= set(zip([customer] * 10, candidates, strict=False))

    recommended = set(
        models.product_recommendations(spark, large_sample)
        .select("customer_id", "product_id")
        .collect()
    )
    assert len(recommended) == len(baseline) and not recommended & training
    assert len(recommended & holdout) >= 0.9 * len(baseline & holdout)
    assert len({product for _, product in recommended}) > len(
        {product for _, product in baseline}
    )


def test_category_classifier_matches_or_beats_last_word_baseline(spark, large_sample):
    descriptions = pd.read_parquet(
        f"{large_sample}/dim_products.parquet", columns=["product_id", "description"]
    )
    labelled = (
        to_pandas(models.product_category_classifier(spark, large_sample))
        .dropna()
        .merge(descriptions)
    )
    labelled["last_word"] = labelled.description.str.upper().str.split().str[-1]
    training = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    category_by_last_word = training.groupby("last_word").known_category_id.agg(
        lambda labels: labels.mode().min()
    )
    baseline = holdout.last_word.map(category_by_last_word).fillna(
        training.known_category_id.mode().min()
    )
    true_labels = holdout.known_category_id
    assert 0.15 <= labelled.held_out.mean() <= 0.25
    assert (holdout.predicted_category_id == true_labels).mean() >= (
        baseline == true_labels
    ).mean()


@pytest.mark.parametrize(
    ("job", "held_out_days", "truth"),
    [
        (models.customer_churn_scores, 180, ["churned"]),
        (models.customer_value_forecast, 180, ["actual_spend"]),
        (models.product_recommendations, 180, []),
        (models.category_demand_forecast, 28, ["actual_quantity"]),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, held_out_days, truth
):
    facts = read_parquet_rows(awkward, "fact_transactions")
    cutoff = days_before_last_sale(facts, held_out_days)
    overrides = {
        "customer_id": 3,
        "product_id": 6,
        "quantity": 900,
        "total_amount": Decimal(900),
    }
    altered = [
        sale | overrides if sale["invoice_date"].date() > cutoff else sale
        for sale in facts
    ]
    source = write_tables(
        tmp_path,
        fact_transactions=altered,
        dim_products=read_parquet_rows(awkward, "dim_products"),
    )
    expected = rows(job(spark, awkward).drop(*truth))
    assert expected
    assert_same_rows(job(spark, source), expected)


def test_customer_predictions_include_correct_ground_truth(spark, awkward):
    facts = read_parquet_rows(awkward, "fact_transactions")
    cutoff = days_before_last_sale(facts, 180)
    sales_with_age = [
        sale | {"age": (cutoff - sale["invoice_date"].date()).days} for sale in facts
    ]
    expected = [
        {
            "customer_id": customer,
            "recency_days": min(sale["age"] for sale in purchases if sale["age"] >= 0),
            "churned": all(sale["age"] >= 0 for sale in purchases),
            "previous_spend": total(
                (sale for sale in purchases if 0 <= sale["age"] < 180), "total_amount"
            ),
            "actual_spend": total(
                (sale for sale in purchases if sale["age"] < 0), "total_amount"
            ),
        }
        for customer, purchases in group_records(
            sales_with_age, lambda sale: sale["customer_id"]
        ).items()
        if customer is not None and any(sale["age"] >= 0 for sale in purchases)
    ]
    scores = models.customer_churn_scores(spark, awkward)
    forecast = models.customer_value_forecast(spark, awkward)
    actual = rows(scores.join(forecast, "customer_id", "full"))
    assert_same_rows(actual, expected)
    assert all(
        0 <= row["churn_probability"] <= 1 and row["predicted_spend"] >= 0
        for row in actual
    )


def test_demand_forecast_includes_correct_actual_and_naive_quantities(spark, awkward):
    facts = read_parquet_rows(awkward, "fact_transactions")
    category_by_product = {
        row["product_id"]: row["category_id"]
        for row in read_parquet_rows(awkward, "dim_products")
    }
    sales = group_records(
        facts,
        lambda sale: (
            category_by_product.get(sale["product_id"]),
            sale["invoice_date"].date(),
        ),
    )
    first_day = days_before_last_sale(facts, 27)
    expected = [
        {
            "category_id": category,
            "sale_date": first_day + timedelta(days=offset),
            "actual_quantity": total(
                sales.get((category, first_day + timedelta(days=offset)), []),
                "quantity",
            ),
            "naive_quantity": total(
                sales.get((category, first_day + timedelta(days=offset % 7 - 7)), []),
                "quantity",
            ),
        }
        for category in {
            category
            for category, day in sales
            if category is not None and day < first_day
        }
        for offset in range(28)
    ]
    assert_same_rows(models.category_demand_forecast(spark, awkward), expected)


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward, large_scale
):
    facts = read_parquet_rows(awkward, "fact_transactions")
    cutoff = days_before_last_sale(facts, 180)
    training = [
        sale
        for sale in facts
        if sale["invoice_date"].date() <= cutoff
        and None not in (sale["customer_id"], sale["product_id"])
    ]
    actual = rows(models.product_recommendations(spark, awkward).orderBy("position"))
    recommendations_by_customer = group_records(actual, lambda row: row["customer_id"])
    for customer, purchases in group_records(
        training, lambda sale: sale["customer_id"]
    ).items():
        recommended = recommendations_by_customer.pop(customer, [])
        candidates = distinct_values(training, "product_id") - distinct_values(
            purchases, "product_id"
        )
        assert [row["position"] for row in recommended] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(distinct_values(recommended, "product_id") & candidates) == len(
            recommended
        )
        assert recommended == sorted(recommended, key=lambda row: -row["score"])
    assert not recommendations_by_customer


def test_identical_product_names_get_same_category(spark, awkward, large_scale):
    names = {
        row["product_id"]: row["description"]
        for row in read_parquet_rows(awkward, "dim_products")
    }
    actual = rows(models.product_category_classifier(spark, awkward))
    assert sorted(row["product_id"] for row in actual) == sorted(
        key for key, name in names.items() if name is not None
    )
    training_labels = distinct_values(
        (row for row in actual if not row["held_out"]), "known_category_id"
    )
    for same_name_rows in group_records(
        actual, lambda row: names[row["product_id"]].upper()
    ).values():
        (predicted,) = {row["predicted_category_id"] for row in same_name_rows}
        assert predicted in training_labels


def test_categorize_fills_only_missing_categories_with_confident_predictions(
    spark, tmp_path, target
):
    labelled = [("tin jug", 1)] * 100 + [("oak box", 2 + n % 3) for n in range(150)]
    cases = [("Blue Jug", None), ("red jug", 99), ("pine box", None), (None, None)]
    products = [
        {
            "product_id": n,
            "stock_code": f"S{n}",
            "description": name,
            "category_id": category,
        }
        for n, (name, category) in enumerate(cases + labelled)
    ]
    source = write_tables(
        tmp_path / "source",
        dim_products=products,
        categories=[{"category_id": n} for n in range(5)],
    )
    assert models.dim_products_categorize(spark, source, target).collect() == [
        (0, 1, 1.0)
    ]
    assert_same_rows(
        read_warehouse_rows(spark, target, "dim_products"),
        [products[0] | {"category_id": 1}, *products[1:]],
    )
    assert models.dim_products_categorize(spark, source, target).isEmpty()
    assert (
        models.product_category_classifier(spark, target)
        .where("product_id = 0")
        .first()
        .known_category_id
        is None
    )


@pytest.mark.parametrize("customers", [2, 19, 21])
def test_models_train_on_few_customers(spark, tmp_path, customers):
    """Customers with even IDs buy monthly.

    Those with odd IDs buy once, as long before the training cutoff as customer 99 does before the prediction cutoff.
    """
    purchases = [
        (n, age)
        for n in range(customers)
        for age in ([550] if n % 2 else range(10, 900, 30))
    ] + [(None, 0)]
    facts = [
        make_fact(
            n,
            customer_id=customer,
            invoice_date=datetime(2024, 1, 1) - timedelta(days=age),
        )
        for n, (customer, age) in enumerate([*purchases, (99, 190)])
    ]
    source = write_tables(tmp_path, fact_transactions=facts)
    scores = {
        row["customer_id"]: row["churn_probability"]
        for row in rows(models.customer_churn_scores(spark, source))
    }
    assert scores[0] < 0.5 < scores[99]
    spend = {
        row["customer_id"]: row["predicted_spend"]
        for row in rows(models.customer_value_forecast(spark, source))
    }
    assert spend[0] > 5 > spend[99]


@pytest.mark.parametrize(
    "job",
    [
        models.customer_clusters,
        models.customer_churn_scores,
        models.customer_value_forecast,
    ],
)
def test_identical_purchase_histories_get_same_prediction(
    spark, awkward, tmp_path, job
):
    template_sales = [
        sale
        for sale in read_parquet_rows(awkward, "fact_transactions")
        if sale["customer_id"] == 2
    ]
    facts = [
        sale | {"customer_id": customer}
        for sale in template_sales
        for customer in range(30)
    ]
    actual = (
        job(spark, write_tables(tmp_path, fact_transactions=facts))
        .drop("customer_id")
        .collect()
    )
    assert len(actual) == 30 and len(set(actual)) == 1 and None not in actual[0]

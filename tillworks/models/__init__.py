"""Models trained on warehouse data. Predictive models return the held-out ground truth alongside each prediction."""

from tillworks.models.categories import (
    dim_products_categorize,
    product_category_classifier,
)
from tillworks.models.clusters import customer_clusters
from tillworks.models.customer_outlook import (
    customer_churn_scores,
    customer_value_forecast,
)
from tillworks.models.demand import category_demand_forecast
from tillworks.models.recommendations import product_recommendations

__all__ = [
    "category_demand_forecast",
    "customer_churn_scores",
    "customer_clusters",
    "customer_value_forecast",
    "dim_products_categorize",
    "product_category_classifier",
    "product_recommendations",
]

"""Customer analytics: value, order history and retention."""

from tillworks.customers.retention import (
    cohort_retention,
    new_vs_returning_revenue,
    rolling_active_customers,
)
from tillworks.customers.value import (
    customer_order_history,
    customer_rfm_scores,
    order_value_percentiles,
    segment_migration,
)

__all__ = [
    "cohort_retention",
    "customer_order_history",
    "customer_rfm_scores",
    "new_vs_returning_revenue",
    "order_value_percentiles",
    "rolling_active_customers",
    "segment_migration",
]

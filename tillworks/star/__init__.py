"""Jobs that maintain the star schema: dimensions, facts, their layout and the monthly summary."""

from tillworks.star.catch_up import monthly_metrics_incremental_refresh
from tillworks.star.dimensions import (
    dim_customers_recompute,
    dim_customers_upsert,
    dim_dates_upsert,
    dim_products_upsert,
)
from tillworks.star.facts import fact_append, fact_merge_new_lines, fact_replace_month
from tillworks.star.layout import fact_layout_health, fact_table_layout
from tillworks.star.monthly import monthly_metrics
from tillworks.star.repairs import fact_derived_columns_repair, fact_double_load_repair

__all__ = [
    "dim_customers_recompute",
    "dim_customers_upsert",
    "dim_dates_upsert",
    "dim_products_upsert",
    "fact_append",
    "fact_derived_columns_repair",
    "fact_double_load_repair",
    "fact_layout_health",
    "fact_merge_new_lines",
    "fact_replace_month",
    "fact_table_layout",
    "monthly_metrics",
    "monthly_metrics_incremental_refresh",
]

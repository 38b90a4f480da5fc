"""Sales reports and dashboard tables."""

from tillworks.reports.business import (
    category_trends,
    country_performance,
    customer_segments,
    day_of_week_analysis,
    product_frequency,
    revenue_yoy,
    revenue_yoy_strict,
    top_products,
)
from tillworks.reports.dashboard import (
    dashboard_extract,
    dashboard_page_datasets,
    revenue_cube,
)
from tillworks.reports.latency import query_latency_report
from tillworks.reports.periods import (
    approx_customer_rollup,
    approx_line_value_quantiles,
    revenue_period_growth,
    weekday_hour_heatmap,
    weekly_revenue,
)
from tillworks.reports.returns import (
    cancellation_matching,
    net_revenue_bridge,
    product_return_rates,
)
from tillworks.reports.variance import revenue_price_volume_bridge

__all__ = [
    "approx_customer_rollup",
    "approx_line_value_quantiles",
    "cancellation_matching",
    "category_trends",
    "country_performance",
    "customer_segments",
    "dashboard_extract",
    "dashboard_page_datasets",
    "day_of_week_analysis",
    "net_revenue_bridge",
    "product_frequency",
    "product_return_rates",
    "query_latency_report",
    "revenue_cube",
    "revenue_period_growth",
    "revenue_price_volume_bridge",
    "revenue_yoy",
    "revenue_yoy_strict",
    "top_products",
    "weekday_hour_heatmap",
    "weekly_revenue",
]

"""Data-quality jobs: validation, constraint audits, conflicts and anomalies."""

from tillworks.quality.anomalies import (
    daily_revenue_anomalies,
    missing_trading_days,
    price_outliers,
)
from tillworks.quality.conflicts import (
    customer_country_conflicts,
    fact_orphans,
    feed_warehouse_reconciliation,
    invoice_header_conflicts,
    product_description_conflicts,
)
from tillworks.quality.coverage import report_coverage
from tillworks.quality.drift import delivery_drift
from tillworks.quality.validation import (
    fact_grain_violations,
    table_row_counts,
    warehouse_constraint_audit,
    warehouse_validation_report,
)

__all__ = [
    "customer_country_conflicts",
    "daily_revenue_anomalies",
    "delivery_drift",
    "fact_grain_violations",
    "fact_orphans",
    "feed_warehouse_reconciliation",
    "invoice_header_conflicts",
    "missing_trading_days",
    "price_outliers",
    "product_description_conflicts",
    "report_coverage",
    "table_row_counts",
    "warehouse_constraint_audit",
    "warehouse_validation_report",
]

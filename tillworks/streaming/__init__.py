"""Structured Streaming jobs. Each job resumes after a restart without losing or duplicating rows."""

from tillworks.streaming.loads import stream_csv_ingest, stream_fact_load
from tillworks.streaming.totals import (
    stream_customer_totals,
    stream_hourly_revenue,
    stream_monthly_metrics,
    stream_quality_monitor,
)
from tillworks.streaming.upgrades import stream_segment_upgrades

__all__ = [
    "stream_csv_ingest",
    "stream_customer_totals",
    "stream_fact_load",
    "stream_hourly_revenue",
    "stream_monthly_metrics",
    "stream_quality_monitor",
    "stream_segment_upgrades",
]

"""Raw feed jobs: CSV ingestion, profiling, cleaning and repair."""

from tillworks.feed.cleaning import (
    clean_retention,
    clean_transactions,
    load_constraint_rejects,
    rejected_lines,
)
from tillworks.feed.exports import (
    csv_encoding_audit,
    csv_extract,
    csv_file_check,
    csv_profile,
)
from tillworks.feed.profiling import (
    approx_feed_cardinality,
    approx_heavy_keys,
    feed_duplicate_lines,
    feed_profile,
    late_arrival_report,
)
from tillworks.feed.repair import rejected_lines_repair

__all__ = [
    "approx_feed_cardinality",
    "approx_heavy_keys",
    "clean_retention",
    "clean_transactions",
    "csv_encoding_audit",
    "csv_extract",
    "csv_file_check",
    "csv_profile",
    "feed_duplicate_lines",
    "feed_profile",
    "late_arrival_report",
    "load_constraint_rejects",
    "rejected_lines",
    "rejected_lines_repair",
]

"""End-to-end pipelines: warehouse loads and the report suite."""

from tillworks.plans.csv_loads import warehouse_build_from_csv, warehouse_load_from_csv
from tillworks.plans.database_export import warehouse_database_export
from tillworks.plans.loads import warehouse_load_incremental, warehouse_load_restartable
from tillworks.plans.report_suite import report_suite_timed_run

__all__ = [
    "report_suite_timed_run",
    "warehouse_build_from_csv",
    "warehouse_database_export",
    "warehouse_load_from_csv",
    "warehouse_load_incremental",
    "warehouse_load_restartable",
]

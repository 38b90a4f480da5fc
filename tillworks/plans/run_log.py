"""Persistent log of load runs. Each run's row commits atomically with its tables, keeping the two consistent."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY
from tillworks.operators.frames import create_literal_df
from tillworks.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG_TABLE = "load_runs"
SUCCEEDED, FAILED = "succeeded", "failed"

# Logged metrics: distinct dimension keys in the batch, how many were inserted, and the post-load warehouse state.
DIMENSION_LOAD_METRICS = ("customers_loaded", "products_loaded", "dates_loaded")
DIMENSION_INSERT_METRICS = ("customers_inserted", "products_inserted", "dates_inserted")
ROW_COUNT_METRICS = (
    "transaction_count",
    "customer_count",
    "product_count",
    "date_count",
)
FACT_VALIDATION_METRICS = (
    "negative_amounts",
    "total_revenue",
    "first_invoice",
    "last_invoice",
)

RUN_LOG_COLUMNS = {
    "run_id": "string",
    "job": "string",
    "batch_id": "bigint",
    "started_at": "timestamp_ntz",
    "seconds": "double",
    "status": "string",
    "failed_stage": "string",
    "error": "string",
    "files_refused": "bigint",
    "rows_extracted": "bigint",
    "rows_rejected": "bigint",
    "transactions_loaded": "bigint",
    "revenue_loaded": MONEY,
    **dict.fromkeys(
        [*DIMENSION_LOAD_METRICS, *DIMENSION_INSERT_METRICS, *ROW_COUNT_METRICS],
        "bigint",
    ),
    "month_count": "bigint",
    "negative_amounts": "bigint",
    "total_revenue": MONEY,
    "first_invoice": "timestamp_ntz",
    "last_invoice": "timestamp_ntz",
}


class LoadRun:
    """Tracks the current stage and collected metrics of a running load."""

    def __init__(self, warehouse: Warehouse, job: str, batch_id: int | None):
        self.warehouse = warehouse
        self.id = uuid4().hex
        self.stage = "start"
        self._began = time.monotonic()
        started_at = datetime.now(UTC).replace(tzinfo=None)
        self.figures: dict[str, Any] = {
            "run_id": self.id,
            "job": job,
            "batch_id": batch_id,
            "started_at": started_at,
        }

    def enter(self, stage: str) -> None:
        logger.info("%s %s: %s", self.figures["job"], self.id, stage)
        self.stage = stage

    def record(self, status: str, **details: str) -> None:
        """Append this run's row to the log."""
        entry = (
            self.figures
            | details
            | {"status": status, "seconds": round(time.monotonic() - self._began, 3)}
        )
        logger.info(
            ", ".join(
                f"{name}={value}" for name, value in entry.items() if value is not None
            )
        )
        self.warehouse.compact(RUN_LOG_TABLE)
        self.warehouse.append(
            RUN_LOG_TABLE,
            create_literal_df(self.warehouse.spark, [entry], RUN_LOG_COLUMNS),
        )

    def logged_row(self) -> DataFrame:
        return self.warehouse.read(RUN_LOG_TABLE).where(F.col("run_id") == self.id)


@contextmanager
def logged_run(
    warehouse: Warehouse, job: str, batch_id: int | None = None
) -> Iterator[LoadRun]:
    """Run a block as one transaction. On failure, roll back its changes, then log and re-raise the error."""
    run = LoadRun(warehouse, job, batch_id)
    try:
        with warehouse.transaction():
            yield run
            run.record(SUCCEEDED)
    except Exception as error:
        with warehouse.transaction():
            run.record(
                FAILED, failed_stage=run.stage, error=f"{type(error).__name__}: {error}"
            )
        raise


def get_completed_batches(warehouse: Warehouse) -> DataFrame:
    """Return the run log rows for successfully loaded batches."""
    warehouse.ensure(RUN_LOG_TABLE, columns=RUN_LOG_COLUMNS)
    return warehouse.read(RUN_LOG_TABLE).where(
        (F.col("status") == SUCCEEDED) & F.isnotnull("batch_id")
    )

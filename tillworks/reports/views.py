"""Ad hoc SQL on a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import day_name
from tillworks.schemas import CUSTOMERS_TABLE, DATES_TABLE, FACT_TABLE, PRODUCTS_TABLE
from tillworks.sources.warehouse import Warehouse
from tillworks.star.layout import read_partitioned_facts
from tillworks.star.monthly import get_current_monthly_metrics
from tillworks.streaming.totals import CUSTOMER_CHANGES_TABLE, customer_totals
from tillworks.streaming.upgrades import EVENTS_TABLE, standing_events

# Current-state views derived from the streaming changelog tables.
STREAMING_VIEWS = {
    "live_customer_totals": (CUSTOMER_CHANGES_TABLE, customer_totals),
    "standing_segment_upgrades": (EVENTS_TABLE, standing_events),
}


def create_views(warehouse: Warehouse) -> list[str]:
    """Register the current table snapshots as temporary views for ``spark.sql`` and return the view names.

    Each table is registered under its own name. In addition, ``transactions``, ``products`` and ``customers``
    expose analyst-facing column names, and ``mv_monthly_metrics`` is always up to date. Filters on the
    ``year`` or ``month`` of ``transactions`` use partition pruning.
    """
    analyst_views = {
        "transactions": (
            FACT_TABLE,
            {
                "transaction_date": F.col("invoice_date"),
                "day_of_week": day_name("invoice_date"),
            },
        ),
        "products": (PRODUCTS_TABLE, {"product_name": F.col("description")}),
        "customers": (CUSTOMERS_TABLE, {"total_spent": F.col("lifetime_value")}),
    }
    views = {table: warehouse.read(table) for table in warehouse.tables()}
    for name, (table, columns) in analyst_views.items():
        if table in views:
            views[name] = (
                read_partitioned_facts(warehouse)
                if table == FACT_TABLE
                else views[table]
            ).withColumns(columns)
    for name, (changelog_table, build_view) in STREAMING_VIEWS.items():
        if changelog_table in views:
            views[name] = build_view(views[changelog_table])
    if FACT_TABLE in views and DATES_TABLE in views:
        views["mv_monthly_metrics"] = get_current_monthly_metrics(warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_statement(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the warehouse tables registered as temporary views."""
    create_views(Warehouse(spark, source))
    return spark.sql(statement)

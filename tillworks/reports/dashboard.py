"""Tables that feed the dashboard tool."""

from collections.abc import Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import weekday_number
from tillworks.functions.money import growth_pct, money_sum, rounded_quotient
from tillworks.functions.segments import spend_segment
from tillworks.operators.frames import explode_records, repartition_by_keys
from tillworks.operators.joins import HotKeys, lookup_join
from tillworks.reports.business import aggregate_sales
from tillworks.schemas import CUSTOMERS_TABLE, DATES_TABLE, FACT_TABLE
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse
from tillworks.star.attributes import read_facts_with_country, with_category

UNKNOWN = "Unknown"

# The datasets that each dashboard page shows.
PAGES = {
    "executive_summary": (
        "headline",
        "monthly_trend",
        "top_products",
        "countries",
        "segments",
    ),
    "revenue_analysis": ("years", "quarters", "categories", "weekdays"),
}

_SALE_COLUMNS = (
    "transaction_id",
    "invoice_no",
    "invoice_date",
    "customer_id",
    "quantity",
    "total_amount",
)
_DATE_COLUMNS = ("year", "quarter", "month", "day_name", "is_weekend")

# Approximate maximum number of facts per task, to bound the memory used for distinct order and customer counts.
_FACTS_PER_TASK = 100_000


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact with its customer, product, category and date attributes, null where unmatched."""
    facts = warehouse.read(FACT_TABLE)
    segment = spend_segment(F.col("lifetime_value")).alias("customer_segment")
    dimensions = {
        "customer_id": warehouse.read(CUSTOMERS_TABLE).select(
            "customer_id", "country", segment
        ),
        "date_id": warehouse.read(DATES_TABLE).select("date_id", *_DATE_COLUMNS),
    }
    joined = facts
    hot_keys = HotKeys(facts, *dimensions, "product_id")
    for key, dimension in dimensions.items():
        joined = lookup_join(
            joined, dimension, key, spread_by="transaction_id", keys_from=hot_keys
        )
    denormalized = with_category(
        warehouse, joined, "stock_code", "description", hot_keys=hot_keys
    )
    return denormalized.withColumnRenamed("description", "product_name")


def dashboard_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ``dashboard_extract`` table with one denormalized row per fact."""
    extract = denormalize_facts(Warehouse(spark, source)).select(
        *_SALE_COLUMNS,
        "country",
        "customer_segment",
        "stock_code",
        "product_name",
        "category_name",
        *_DATE_COLUMNS,
    )
    return Warehouse.for_output(spark, target).publish("dashboard_extract", extract)


def compute_kpis(
    facts: DataFrame,
    attributes: Sequence[str],
    grouping_sets: Sequence[dict[str, Any]],
    stored_facts: DataFrame,
) -> DataFrame:
    """Compute transactions, exact distinct orders and customers, revenue and mean order value per grouping set.

    Each of ``grouping_sets`` assigns every fact to one group, with keys derived from the fact's ``attributes``.
    Facts are repartitioned by order and by customer, with a partition count that scales with ``stored_facts``.
    They are exploded per grouping set only after that, so those copies are never shuffled. Few facts share
    all attribute values, so only rows with hot order or customer keys are pre-aggregated.
    """
    id_columns = ["invoice_no", "customer_id"]
    group_keys = list(grouping_sets[0])
    hot_keys = HotKeys(stored_facts, *id_columns)
    is_hot = F.col("is_hot")
    measures = {"facts": 1, "total_amount": F.col("total_amount")}
    sums = [F.sum(name).alias(name) for name in measures]

    def build_record(key: str) -> dict[str, Any]:
        return dict.fromkeys([*id_columns, *measures]) | {
            key: F.col(key),
            "is_hot": hot_keys.is_hot(key),
        }

    records = facts.select(
        *attributes,
        explode_records(
            build_record("invoice_no"), build_record("customer_id") | measures
        ),
    )
    if hot_keys.found_any():
        hot_key_totals = (
            records.where(is_hot).groupBy(*attributes, *id_columns).agg(*sums)
        )
        records = records.where(~is_hot).drop("is_hot").unionByName(hot_key_totals)
    return (
        repartition_by_keys(
            records, *id_columns, at_least=stored_facts.count() // _FACTS_PER_TASK + 1
        )
        .select(explode_records(*grouping_sets), *id_columns, *measures)
        .groupBy(*group_keys, *id_columns)
        .agg(*sums)
        .groupBy(*group_keys)
        .agg(
            F.sum("facts").alias("transaction_count"),
            F.count("invoice_no").alias("total_orders"),
            F.count("customer_id").alias("unique_customers"),
            money_sum().alias("total_revenue"),
            rounded_quotient(money_sum(), F.count("invoice_no")).alias(
                "avg_order_value"
            ),
        )
    )


def revenue_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write KPIs for every combination of year, country and category, with all subtotals.

    The ``by_`` flags distinguish subtotals from null dimension values. Distinct counts are exact at every level.
    """
    warehouse = Warehouse(spark, source)
    facts = with_category(
        warehouse, read_facts_with_country(warehouse, "left")
    ).withColumn("year", F.year("invoice_date"))
    dims = {"by_year": "year", "by_country": "country", "by_category": "category_name"}
    masks = (
        dict(zip(dims, flags, strict=True))
        for flags in product([True, False], repeat=len(dims))
    )
    grouping_sets = [
        mask
        | {dim: F.when(F.lit(mask[flag]), F.col(dim)) for flag, dim in dims.items()}
        for mask in masks
    ]
    cube = compute_kpis(
        facts, list(dims.values()), grouping_sets, warehouse.read(FACT_TABLE)
    )
    return Warehouse.for_output(spark, target).publish("revenue_cube", cube)


def dashboard_page_datasets(
    spark: SparkSession, source: str, target: str | None = None, *, top_count: int = 10
) -> DataFrame:
    """Write the datasets for the executive summary and revenue analysis pages as one long-format table.

    Each row is one ``label`` of one ``dataset`` (see ``PAGES``), with its display ``position``, a common
    set of KPIs and its share of total revenue. Months, quarters and years also include year-over-year
    growth. Facts without a known customer, category or date are grouped under ``Unknown``, so every
    dataset except ``top_products`` reconciles with the ``headline`` totals.
    """
    warehouse = Warehouse(spark, source)
    facts = denormalize_facts(warehouse).withColumn(
        "best_seller", _best_seller_label(warehouse, top_count)
    )
    attributes = [
        "year",
        "quarter",
        "month",
        "day_name",
        "country",
        "customer_segment",
        "category_name",
        "best_seller",
    ]
    year = F.col("year").cast("string")
    labels = {
        "headline": F.lit("All sales"),
        "monthly_trend": F.concat(
            year, F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")
        ),
        "countries": F.col("country"),
        "segments": F.col("customer_segment"),
        "years": year,
        "quarters": F.concat(year, F.lit("-Q"), "quarter"),
        "categories": F.col("category_name"),
        "weekdays": F.col("day_name"),
    }
    grouping_sets = [
        {"dataset": name, "label": F.coalesce(label, F.lit(UNKNOWN))}
        for name, label in labels.items()
    ]
    grouping_sets.append({"dataset": "top_products", "label": F.col("best_seller")})
    kpis = compute_kpis(
        facts, attributes, grouping_sets, warehouse.read(FACT_TABLE)
    ).where(F.isnotnull("label"))
    with ScratchDir(spark) as scratch:
        return Warehouse.for_output(spark, target).publish(
            "dashboard_pages", _add_display_columns(scratch.stage(kpis))
        )


def _best_seller_label(warehouse: Warehouse, top_count: int) -> Column:
    """Return a code-and-name label for the top products by revenue, and null for all other products."""
    sales = aggregate_sales(
        warehouse.read(FACT_TABLE).dropna(subset=["product_id"]), "product_id"
    )
    best_seller_ids = [
        row.product_id
        for row in sales.orderBy(F.desc("total_amount"), "product_id").take(top_count)
    ]
    label = F.concat_ws(
        " ",
        F.coalesce("stock_code", F.col("product_id").cast("string")),
        "product_name",
    )
    return F.when(F.col("product_id").isin(best_seller_ids), label)


def _add_display_columns(kpis: DataFrame) -> DataFrame:
    """Add the page, display position, revenue share and year-over-year growth to each dataset row."""
    dataset = F.col("dataset")
    label = F.col("label")
    revenue = F.col("total_revenue")
    period = F.when(
        dataset.isin("monthly_trend", "quarters", "years") & (label != UNKNOWN), label
    )
    weekday = F.when(dataset == "weekdays", weekday_number(label))
    display_window = Window.partitionBy(dataset).orderBy(
        period.asc_nulls_last(), weekday.asc_nulls_last(), revenue.desc(), label
    )
    year, period_in_year = (
        F.split_part(period, F.lit("-"), F.lit(part)) for part in (1, 2)
    )
    yoy_window = (
        Window.partitionBy(dataset, period_in_year)
        .orderBy(year.try_cast("int"))
        .rangeBetween(-1, -1)
    )
    grand_total = (
        kpis.where(dataset == "headline").select(revenue.cast("double")).scalar()
    )
    return kpis.select(
        F.coalesce(
            *(F.when(dataset.isin(*names), page) for page, names in PAGES.items())
        ).alias("page"),
        dataset,
        F.row_number().over(display_window).alias("position"),
        *kpis.drop("dataset").columns,
        F.try_divide(revenue.cast("double"), grand_total).alias("revenue_share"),
        F.when(
            period.isNotNull(), growth_pct(revenue, F.max(revenue).over(yoy_window))
        ).alias("yoy_growth_pct"),
    )

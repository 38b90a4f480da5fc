"""Repair rejected lines using values from the line itself, its invoice and the product dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.cleaning import filter_valid_lines, deduplicate_lines
from tillworks.feed.rules import any_of, get_load_rules
from tillworks.functions.fields import parse_customer_id, sale_time, format_sale_time
from tillworks.functions.text import trim_whitespace
from tillworks.operators.joins import lookup_join
from tillworks.schemas import LINES_TABLE, PRODUCTS_TABLE, RAW_FIELDS
from tillworks.sources.scratch import stage
from tillworks.sources.warehouse import Warehouse

# Maps each repairable rule violation to the field it affects.
REPAIRABLE_FIELDS = {
    "bad_customer": "customer_id",
    "bad_date": "invoice_date",
    "null_description": "description",
}

# (pattern, replacement) pairs that rewrite alternative sale time formats as month-first.
YEAR_FIRST_REWRITE = (r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]", "$2/$3/$1 ")
DAY_FIRST_REWRITE = (r"\A([0-9]{1,2})/([0-9]{1,2})/", "$2/$1/")

# Trailing decimal point and zeros that spreadsheets append to integers.
ZERO_DECIMALS_PATTERN = r"\.0*\z"

_ARRIVAL_COLUMNS = ("batch_id", "received_at")


def rejected_lines_repair(spark: SparkSession, source: str) -> DataFrame:
    """Repair lines rejected only for an invalid customer ID, invalid sale time or missing description.

    Customer IDs are stripped of whitespace and a trailing ``.0``, falling back to the ID shared by all
    parseable lines of the invoice. Sale times are parsed as year-first, falling back to the invoice's
    unique sale time and then to day-first parsing. Descriptions come from the product dimension.

    Returns the lines that now pass validation, in the feed's schema plus a ``mended`` column listing the
    repaired fields. Guest sales are excluded because a missing customer is not an error. Repaired lines
    that duplicate a valid line in the feed are also excluded.
    """
    warehouse = Warehouse(spark, source)
    lines = warehouse.read(LINES_TABLE)
    rules = get_load_rules()
    has_repairable_error = any_of(rules[name] for name in REPAIRABLE_FIELDS)
    has_fatal_error = any_of(
        violated for name, violated in rules.items() if name not in REPAIRABLE_FIELDS
    )
    repairable_df = stage(
        deduplicate_lines(
            lines.where(has_repairable_error & ~has_fatal_error),
            carried=_ARRIVAL_COLUMNS,
        )
    )
    repairs = {
        field: F.when(rules[name], F.col(f"other_{field}")).otherwise(F.col(field))
        for name, field in REPAIRABLE_FIELDS.items()
    }
    repaired_fields = F.concat_ws(
        ",", *(F.when(rules[name], field) for name, field in REPAIRABLE_FIELDS.items())
    )
    repaired_df = stage(
        _with_replacement_values(warehouse, repairable_df).withColumns(
            repairs | {"mended": repaired_fields}
        )
    )
    loadable_df = deduplicate_lines(
        filter_valid_lines(repaired_df), carried=(*_ARRIVAL_COLUMNS, "mended")
    ).withColumn("sale", F.struct(*RAW_FIELDS))
    already_valid_df = (
        filter_valid_lines(lines)
        .select(*RAW_FIELDS)
        .distinct()
        .select(F.struct(*RAW_FIELDS).alias("sale"))
    )
    return loadable_df.join(already_valid_df, "sale", "left_anti").select(
        *lines.columns, "mended"
    )


def _with_replacement_values(
    warehouse: Warehouse, repairable_df: DataFrame
) -> DataFrame:
    """Add ``other_<field>`` with the best replacement for each repairable field, or null if there is none."""
    headers_df = (
        warehouse.read(LINES_TABLE)
        .select(
            "invoice_no",
            parse_customer_id().alias("customer"),
            sale_time().alias("time"),
        )
        .groupBy("invoice_no")
        .agg(
            _unique_value_or_null("customer").alias("agreed_customer"),
            _unique_value_or_null("time").alias("agreed_time"),
        )
    )
    descriptions_df = (
        warehouse.read(PRODUCTS_TABLE)
        .groupBy("stock_code")
        .agg(F.min("description").alias("other_description"))
    )
    with_header_df = lookup_join(
        repairable_df, headers_df, "invoice_no", spread_by="line_id"
    )
    cleaned_customer_id = parse_customer_id(
        F.regexp_replace(trim_whitespace("customer_id"), ZERO_DECIMALS_PATTERN, "")
    )
    date_rewrites = {"year_first": YEAR_FIRST_REWRITE, "day_first": DAY_FIRST_REWRITE}
    return (
        lookup_join(
            with_header_df,
            descriptions_df,
            "stock_code",
            spread_by="line_id",
            keys_from=repairable_df,
        )
        .withColumn(
            "other_customer_id",
            F.coalesce(cleaned_customer_id, "agreed_customer").cast("string"),
        )
        .withColumns(
            {
                name: F.regexp_replace(trim_whitespace("invoice_date"), *rule)
                for name, rule in date_rewrites.items()
            }
        )
        .withColumn(
            "sold_at",
            F.coalesce(sale_time("year_first"), "agreed_time", sale_time("day_first")),
        )
        .withColumn("other_invoice_date", format_sale_time(F.col("sold_at")))
    )


def _unique_value_or_null(column: str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))

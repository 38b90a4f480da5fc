"""Harmonize CSV deliveries with different schemas into a single typed feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.exports import validate_exports, stage_with_rejects
from tillworks.functions.fields import is_sale_time, sale_time, parse_year_first_time
from tillworks.operators.frames import alias_columns
from tillworks.operators.joins import lookup_join
from tillworks.schemas import RAW_TYPES
from tillworks.session import default_settings
from tillworks.sources.csv_exports import read_exports
from tillworks.sources.csv_fields import HEADER_NAMES, Dialect, Encoding
from tillworks.sources.scratch import ScratchDir
from tillworks.sources.warehouse import Warehouse

HARMONIZED_LINES = "harmonized_lines"
MONTH_FIRST = "month_first"
YEAR_FIRST = "year_first"

_DELIVERY_HEADER_NAMES = HEADER_NAMES | {"line_id": "LineId"}

# All text is written twice (after parsing and after casting), so stronger compression is worth the cost.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def harmonize_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: Encoding = "utf-8"
) -> DataFrame:
    """Load deliveries that differ in column order, extra columns and date format into ``harmonized_lines``.

    ``source`` contains one directory of CSV files per delivery, with a name ending in its batch_id. The eight raw
    fields and ``LineId`` are resolved from each file's header; other columns are ignored. A delivery's ``date_format``
    is ``year_first`` (``2024-04-09 08:05``) if that matches more of its records than ``month_first``. Timestamps
    in any other format and unparseable numbers become null. All other text is left unchanged.

    Files missing a required column go to ``refused_files``, and records that do not match their header to
    ``misshapen_records``.
    """
    warehouse = Warehouse.for_output(spark, target)
    with default_settings(spark, _COMPRESSION_CONF), ScratchDir(
        spark
    ) as scratch, warehouse.transaction():
        exports = read_exports(spark, [source], scratch, names=_DELIVERY_HEADER_NAMES)
        matches_header = F.isnull("misshapen")
        format_checks = {
            YEAR_FIRST: matches_header & parse_year_first_time().isNotNull(),
            MONTH_FIRST: matches_header & is_sale_time(),
        }
        validated = validate_exports(
            exports,
            scratch,
            Dialect(encoding, by_name=True),
            _DELIVERY_HEADER_NAMES,
            tallies=format_checks,
            digests=False,
        )
        files = scratch.stage(_with_delivery_metadata(validated.files_with_header()))

        columns = {
            "line_id": F.col("line_id").try_cast("bigint"),
            "batch_id": F.col("batch_id"),
            "date_format": F.col("date_format"),
            **{
                name: F.col(name).try_cast(data_type)
                for name, data_type in RAW_TYPES.items()
            },
            "invoice_date": F.when(
                F.col("date_format") == YEAR_FIRST, parse_year_first_time()
            ).otherwise(sale_time()),
        }
        lines = (
            validated.records_of(files)
            .where(matches_header)
            .select(*alias_columns(columns))
        )
        return stage_with_rejects(warehouse, HARMONIZED_LINES, lines, validated)


def _with_delivery_metadata(verdicts: DataFrame) -> DataFrame:
    """Return each file with its delivery's batch_id and date_format, inferring the format from the match counts."""
    files = verdicts.withColumn("delivery", F.regexp_extract("file_name", "(.*)/", 1))
    date_format = F.when(F.sum(YEAR_FIRST) > F.sum(MONTH_FIRST), YEAR_FIRST).otherwise(
        MONTH_FIRST
    )
    delivery_formats = files.groupBy("delivery").agg(date_format.alias("date_format"))
    batch_id = (
        F.regexp_extract("delivery", r"(?:(?<=[=/])-)?[0-9]+\z", 0)
        .try_cast("bigint")
        .alias("batch_id")
    )
    return lookup_join(files, delivery_formats, "delivery", spread_by="file_id").select(
        "file_id", batch_id, "date_format"
    )

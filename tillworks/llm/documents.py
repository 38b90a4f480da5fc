"""Helpers for reading documents and applying Arrow batch functions to their text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillworks
from tillworks.llm.arrays import flatten_bytes, iter_batch_slices, release_memory
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import ScratchDir

MAX_DOC_ID = 2**63 - 1

# Maximum bytes of text sent to a worker per batch. Also the batch size for operations that benefit from repeated words.
BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def read_table(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def precedence() -> Column:
    """Return the document sort key: ``doc_id``, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def map_texts(
    spark: SparkSession,
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to batches of whole texts, each about ``batch_bytes`` in size."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(
                flatten_bytes(columns[0])[1], batch_bytes
            ):
                yield batch_fn(*(column[row_slice] for column in columns))
            release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(), *extra_columns
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless the session already sets one.

    Spark's default limit suits short rows. Each batch is held off-heap twice, in the JVM and in Python.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later.

    If the package was submitted as an archive, Spark already distributes it.
    """
    sc = spark.sparkContext
    package_dir = Path(tillworks.__file__).parent
    if sc in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{ScratchDir(spark).new_location()}.zip"
    FileSystem(spark, zip_path).create(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _CONTEXTS_WITH_PACKAGE.add(sc)

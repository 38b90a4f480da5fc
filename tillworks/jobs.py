"""Registry of jobs by name. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks import (
    customers,
    feed,
    models,
    plans,
    products,
    quality,
    reports,
    star,
    streaming,
)

PACKAGES = (feed, star, plans, quality, reports, customers, products, models, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

"""Retail invoice analytics on Spark: raw feed cleaning, star schema maintenance and reporting."""

from tillworks.session import build_session
from tillworks.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

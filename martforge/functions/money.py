"""Exact money types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
TOTAL = "decimal(18,2)"


def to_money(col: Column | str) -> Column:
    """Round half away from zero to cents as ``decimal(12,2)``; too large a value fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY)


def to_total(col: Column | str) -> Column:
    """An order-level amount as ``decimal(18,2)``; overflow fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(TOTAL)

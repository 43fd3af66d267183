"""Declared tests over the built models, each returning failure counts.

A test never changes data; it counts offending rows (or values) so that the
whole test suite becomes one union of small aggregates that Spark runs in a
single job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECONCILIATION_TOLERANCE = Decimal("1.00")
# Statuses for which payments are not expected to match the order value.
UNRECONCILED_STATUSES = ["canceled", "unavailable"]


def not_null_failures(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL (one pass over the model)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures")) for c in columns]
    return counts.select(F.inline(F.array(*rows)))


def _compact(df: DataFrame, column: str) -> list[Column]:
    """Columns that tell the values of ``column`` apart: lower-case hex text as its bytes, half as long, other values as they are."""
    value = F.col(column)
    if dict(df.dtypes)[column] != "string":
        return [value]
    is_hex = F.lower(F.hex(F.unhex(value))).eqNullSafe(value)
    return [F.when(is_hex, F.unhex(value)).alias("_bytes"), F.when(~is_hex, value).alias("_text")]


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur in two or more rows."""
    dup = df.where(F.col(column).isNotNull()).groupBy(*_compact(df, column)).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures"
    )


def accepted_values_failures(df: DataFrame, model: str, column: str, allowed: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact comparison), with their sorted list."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)).select(column).distinct()
    return bad.agg(
        F.count(F.lit(1)).alias("failures"),
        F.array_sort(F.collect_list(column)).alias("bad_values"),
    ).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures", "bad_values")


def relationship_failures(
    child: DataFrame, model: str, column: str, parent: DataFrame, parent_model: str, parent_column: str | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent row (repeats counted).

    Child rows are first counted per value (combined map-side), so a value
    held by a large share of the rows reaches the anti-join as one row.
    """
    pcol = parent_column or column
    keys = parent.select(F.col(pcol).alias(column))
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_value.join(keys, on=column, how="left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(parent_model).alias("parent"), "failures"
    )


def accepted_range_failures(df: DataFrame, model: str, column: str, min_value, max_value=None) -> DataFrame:
    """Rows whose non-NULL value lies below ``min_value`` or above ``max_value`` (inclusive bounds)."""
    c = F.col(column)
    bad = c < F.lit(min_value)
    if max_value is not None:
        bad = bad | (c > F.lit(max_value))
    return df.agg(F.count_if(bad).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.col("failures").cast("long")
    )


def reconciliation_failure() -> Column:
    """True for a fact order (status known, not canceled or unavailable) whose item value
    and payments differ by more than 1.00."""
    diff = F.abs(F.col("order_value") - F.col("payment_value"))
    status = F.col("order_status")
    return status.isNotNull() & ~status.isin(*UNRECONCILED_STATUSES) & (diff > F.lit(RECONCILIATION_TOLERANCE))


def reconcile_order_payments(fact_orders: DataFrame) -> DataFrame:
    """Orders (status known and not canceled/unavailable) whose item value and payments differ by more than 1.00.

    No payment counts as 0 (the fact already defaults it); a gap of exactly
    1.00 passes.
    """
    diff = F.abs(F.col("order_value") - F.col("payment_value"))
    return fact_orders.where(reconciliation_failure()).select(
        "order_id", "order_value", "payment_value", diff.cast("decimal(18,2)").alias("diff")
    )

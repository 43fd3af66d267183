"""Keep a table holding the latest landed version of each order.

The landing table is append-only: a re-sent order lands again under the same
id.  Merging batches into a keyed table leaves one row per order, the one with
the newest load stamp.  The table is split by purchase month, so a daily batch
of recent orders rewrites a few months and not the whole history.  Applying a
batch twice, or rows in any split, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import landing_schema
from martforge.session import job_folder
from martforge.sources.tables import KeyedTable


def latest_versions(rows: DataFrame, key: str = "order_id", order_by: str = "_loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``.

    ``max_by`` over a struct is a partial aggregate, so each task reduces its
    rows per key before the shuffle.
    """
    cols = rows.columns
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), order_by).alias("_latest")).select(*[F.col("_latest")[c].alias(c) for c in cols])


def month_partition(column: str) -> Column:
    """Partition value: the month of ``column`` as 'yyyy-MM' (NULL stays NULL)."""
    return F.date_format(F.col(column), "yyyy-MM")


def latest_orders(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, landing_schema("orders"), "order_id", month_partition("order_purchase_timestamp"))


def merge_latest(table: KeyedTable, batch: DataFrame, order_by: str = "_loaded_at") -> list[str]:
    """Fold ``batch`` in; returns the partitions that were rewritten."""
    # Read several times below, so the reduced batch and what it meets are written once.
    path = job_folder(table.spark, "latest-versions")
    batch = batch.where(F.col(table.key).isNotNull())
    latest_versions(batch.unionByName(table.rows_of(batch)), table.key, order_by).write.parquet(path)
    latest = table.spark.read.schema(table.schema).parquet(path)
    return table.change(latest, latest)

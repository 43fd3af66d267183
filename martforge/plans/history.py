"""Keep every version of each order with the time it was valid.

The landing table holds a row for every time an order came.  The history holds
one for every time it changed, so a report can be rerun as of an earlier day:
``valid_from <= t AND (valid_to IS NULL OR t < valid_to)`` picks one version of
each order that had landed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.plans.upsert import month_partition
from martforge.schemas import LANDING_SCHEMAS, LOADED_AT
from martforge.session import job_folder
from martforge.sources.tables import KeyedTable

COLUMNS = LANDING_SCHEMAS["orders"].fieldNames()
HISTORY_SCHEMA = T.StructType([
    *LANDING_SCHEMAS["orders"], T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])


def versions(landed: DataFrame) -> DataFrame:
    """The versions of each order in landed rows; a row equal to the one before it begins none."""
    by_time = Window.partitionBy("order_id").orderBy(LOADED_AT)
    now = F.struct(*COLUMNS)
    begun = landed.withColumn("before", F.lag(now).over(by_time)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    until = F.lead(LOADED_AT).over(by_time)
    return begun.select(*COLUMNS, F.col(LOADED_AT).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def orders_history(spark: SparkSession, path: str) -> KeyedTable:
    """The stored history at ``path``, split by purchase month."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, "order_id", month_partition("order_purchase_timestamp"))


def add_to_history(history: KeyedTable, load: DataFrame) -> None:
    """Add landed rows, closing the versions that they replace.

    Loads come in the order of their stamps.  One that is added again changes
    nothing.  Only the purchase months of orders in the load are rewritten.
    """
    load = load.where(F.col("order_id").isNotNull()).select(*COLUMNS, LOADED_AT)
    known = history.rows_of(load).withColumnRenamed("valid_from", LOADED_AT).select(*load.columns)
    path = job_folder(history.spark, "order-versions")
    versions(known.unionByName(load)).write.parquet(path)
    new = history.spark.read.schema(HISTORY_SCHEMA).parquet(path)
    history.change(new, new)

"""Bring the stored order fact up to date without building it anew.

A fact row depends only on rows of its own order and on the order's customer.
So it is enough to work out the facts of orders that got new rows: their landing
rows are picked by order id, the usual model runs over them, and the result
replaces what the stored table holds of these orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.models import LandingTables, StarSchema
from martforge.plans.upsert import month_partition
from martforge.session import job_folder
from martforge.sources.tables import KeyedTable


class OfOrders:
    """Landing tables with only the rows of some orders; tables without order ids stay whole."""

    def __init__(self, landing: LandingTables, order_ids: DataFrame):
        self.landing, self.order_ids = landing, order_ids

    def table(self, table: str) -> DataFrame:
        rows = self.landing.table(table)
        return rows.join(self.order_ids, "order_id", "left_semi") if "order_id" in rows.columns else rows


def stored_order_fact(spark: SparkSession, path: str, landing: LandingTables) -> KeyedTable:
    """The order fact at ``path``, split by purchase month, whether or not it has been built."""
    schema = StarSchema(spark, landing).fact_orders.schema
    return KeyedTable(spark, path, schema, "order_id", month_partition("order_purchase_ts"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_order_fact(fact: KeyedTable, landing: LandingTables, order_ids: DataFrame) -> DataFrame:
    """Make ``fact`` what a full build over ``landing`` gives; return its changes.

    ``order_ids`` names every order that got, changed or lost landing rows since
    ``fact`` was last right, or whose customer did; naming more does no harm.
    A row of the result is one that only the new table holds (``change`` is
    'added') or only the old one ('removed'), as often as the counts differ.

    The changes are stored before the table is touched.  A refresh that stops
    halfway is put right by running it again.
    """
    order_ids = _kept(order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct(), "refreshed-orders")
    new = _kept(StarSchema(fact.spark, OfOrders(landing, order_ids)).fact_orders, "refreshed-facts")
    old = fact.rows_of(order_ids)
    changes = new.exceptAll(old).withColumn("change", F.lit("added")).unionByName(old.exceptAll(new).withColumn("change", F.lit("removed")))
    changes = _kept(changes.select("change", *new.columns), "fact-changes")
    touched = changes.select("order_id").distinct()
    fact.change(touched, new.join(touched, "order_id", "left_semi"))
    return changes

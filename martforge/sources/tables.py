"""Warehouse tables: plain Parquet folders that Spark writes and commits.

* A ``Folder`` is replaced whole or added to.
* A ``LandingTable`` is split by load.  A load writes its own partition with
  dynamic overwrite: Spark puts the files aside and moves them in when the job
  is done, so a load that stops leaves the table as it was, and one that runs
  again replaces what it landed before.
* A ``KeyedTable`` is split by a column worked out from each row.  Changing the
  rows of some keys rewrites only the partitions that hold or get one.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.files import FileSystem

HISTORY, LOAD = "_history", "_load"
PART = "_part"
#: Hex ids and keys fill most of the tables; Spark's default codec can't shorten them.
CODEC = "zstd"

_appending = threading.Lock()  # Spark can't commit two appends to one folder at a time


def _put(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path, compression=CODEC)


class Folder:
    """One Parquet table; ``schema`` is needed to read it before it was ever written."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, base: DataFrame | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.base = base  # rows from elsewhere that come before the table's own
        self.fs = FileSystem(spark)

    def exists(self) -> bool:
        return self.base is not None or self.fs.exists(self.path)

    def read(self) -> DataFrame:
        return self._with_base(self._own(self.path) if self.fs.exists(self.path) else None)

    def _own(self, path: str) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def _with_base(self, own: DataFrame | None) -> DataFrame:
        if self.base is None:
            return own if own is not None else self.spark.createDataFrame([], self.schema)
        base = self.base.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return base if own is None else base.unionByName(own)

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path, compression=CODEC)

    def append(self, df: DataFrame) -> None:
        with _appending:
            df.write.mode("append").parquet(self.path, compression=CODEC)


class LandingTable(Folder):
    """A landing table: loads of the newest history, after those of ``base`` if there has been none.

    A load that brings all history anew starts a history of its own under a
    higher number.  Older ones stay for readers that still use them, until
    whoever owns the storage removes their folders.
    """

    def newest_history(self) -> int:
        """0 if every load so far has added to what was there."""
        return max([0, *(int(d.partition("=")[2]) for d in self.fs.list_dirs(self.path) if d.startswith(f"{HISTORY}="))])

    def read(self) -> DataFrame:
        newest = self.newest_history()
        path = f"{self.path}/{HISTORY}={newest}"
        own = self._own(path) if self.fs.exists(path) else None
        return own if newest else self._with_base(own)

    def land(self, df: DataFrame, load: str, history: int | None = None) -> None:
        """Write one load; with ``history``, as the first of that history."""
        number = self.newest_history() if history is None else history
        _put(df.withColumns({HISTORY: F.lit(number), LOAD: F.lit(load)}), self.path, [HISTORY, LOAD])

    def amend(self, df: DataFrame, key: str, load: str) -> None:
        """Land ``df``, whose keys are unique and never null: a row takes the place of the stored one with its key, others form ``load``.

        Only loads that hold a replaced row are rewritten, all in one write.
        Rows of ``base`` can't be replaced.
        """
        number = self.newest_history()
        path = f"{self.path}/{HISTORY}={number}"
        names = self.schema.fieldNames()
        if not self.fs.exists(path):
            return self.land(df, load)
        stored = self.spark.read.schema(T.StructType([*self.schema, T.StructField(LOAD, T.StringType())])).parquet(path)
        places = stored.join(df.select(key), key, "left_semi").groupBy(key).agg(F.min(LOAD).alias(LOAD))
        placed = df.join(places, key, "left").withColumn(LOAD, F.coalesce(LOAD, F.lit(load))).select(*names, LOAD)
        touched = [r[0] for r in placed.select(LOAD).distinct().collect()]  # loads, not rows
        kept = stored.where(F.col(LOAD).isin(touched)).join(df.select(key), key, "left_anti").select(*names, LOAD)
        _put(kept.unionByName(placed).withColumn(HISTORY, F.lit(number)), self.path, [HISTORY, LOAD])

    def empty(self, history: int) -> None:
        """Start a history without rows, for which Spark would write no partition."""
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/{HISTORY}={history}/{LOAD}=none")


class KeyedTable:
    """A table whose rows are changed by key, split by ``partition_of``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, partition_of: Column):
        self.spark, self.path, self.schema, self.key, self.partition_of = spark, path.rstrip("/"), schema, key, partition_of
        self.fs = FileSystem(spark)

    def _stored(self) -> DataFrame:
        if not self.fs.exists(self.path):
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField(PART, T.StringType())]))
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField(PART, T.StringType())])).parquet(self.path)
        return rows.where(F.col(self.key).isNotNull())

    def read(self) -> DataFrame:
        return self._stored().drop(PART)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The stored rows of ``keys``: only the key column is read of the others' partitions."""
        return self._stored().join(keys.select(self.key).distinct(), self.key, "left_semi").select(*self.schema.fieldNames())

    def change(self, keys: DataFrame, rows: DataFrame) -> list[str]:
        """Make ``rows`` all that the table holds of ``keys``; return the partitions that were rewritten.

        Both are read several times.  A run that is repeated ends in the same table.
        """
        keys = keys.select(self.key).distinct()
        rows = rows.select(*self.schema.fieldNames()).withColumn(PART, F.coalesce(self.partition_of, F.lit("none")))
        held = self._stored().join(keys, self.key, "left_semi")
        touched = sorted(r[0] for r in rows.select(PART).union(held.select(PART)).distinct().collect())
        kept = self._stored().where(F.col(PART).isin(touched)).join(keys, self.key, "left_anti")
        # Spark leaves a partition alone that gets no rows.  A row without key, which no reader sees, makes it rewrite each.
        marks = self.spark.createDataFrame([(p,) for p in touched], f"{PART} string")
        new = kept.unionByName(rows).unionByName(marks, allowMissingColumns=True)
        _put(new.hint("rebalance", PART), self.path, [PART])
        return touched

"""The warehouse: landing (raw), control (meta) and mart tables under one root folder.

``raw`` holds the nine landing tables, ``meta`` the watermark state, load audit
log and check results, ``marts`` the dimensions and facts.  All are plain
Parquet (see ``martforge.sources.tables``).  Staging and intermediate models
are never stored; they are views.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.schemas import (
    AUDIT_SCHEMA,
    DQ_LOG_SCHEMA,
    LANDING_SCHEMAS,
    WATERMARK_SCHEMA,
    landing_schema,
)
from martforge.sources.landing import LandingZone
from martforge.sources.tables import HISTORY, Folder, LandingTable


class Warehouse:
    """Raw, meta and mart tables under one root folder.

    With ``base``, the landing tables and the audit log go on from that export:
    its files are read in place, and loads land beside them.
    """

    def __init__(self, spark: SparkSession, root: str, base: LandingZone | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._next_id: dict[str, int] = {}
        self._id_lock = threading.Lock()

    # raw layer -----------------------------------------------------------------
    def raw_table(self, table: str) -> LandingTable:
        base = self.base.table(table) if self.base else None
        return LandingTable(self.spark, f"{self.root}/raw/{table}", landing_schema(table), base)

    def table(self, table: str) -> DataFrame:
        """The current landing table (empty when never loaded)."""
        return self.raw_table(table).read()

    def relation(self, table: str) -> str:
        """The landing table in a FROM clause, at whatever was loaded last when the query runs."""
        if self.base:
            raise ValueError("a warehouse that goes on from an export has no single relation for a landing table")
        files = f"parquet.`{self.root}/raw/{table}`"
        return f"(SELECT {', '.join(landing_schema(table).fieldNames())} FROM {files} WHERE {HISTORY} = (SELECT max({HISTORY}) FROM {files}))"

    def quarantine(self, table: str) -> LandingTable:
        """Source rows that a load has set aside, with when they arrived and the checks they failed."""
        extra = [T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("failed_checks", T.StringType())]
        return LandingTable(self.spark, f"{self.root}/quarantine/{table}", T.StructType([*LANDING_SCHEMAS[table], *extra]))

    # meta layer ------------------------------------------------------------------
    def meta(self, name: str, schema: T.StructType | None = None, base: DataFrame | None = None) -> Folder:
        return Folder(self.spark, f"{self.root}/meta/{name}", schema, base)

    @property
    def watermarks(self) -> Folder:
        return self.meta("load_watermarks", WATERMARK_SCHEMA)

    @property
    def audit_log(self) -> Folder:
        return self.meta("load_audit_log", AUDIT_SCHEMA, self.base.raw("load_audit_log") if self.base else None)

    @property
    def dq_results(self) -> Folder:
        return self.meta("data_quality_results", DQ_LOG_SCHEMA)

    # marts -------------------------------------------------------------------------
    def mart(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/marts/{name}")

    def take_ids(self, table: Folder, n: int) -> int:
        """Reserve ``n`` consecutive ids of an id-keyed control table; return the first.

        Ids continue from the stored maximum, which is read once per
        warehouse object (one writer at a time, as for any serial column).
        """
        with self._id_lock:
            if table.path not in self._next_id:
                top = table.read().agg(F.max("id")).first()[0] if table.exists() else None
                self._next_id[table.path] = int(top or 0) + 1
            first = self._next_id[table.path]
            self._next_id[table.path] = first + n
            return first

"""Shared fixtures: a local Spark session, landing tables built from small rows,
and a DuckDB connection over an exported landing zone."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from martforge.schemas import LANDING_SCHEMAS, landing_schema
from martforge.session import configure

LOAD_TIME = dt.datetime(2026, 1, 1, 3, 0)


def data_dir(scale: str) -> str:
    """A folder of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    configure(session)
    yield session


class Landing:
    """Landing tables built in memory for a test."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.tables = {name: make_landing(spark, name, rows) for name, rows in tables.items()}

    def table(self, name):
        if name not in self.tables:
            self.tables[name] = make_landing(self.spark, name, [])
        return self.tables[name]


def make_landing(spark, table: str, rows: list[dict]):
    """Rows (dicts, missing columns NULL) as landing table ``table`` with a load stamp."""
    schema = landing_schema(table)
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("_loaded_at", LOAD_TIME)
        data.append(tuple(_coerce(r.get(f.name), f.dataType.simpleString()) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def make_source(spark, table: str, rows: list[dict]):
    """Rows as a source batch of ``table`` (no load stamp)."""
    return make_landing(spark, table, rows).drop("_loaded_at")


def _coerce(v, type_name: str):
    if v is None:
        return None
    if type_name.startswith("decimal"):
        return decimal.Decimal(str(v))
    if type_name == "timestamp_ntz" and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.000001")))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def _plain(value):
    """A value with floats left out, for ordering rows before a tolerant comparison."""
    if isinstance(value, float):
        return None
    return normalise(value)


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in (_plain(x) for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return normalise(a) == normalise(b)


def same_rows(got, expected) -> bool:
    """Equal as multisets, doubles compared with a relative tolerance of 1e-9."""
    got, expected = [tuple(r) for r in got], [tuple(r) for r in expected]
    if len(got) != len(expected):
        return False
    if as_multiset(got) == as_multiset(expected):
        return True
    pairs = zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key))
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in pairs)


def duckdb_over(folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


__all__ = ["LANDING_SCHEMAS", "Landing", "as_multiset", "data_dir", "duckdb_over", "make_landing", "make_source"]

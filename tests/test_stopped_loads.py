"""Loads that fail, stop or start anew end like uninterrupted ones, or with an error and an unmoved watermark."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.plans import loading
from martforge.plans.warehouse import Warehouse
from martforge.session import shared_dir
from martforge.sources.tables import LandingTable
from martforge.streaming.orders_stream import ingest_order_files
from tests.conftest import make_source

NOW = "2026-01-02 06:00:00"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def orders(spark, days):
    rows = [{"order_id": f"o{d}", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": f"2023-01-{d:02d} 00:00:00"} for d in days]
    return make_source(spark, "orders", rows)


def landed(wh):
    return sorted(r["order_id"] for r in wh.table("orders").collect())


def watermark(wh):
    return loading.current_watermark(wh)["last_watermark_value"]


def test_backfill_stopped_after_publishing(spark, wh):
    loading.load_orders_incremental(wh, orders(spark, [1]), NOW)
    loading.load_orders_incremental(wh, orders(spark, [1, 2, 3]), NOW, full_refresh=True, stop_after_append=True)
    again = loading.load_orders_incremental(wh, orders(spark, [1, 2, 3, 4]), NOW)
    assert landed(wh) == ["o1", "o2", "o3", "o4"]
    assert again.rows_loaded == 1 and watermark(wh) == dt.datetime(2023, 1, 4)


def test_resumed_load_takes_what_the_source_has_gained(spark, wh):
    loading.load_orders_incremental(wh, orders(spark, [1, 2]), NOW, stop_after_append=True)
    again = loading.load_orders_incremental(wh, orders(spark, [1, 2, 3]), NOW)
    assert landed(wh) == ["o1", "o2", "o3"]
    assert (again.status, again.rows_loaded, again.watermark_after) == ("success", 3, dt.datetime(2023, 1, 3))
    assert watermark(wh) == dt.datetime(2023, 1, 3)
    assert loading.load_orders_incremental(wh, orders(spark, [1, 2, 3]), NOW).rows_loaded == 0


def test_failed_publish_leaves_the_watermark(spark, wh, monkeypatch):
    loading.load_orders_incremental(wh, orders(spark, [1]), NOW)

    def broken(*_, **__):
        raise OSError("no space left")

    with monkeypatch.context() as m:
        m.setattr(LandingTable, "land", broken)
        with pytest.raises(OSError, match="no space"):
            loading.load_orders_incremental(wh, orders(spark, [1, 2]), NOW)
    assert landed(wh) == ["o1"] and watermark(wh) == dt.datetime(2023, 1, 1)
    loading.load_orders_incremental(wh, orders(spark, [1, 2]), NOW)
    assert landed(wh) == ["o1", "o2"]


def test_one_broken_source_fails_alone(spark, wh):
    def unreadable():
        raise ValueError("bad header")

    sources = {
        "orders": orders(spark, [1]).withColumn("surprise", F.lit(1)), "sellers": make_source(spark, "sellers", [{"seller_id": "s"}]),
        "customers": unreadable, "products": make_source(spark, "products", [{"product_id": "p"}]),
    }
    outcomes, failed = loading.load_all(wh, sources, NOW)
    assert failed
    assert {o.source_table: o.status for o in outcomes} == {"raw.orders": "failed", "raw.customers": "failed", "raw.products": "success", "raw.sellers": "success"}
    audit = {r["source_table"]: r for r in wh.audit_log.read().collect()}
    assert len(audit) == 4 and "surprise" in audit["raw.orders"]["error_message"] and "bad header" in audit["raw.customers"]["error_message"]
    assert sorted(r["id"] for r in audit.values()) == [1, 2, 3, 4]


def test_two_streams_into_one_table(spark, wh, tmp_path):
    for name, day in (("a", 1), ("b", 2)):
        orders(spark, [day]).write.parquet(str(tmp_path / name))
    for _ in range(2):  # the second round restarts both
        for name in ("a", "b"):
            ingest_order_files(spark, str(tmp_path / name), wh, str(tmp_path / f"checkpoint-{name}"))
    assert landed(wh) == ["o1", "o2"]


def test_a_load_that_dies_midway_leaves_its_table(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    table = LandingTable(spark, str(tmp_path / "t"), schema)
    table.land(spark.createDataFrame([(1,), (2,)], schema), "all", history=1)
    dying = spark.range(50_000).select(F.when(F.col("id") < 49_999, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("int").alias("x"))
    with pytest.raises(Exception, match="lost"):
        table.land(dying, "all", history=1)
    assert sorted(r.x for r in table.read().collect()) == [1, 2]


def test_a_load_touches_no_other_loads_files(spark, tmp_path):
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    table = LandingTable(spark, str(tmp_path / "t"), schema)
    for k in range(4):
        before = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("part-*")}
        table.land(spark.createDataFrame([(k,)], schema), f"batch-{k}")
        assert before.items() <= {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("part-*")}.items()
    assert sorted(r.x for r in table.read().collect()) == [0, 1, 2, 3]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None)))

"""Load sequences in fresh warehouse folders: first load, rerun, failed gate,
backfill, interrupted run, and the tables underneath."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge.plans import loading
from martforge.plans.warehouse import Warehouse
from martforge.schemas import SPECS_BY_TABLE
from martforge.sources.conform import UnknownColumnError, conform
from martforge.sources.tables import Folder, LandingTable
from tests.conftest import make_source

NOW = "2026-01-02 06:00:00"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def orders(spark, rows):
    base = {"customer_id": "c", "order_status": "delivered"}
    return make_source(spark, "orders", [{**base, **r} for r in rows])


def test_tables_replace_append_and_land(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "x int")

    def held(table):
        return sorted(r["x"] for r in table.read().collect())

    log = Folder(spark, str(tmp_path / "log"), rows().schema, base=rows(0))
    assert held(log) == [0]
    log.append(rows(1, 2))
    log.append(rows(2))
    assert held(log) == [0, 1, 2, 2]
    t = LandingTable(spark, str(tmp_path / "t"), rows().schema, base=rows(7))
    t.land(rows(1, 2), "a")
    t.land(rows(3), "b")
    t.land(rows(4), "b")
    assert held(t) == [1, 2, 4, 7]
    t.land(rows(9), "c", history=3)
    assert held(t) == [9]
    t.land(rows(10), "d")
    assert held(t) == [9, 10]
    t.empty(4)
    assert held(t) == []


def test_full_refresh_replaces_and_failed_gate_keeps_old(spark, wh):
    spec = SPECS_BY_TABLE["sellers"]
    first = loading.load_full_refresh(wh, spec, make_source(spark, "sellers", [{"seller_id": "s1"}, {"seller_id": "s2"}]), NOW)
    assert (first.status, first.rows_loaded) == ("success", 2)
    assert wh.table("sellers").where(F.col("_loaded_at") == dt.datetime(2026, 1, 2, 6)).count() == 2
    header_only = make_source(spark, "sellers", [])
    bad = loading.load_full_refresh(wh, spec, header_only, "2026-01-03 06:00:00")
    assert (bad.status, bad.rows_extracted, bad.rows_loaded, bad.rows_rejected) == ("failed", 0, 0, 1)
    assert wh.table("sellers").count() == 2
    assert loading.load_full_refresh(wh, spec, None, NOW) is None
    audit = wh.audit_log.read().orderBy("id").collect()
    assert [(a["id"], a["source_table"], a["status"]) for a in audit] == [(1, "raw.sellers", "success"), (2, "raw.sellers", "failed")]
    assert wh.dq_results.read().count() == 6


def test_incremental_sequence(spark, wh):
    rows = [
        {"order_id": "a", "order_purchase_timestamp": "2023-01-01 00:00:00"},
        {"order_id": "b", "order_purchase_timestamp": "2023-01-02 00:00:00"},
    ]
    first = loading.load_orders_incremental(wh, orders(spark, rows), NOW)
    assert (first.status, first.rows_loaded, first.watermark_after) == ("success", 2, dt.datetime(2023, 1, 2))
    again = loading.load_orders_incremental(wh, orders(spark, rows), "2026-01-03 06:00:00")
    assert (again.status, again.rows_extracted, again.watermark_after) == ("success", 0, dt.datetime(2023, 1, 2))
    state = loading.current_watermark(wh)
    assert state["last_run_row_count"] == 2 and state["last_run_at"] == dt.datetime(2026, 1, 2, 6)
    more = rows + [
        {"order_id": "a", "order_purchase_timestamp": "2023-01-05 00:00:00", "order_status": "shipped"},
        {"order_id": "c", "order_purchase_timestamp": "2023-01-02 00:00:00"},
        {"order_id": "d", "order_purchase_timestamp": None},
    ]
    third = loading.load_orders_incremental(wh, orders(spark, more), "2026-01-04 06:00:00")
    # The re-sent order lands again; the row at the watermark and the NULL time never load.
    assert (third.rows_extracted, third.rows_loaded) == (1, 1)
    assert wh.table("orders").groupBy("order_id").count().where("count > 1").count() == 1


def test_incremental_gate_rejects_whole_batch(spark, wh):
    rows = [
        {"order_id": "a", "order_purchase_timestamp": "2023-01-01 00:00:00", "order_status": "Delivered"},
        {"order_id": "b", "order_purchase_timestamp": "2023-01-02 00:00:00"},
    ]
    out = loading.load_orders_incremental(wh, orders(spark, rows), NOW)
    assert (out.status, out.rows_loaded, out.rows_rejected) == ("failed", 0, 1)
    assert out.error_message.startswith("accepted_values:order_status: 1 rows with order_status outside")
    assert wh.table("orders").count() == 0
    assert loading.current_watermark(wh)["last_watermark_value"] == dt.datetime(1970, 1, 1)


def test_backfill_rejects_null_time_and_resets_watermark(spark, wh):
    rows = [{"order_id": "a", "order_purchase_timestamp": "2023-01-01 00:00:00"}, {"order_id": "b", "order_purchase_timestamp": None}]
    bad = loading.load_orders_incremental(wh, orders(spark, rows), NOW, full_refresh=True)
    assert (bad.status, bad.rows_rejected) == ("failed", 1)
    good = loading.load_orders_incremental(wh, orders(spark, rows[:1]), NOW, full_refresh=True)
    assert (good.status, good.watermark_after) == ("success", dt.datetime(2023, 1, 1))
    empty = loading.load_orders_incremental(wh, orders(spark, []), "2026-01-03 06:00:00", full_refresh=True)
    assert empty.status == "success" and wh.table("orders").count() == 0
    assert loading.current_watermark(wh)["last_watermark_value"] == dt.datetime(2023, 1, 1)


def test_interrupted_load_lands_once(spark, tmp_path):
    rows = [{"order_id": f"o{i}", "order_purchase_timestamp": f"2023-01-0{i + 1} 00:00:00"} for i in range(4)]
    src = orders(spark, rows)
    interrupted = Warehouse(spark, str(tmp_path / "a"))
    assert loading.load_orders_incremental(interrupted, src, NOW, stop_after_append=True) is None
    assert interrupted.table("orders").count() == 4
    assert loading.current_watermark(interrupted)["last_watermark_value"] == dt.datetime(1970, 1, 1)
    resumed = loading.load_orders_incremental(interrupted, src, NOW)
    clean = Warehouse(spark, str(tmp_path / "b"))
    once = loading.load_orders_incremental(clean, src, NOW)
    assert interrupted.table("orders").drop("_loaded_at").exceptAll(clean.table("orders").drop("_loaded_at")).count() == 0
    assert interrupted.table("orders").count() == 4
    assert resumed.watermark_after == once.watermark_after == dt.datetime(2023, 1, 4)
    assert interrupted.audit_log.read().count() == 1


def test_load_all_continues_after_a_failure(spark, wh):
    sources = {
        "orders": orders(spark, [{"order_id": "a", "order_purchase_timestamp": "2023-01-01 00:00:00"}]),
        "customers": make_source(spark, "customers", [{"customer_id": "c"}, {"customer_id": "c"}]),
        "sellers": make_source(spark, "sellers", [{"seller_id": "s"}]),
    }
    outcomes, failed = loading.load_all(wh, sources, NOW)
    assert failed is True
    assert [(o.source_table, o.status) for o in outcomes] == [
        ("raw.orders", "success"), ("raw.customers", "failed"), ("raw.sellers", "success"),
    ]


def test_conform_by_name(spark):
    batch = make_source(spark, "order_payments", [{"order_id": "o", "payment_value": "1.5", "payment_type": " x "}])
    reordered = batch.drop("payment_installments").select("payment_value", "payment_type", "order_id")
    out = conform(reordered, "order_payments").first()
    assert out["payment_installments"] is None and out["payment_type"] == " x "
    with pytest.raises(UnknownColumnError):
        conform(batch.withColumn("surprise", F.lit(1)), "order_payments")


def test_replay_job_advances_state(spark):
    from martforge.plans import jobs
    from tests.conftest import data_dir

    runs = jobs.daily_incremental_replay(spark, data_dir("sf0.001"))
    last = runs.where("status = 'success' AND rows_loaded > 0").orderBy(F.desc("run_at")).first()
    wh_root = runs.inputFiles()[0].split("/meta/")[0]
    state = loading.current_watermark(Warehouse(spark, wh_root))
    assert state["last_watermark_value"] == last["watermark_after"]
    assert state["last_run_at"] == last["run_at"]


def test_dq_suite_job_logs_every_result(spark):
    from martforge.plans import jobs
    from tests.conftest import data_dir

    results = jobs.dq_suite(spark, data_dir("sf0.001"))
    assert results.count() == 27


def test_missing_source_column_is_reported_as_missing(spark, wh):
    src = make_source(spark, "order_items", [{"order_id": "o", "order_item_id": "1", "product_id": "p"}] * 2).drop("product_id")
    out = loading.load_full_refresh(wh, SPECS_BY_TABLE["order_items"], src, NOW)
    assert out.status == "failed"
    assert "not_null:product_id: column product_id missing" in out.error_message
    assert out.rows_rejected == 2 + 1
    assert not wh.raw_table("order_items").exists()

"""A reload of order history that sets bad rows aside."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from martforge.plans import loading
from martforge.plans.warehouse import Warehouse
from martforge.schemas import LANDING_SCHEMAS
from tests.conftest import make_landing

NOW = "2026-01-02 06:00:00"
COLUMNS = LANDING_SCHEMAS["orders"].fieldNames()


def row(order, day, **other):
    return {"order_id": order, "customer_id": "c", "order_status": "created", "order_purchase_timestamp": f"2025-01-{day:02d} 00:00:00",
            "_loaded_at": dt.datetime(2025, 2, day)} | other


ROWS = [
    row("a", 1), row("a", 3), row("a", 4, order_status="Created "),  # the newest row of all is bad, so an older one lands
    row("b", 2), row("b", 2),  # the same row twice
    row(None, 5, customer_id=None, order_purchase_timestamp=None, order_status="?"), row("c", 6, customer_id=None), row("d", 7, order_status=None),
]


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def history(spark, rows):
    return make_landing(spark, "orders", rows).withColumnRenamed("_loaded_at", "arrived_at")


@pytest.mark.parametrize("turned", [False, True])
def test_rows_land_or_are_set_aside(spark, wh, turned):
    source = history(spark, ROWS[::-1] if turned else ROWS)
    outcome, aside = loading.load_orders_quarantine(wh, source, NOW)
    assert Counter((r.order_id, r.arrived_at.day, r.failed_checks) for r in aside.collect()) == Counter([
        ("a", 1, "unique:order_id"), ("a", 4, "accepted_values:order_status"), ("b", 2, "unique:order_id"), ("c", 6, "not_null:customer_id"),
        (None, 5, "not_null:order_id; not_null:customer_id; not_null:order_purchase_timestamp; accepted_values:order_status")])
    landed = wh.table("orders")
    assert sorted(r.order_id for r in landed.collect()) == ["a", "b", "d"]
    together = landed.select(*COLUMNS).union(aside.select(*COLUMNS))
    assert together.exceptAll(source.select(*COLUMNS)).isEmpty() and together.count() == len(ROWS)
    assert wh.quarantine("orders").read().count() == 5
    assert (outcome.rows_extracted, outcome.rows_loaded, outcome.rows_rejected) == (8, 3, 5)
    assert [r.status for r in wh.audit_log.read().collect()] == ["partial"]
    assert loading.current_watermark(wh)["last_watermark_value"] == dt.datetime(2025, 1, 7)
    assert wh.dq_results.read().count() == 5


def test_good_and_empty_histories(spark, wh):
    outcome, aside = loading.load_orders_quarantine(wh, history(spark, ROWS[:1]), NOW)
    assert outcome.status == "success" and aside.isEmpty() and wh.table("orders").count() == 1
    outcome, _ = loading.load_orders_quarantine(wh, history(spark, []), NOW)
    assert outcome.status == "success" and wh.table("orders").isEmpty()
    assert loading.current_watermark(wh)["last_watermark_value"] == dt.datetime(2025, 1, 1)


def test_the_next_load_goes_on_from_there(spark, wh):
    loading.load_orders_quarantine(wh, history(spark, ROWS), NOW)
    later = history(spark, [row("a", 1), row("e", 9)]).drop("arrived_at")
    assert loading.load_orders_incremental(wh, later, NOW).rows_loaded == 1
    assert sorted(r.order_id for r in wh.table("orders").collect()) == ["a", "b", "d", "e"]

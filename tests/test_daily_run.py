"""The daily run's stage order and stop rules on a tiny, fully consistent warehouse."""

from __future__ import annotations

import pytest

from martforge.plans.daily import daily_run
from martforge.plans.warehouse import Warehouse
from tests.conftest import make_source

NOW = "2026-01-02 06:00:00"


def sources(spark, duplicate_customer=False):
    customers = [{"customer_id": "c1", "customer_unique_id": "u1", "customer_city": "embu", "customer_state": "sp"}]
    if duplicate_customer:
        customers = customers * 2
    return {
        "orders": make_source(spark, "orders", [{
            "order_id": "o1", "customer_id": "c1", "order_status": "delivered",
            "order_purchase_timestamp": "2025-12-01 10:00:00", "order_delivered_customer_date": "2025-12-05 10:00:00",
            "order_estimated_delivery_date": "2025-12-10 00:00:00"}]),
        "customers": make_source(spark, "customers", customers),
        "sellers": make_source(spark, "sellers", [{"seller_id": "s1", "seller_state": "rj"}]),
        "products": make_source(spark, "products", [{"product_id": "p1", "product_category_name": "casa"}]),
        "product_category_name_translation": make_source(
            spark, "product_category_name_translation", [{"product_category_name": "casa", "product_category_name_english": "home"}]
        ),
        "geolocation": make_source(spark, "geolocation", [{"geolocation_zip_code_prefix": "01234"}]),
        "order_items": make_source(spark, "order_items", [
            {"order_id": "o1", "order_item_id": "1", "product_id": "p1", "seller_id": "s1", "price": "10.00", "freight_value": "2.00"}]),
        "order_payments": make_source(spark, "order_payments", [
            {"order_id": "o1", "payment_sequential": "1", "payment_type": "boleto", "payment_value": "12.00"}]),
        "order_reviews": make_source(spark, "order_reviews", [{"review_id": "r1", "order_id": "o1", "review_score": "5"}]),
    }


def stages(df):
    return [(r["stage"], r["status"], r["failures"]) for r in df.collect()]


def test_clean_run_passes_every_stage(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = stages(daily_run(spark, wh, sources(spark), NOW, "2026-01-02"))
    assert report == [("load", "success", 0), ("freshness", "success", 0), ("build", "success", 0),
                      ("test", "success", 0), ("summary", "success", 0)]
    assert spark.table("run_summary").count() == 9
    assert wh.mart("fact_orders").read().count() == 1


def test_failed_gate_stops_the_run(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = stages(daily_run(spark, wh, sources(spark, duplicate_customer=True), NOW, "2026-01-02"))
    assert report == [("load", "failed", 1), ("freshness", "skipped", 0), ("build", "skipped", 0),
                      ("test", "skipped", 0), ("summary", "skipped", 0)]
    assert not wh.mart("fact_orders").exists()


@pytest.mark.parametrize("later, status", [("2026-01-03 08:00:00", "success"), ("2026-01-03 08:00:01", "warn"), ("2026-01-04 09:00:00", "failed")])
def test_stale_sources(spark, tmp_path, later, status):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily_run(spark, wh, sources(spark), NOW, "2026-01-02")
    # Next run: no source files arrive, so nothing is reloaded and the stamps age.
    report = stages(daily_run(spark, wh, {}, later, later[:10]))
    assert report[1][1] == status
    assert (report[2][1] == "skipped") is (status == "failed")

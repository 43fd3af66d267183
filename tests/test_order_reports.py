"""Order reports on small rows with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from martforge.functions import interval_hours
from martforge.operators import order_reports, reports, staging
from martforge.plans.models import StarSchema
from martforge.plans.upsert import latest_versions
from tests.conftest import Landing


def order(order_id, customer="c1", day=1, delivered=None, due=None, status="delivered", **more):
    return {"order_id": order_id, "customer_id": customer, "order_status": status, "order_purchase_timestamp": f"2023-01-{day:02d} 00:00:00",
            "order_delivered_customer_date": delivered and f"2023-01-{delivered:02d} 12:00:00", "order_estimated_delivery_date": due and f"2023-01-{due:02d} 00:00:00", **more}


def item(order_id, number, product="p1", seller="s1", price="10", freight="1"):
    return {"order_id": order_id, "order_item_id": str(number), "product_id": product, "seller_id": seller, "price": price, "freight_value": freight}


@pytest.fixture(scope="module")
def landing(spark):
    later = dt.datetime(2026, 1, 2, 3)
    return Landing(
        spark,
        orders=[order("a", day=1, delivered=5, due=4), order("a", day=2, delivered=5, due=9, _loaded_at=later), order("b", "c2", 3, delivered=4), order("c", "c3", 4, status="shipped")],
        order_items=[item("a", 1), item("a", 2, "p2"), item("a", 3, "p2", "s2", freight=None), item("b", 1, "p1"), item("b", 2, "p2", None), item("c", 1, "p3"), item("x", 1, "p1", "s1")],
        order_payments=[{"order_id": "a", "payment_sequential": "1", "payment_type": "voucher", "payment_value": "20"}, {"order_id": "x", "payment_sequential": "1", "payment_value": "3.5"}, {"order_id": "x", "payment_sequential": "2", "payment_value": "1"}],
        order_reviews=[{"review_id": "r", "order_id": "y", "review_score": "5"}],
        customers=[{"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": " 1000", "customer_state": "sp"}, {"customer_id": "c2", "customer_unique_id": "u1", "customer_zip_code_prefix": "02000", "customer_state": "rj"}, {"customer_id": "c3"}],
        sellers=[{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_state": "sp"}],
        products=[{"product_id": "p1"}, {"product_id": "p2"}],
        geolocation=[{"geolocation_zip_code_prefix": "01000", "geolocation_lat": "0", "geolocation_lng": "1"}, {"geolocation_zip_code_prefix": "1000", "geolocation_lat": "0", "geolocation_lng": "-1"}, {"geolocation_zip_code_prefix": "02000", "geolocation_lat": "0", "geolocation_lng": "90"}],
    )


@pytest.fixture(scope="module")
def schema(spark, landing):
    return StarSchema(spark, landing, today="2026-01-02")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_seller_delivery_performance(landing, schema):
    latest = staging.stg_orders(latest_versions(landing.table("orders")))
    assert rows(order_reports.seller_delivery_performance(latest, schema.stg_order_items)) == [("s1", 2, 0.0, 2.0), ("s2", 1, 0.0, 3.0)]


def test_customer_lifetime_value(schema):
    got = rows(order_reports.customer_lifetime_value(schema.stg_orders, schema.stg_customers, schema.stg_order_items, schema.stg_order_payments))
    assert got == [("u1", 2, D("44.00"), D("20.00"), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 3))]


def test_missing_orders_report(landing):
    got = rows(order_reports.missing_orders_report(*[landing.table(t) for t in ("orders", "order_items", "order_payments", "order_reviews")]))
    assert got == [("x", 1, 2, 0, D("4.5000"), None), ("y", 0, 0, 1, None, None)]


def test_products_bought_together(schema):
    assert rows(order_reports.products_bought_together(schema.stg_order_items)) == [("p1", "p2", 2, 3, 2, 2 * 4 / 6)]


def test_shipment_distances(landing, schema):
    got = rows(order_reports.shipment_distances(latest_versions(landing.table("orders")), schema.stg_order_items, *[landing.table(t) for t in ("customers", "sellers", "geolocation")]))
    quarter = 6371 * 3.141592653589793 / 2
    expected = [("a", "s1", 0.0, D("2.00"), 3), ("a", "s2", None, None, 3), ("b", "s1", quarter, D("1.00"), 1), ("c", "s1", None, D("1.00"), None)]
    assert [r[:2] + r[3:] for r in got] == [r[:2] + r[3:] for r in expected]
    assert [r[2] for r in got] == [e and pytest.approx(e) if e else e for e in (r[2] for r in expected)]


def test_reports_with_unknown_parties(schema):
    """Lines of sellers and products without a dimension row, and both versions of a re-sent order, count."""
    lines = schema.line_items(seller=("seller_key", "known_seller_id", "seller_state"))
    assert [r[1:5] for r in rows(reports.seller_scorecard(lines).drop("seller_key").selectExpr("1", "seller_id", "seller_state", "lines", "distinct_orders"))] == [("s1", "SP", 6, 3), (None, None, 3, 2)]
    flows = reports.seller_customer_state_flows(schema.line_items(customer=("customer_state",), seller=("seller_state",)))
    assert {r[:3] for r in rows(flows)} == {("SP", "SP", 4), ("SP", "RJ", 1), ("SP", None, 1), (None, "SP", 2), (None, "RJ", 1)}


def test_hours_keep_all_digits(spark):
    one = spark.sql("SELECT TIMESTAMP_NTZ'2023-01-01 00:00:00' AS a, TIMESTAMP_NTZ'2023-01-01 00:00:01' AS b")
    assert one.select(interval_hours("a", "b")).first()[0] == 1 / 3600

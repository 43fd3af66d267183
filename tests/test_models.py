"""Staging and mart models on small hand-built landing rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martforge.operators.model_tests import reconcile_order_payments
from martforge.plans.models import StarSchema
from tests.conftest import Landing


def schema(spark, **tables):
    return StarSchema(spark, Landing(spark, **tables), today="2026-01-02")


def test_stg_customers_cleans_text(spark):
    s = schema(spark, customers=[
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": " 01234 ",
         "customer_city": "EMBU-GUACU ", "customer_state": " sp"},
        {"customer_id": None, "customer_city": "x"},
        {"customer_id": "c2", "customer_city": None, "customer_state": None},
    ])
    rows = {r["customer_id"]: r for r in s.stg_customers.collect()}
    assert set(rows) == {"c1", "c2"}
    assert rows["c1"]["customer_zip_code_prefix"] == "01234"
    assert rows["c1"]["customer_city"] == "Embu-Guacu"
    assert rows["c1"]["customer_state"] == "SP"
    assert rows["c2"]["customer_city"] is None


def test_stg_products_defaults_and_zero_sizes(spark):
    s = schema(
        spark,
        products=[
            {"product_id": "p1", "product_category_name": None, "product_weight_g": 0},
            {"product_id": "p2", "product_category_name": "novo", "product_weight_g": -1},
            {"product_id": "p3", "product_category_name": "casa", "product_height_cm": "12.5"},
        ],
        product_category_name_translation=[{"product_category_name": "casa", "product_category_name_english": "home"}],
    )
    rows = {r["product_id"]: r for r in s.stg_products.collect()}
    assert (rows["p1"]["product_category_name"], rows["p1"]["product_category_name_english"]) == ("unknown", "unknown")
    assert rows["p1"]["product_weight_g"] is None
    assert (rows["p2"]["product_category_name"], rows["p2"]["product_category_name_english"]) == ("novo", "unknown")
    assert rows["p2"]["product_weight_g"] == Decimal(-1)
    assert rows["p3"]["product_category_name_english"] == "home"
    assert rows["p3"]["product_height_cm"] == Decimal("12.5")


def test_stg_orders_delivery_and_lateness(spark):
    s = schema(spark, orders=[
        {"order_id": "o1", "customer_id": "c1", "order_status": " Delivered ",
         "order_purchase_timestamp": "2023-01-01 23:00:00", "order_delivered_customer_date": "2023-03-03 01:00:00",
         "order_estimated_delivery_date": "2023-03-03 00:00:00"},
        {"order_id": "o2", "customer_id": "c1", "order_purchase_timestamp": "2023-01-02 12:00:00",
         "order_delivered_customer_date": "2023-01-01 00:00:00", "order_estimated_delivery_date": "2023-01-01 00:00:00"},
        {"order_id": "o3", "customer_id": "c1", "order_purchase_timestamp": "2023-01-02 12:00:00"},
        {"order_id": "o4", "customer_id": None},
    ])
    rows = {r["order_id"]: r for r in s.stg_orders.collect()}
    assert set(rows) == {"o1", "o2", "o3"}
    assert rows["o1"]["order_status"] == "delivered"
    assert (rows["o1"]["delivery_days"], rows["o1"]["was_late"]) == (60, True)
    assert (rows["o2"]["delivery_days"], rows["o2"]["was_late"]) == (-1, False)
    assert (rows["o3"]["delivery_days"], rows["o3"]["was_late"]) == (None, None)


def test_stg_order_items_filters_before_rounding(spark):
    s = schema(spark, order_items=[
        {"order_id": "o1", "order_item_id": "1", "product_id": "p", "price": "-0.0040"},
        {"order_id": "o1", "order_item_id": "01", "product_id": "p", "price": "0", "freight_value": "1.0050"},
        {"order_id": "o1", "order_item_id": "2", "product_id": "p", "price": None},
        {"order_id": "o1", "order_item_id": "3", "product_id": None, "price": "5"},
    ])
    rows = s.stg_order_items.collect()
    assert len(rows) == 1
    assert (rows[0]["order_item_id"], rows[0]["price"], rows[0]["freight_value"]) == (1, Decimal("0.00"), Decimal("1.01"))


def test_stg_order_reviews_keeps_scores_one_to_five(spark):
    s = schema(spark, order_reviews=[
        {"review_id": f"r{v}", "order_id": "o1", "review_score": v} for v in ["0", "1", "5", "6", "-1", "10", None]
    ])
    assert sorted(r["review_score"] for r in s.stg_order_reviews.collect()) == [1, 5]


def test_non_integer_score_fails_the_job(spark):
    s = schema(spark, order_reviews=[{"review_id": "r", "order_id": "o1", "review_score": "5.0"}])
    with pytest.raises(Exception):
        s.stg_order_reviews.collect()


def test_stg_payments_normalise_type(spark):
    s = schema(spark, order_payments=[
        {"order_id": "o1", "payment_sequential": "1", "payment_type": " Credit_Card", "payment_value": "10"},
        {"order_id": "o1", "payment_sequential": "2", "payment_type": "voucher ", "payment_value": "-1"},
        {"order_id": "o1", "payment_sequential": "3", "payment_type": None, "payment_value": None},
    ])
    rows = s.stg_order_payments.collect()
    assert [(r["payment_sequential"], r["payment_type"]) for r in rows] == [(1, "credit_card")]


ORDER = {"customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2023-05-01 10:00:00"}


def test_fact_orders_rollups_do_not_fan_out(spark):
    s = schema(
        spark,
        orders=[{"order_id": "o1", **ORDER}, {"order_id": "o2", **ORDER, "customer_id": "ghost"}],
        customers=[{"customer_id": "c1", "customer_unique_id": "u1"}],
        order_items=[
            {"order_id": "o1", "order_item_id": "1", "product_id": "p", "price": "10.00", "freight_value": "1.00"},
            {"order_id": "o1", "order_item_id": "2", "product_id": "p", "price": "20.00", "freight_value": None},
            {"order_id": "zz", "order_item_id": "1", "product_id": "p", "price": "5.00", "freight_value": "1.00"},
        ],
        order_payments=[
            {"order_id": "o1", "payment_sequential": "1", "payment_type": "voucher", "payment_value": "5.00"},
            {"order_id": "o1", "payment_sequential": "2", "payment_type": "boleto", "payment_value": "6.00"},
            {"order_id": "zz", "payment_sequential": "1", "payment_type": "boleto", "payment_value": "6.00"},
        ],
        order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": "4"},
            {"review_id": "r2", "order_id": "o1", "review_score": "5"},
        ],
    )
    rows = {r["order_id"]: r for r in s.fact_orders.collect()}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1["item_count"], o1["payment_count"], o1["avg_review_score"]) == (2, 2, 4.5)
    assert (o1["merchandise_value"], o1["freight_value"], o1["order_value"]) == (Decimal("30.00"), Decimal("1.00"), Decimal("11.00"))
    assert o1["payment_value"] == Decimal("11.00")
    assert o1["order_purchase_date_key"] == 20230501
    assert o2["customer_key"] is None and o2["item_count"] == 0 and o2["avg_review_score"] is None
    assert o2["order_value"] == Decimal("0.00")
    # Orphan items drop; orphan payments and reviews stay with NULL keys.
    assert {r["order_id"] for r in s.fact_order_items.collect()} == {"o1"}
    orphan = [r for r in s.fact_payments.collect() if r["order_id"] == "zz"]
    assert len(orphan) == 1 and orphan[0]["customer_key"] is None and orphan[0]["order_purchase_date_key"] is None


def test_resent_order_repeats_lines(spark):
    s = schema(
        spark,
        orders=[
            {"order_id": "o1", **ORDER},
            {"order_id": "o1", **ORDER, "order_purchase_timestamp": "2023-05-02 10:00:00"},
        ],
        order_items=[{"order_id": "o1", "order_item_id": "1", "product_id": "p", "price": "10.00", "freight_value": "1.00"}],
    )
    assert s.int_order_items_enriched.count() == 2
    assert [r["item_count"] for r in s.fact_orders.collect()] == [2, 2]


def test_fact_reviews_comment_and_hours(spark):
    s = schema(
        spark,
        orders=[{"order_id": "o1", **ORDER}],
        order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": "3", "review_comment_message": " ",
             "review_creation_date": "2023-05-05 00:00:00", "review_answer_timestamp": "2023-05-05 01:30:00"},
            {"review_id": "r2", "order_id": "o1", "review_score": "3", "review_comment_title": "t",
             "review_creation_date": "2023-05-05 00:00:00", "review_answer_timestamp": "2023-05-04 23:00:00"},
        ],
    )
    rows = {r["review_id"]: r for r in s.fact_reviews.collect()}
    assert (rows["r1"]["has_comment"], rows["r1"]["response_time_hours"]) == (True, 1.5)
    assert (rows["r2"]["has_comment"], rows["r2"]["response_time_hours"]) == (False, -1.0)


@pytest.mark.parametrize(
    "status, paid, flagged",
    [("delivered", "12.00", False), ("delivered", "12.01", True), ("canceled", "16.00", False), (None, "16.00", False)],
)
def test_reconciliation_tolerance(spark, status, paid, flagged):
    s = schema(
        spark,
        orders=[{"order_id": "o1", **ORDER, "order_status": status}],
        order_items=[{"order_id": "o1", "order_item_id": "1", "product_id": "p", "price": "10.00", "freight_value": "1.00"}],
        order_payments=[{"order_id": "o1", "payment_sequential": "1", "payment_type": "boleto", "payment_value": paid}],
    )
    assert (reconcile_order_payments(s.fact_orders).count() == 1) is flagged


def test_order_without_payments_counts_as_zero(spark):
    s = schema(
        spark,
        orders=[{"order_id": "o1", **ORDER}],
        order_items=[{"order_id": "o1", "order_item_id": "1", "product_id": "p", "price": "10.00", "freight_value": "1.00"}],
    )
    rows = reconcile_order_payments(s.fact_orders).collect()
    assert rows[0]["diff"] == Decimal("11.00")


def test_dates_are_zone_free(spark):
    s = schema(spark, orders=[{"order_id": "o1", **ORDER, "order_purchase_timestamp": "2023-05-31 23:30:00"}])
    assert s.fact_orders.first()["order_purchase_date_key"] == 20230531
    assert s.stg_orders.first()["order_purchase_ts"] == dt.datetime(2023, 5, 31, 23, 30)


def test_left_out_lookups_change_nothing_else(spark):
    from martforge.operators import marts
    from tests.conftest import as_multiset

    orders = [{"order_id": f"o{i}", **ORDER, "customer_id": "c1" if i % 3 else f"c{i}"} for i in range(30)]
    s = schema(
        spark,
        orders=orders + [{"order_id": "x", **ORDER, "customer_id": "ghost"}],
        customers=[{"customer_id": f"c{i}", "customer_unique_id": "u"} for i in range(30)],
        order_items=[{"order_id": f"o{i}", "order_item_id": "1", "product_id": "p", "price": "1.00", "freight_value": "1.00"} for i in range(30)],
        order_payments=[{"order_id": f"o{i}", "payment_sequential": "1", "payment_type": "boleto", "payment_value": "2.00"} for i in range(30)],
    )
    dim = s.dim_customers
    assert as_multiset(s.order_rows().collect()) == as_multiset(s.fact_orders.drop("customer_key").collect())
    assert as_multiset(s.line_items().collect()) == as_multiset(s.fact_order_items.drop("customer_key", "product_key", "seller_key").collect())
    bare = marts.fact_payments(s.stg_order_payments, s.stg_orders, dim, customer=())
    assert as_multiset(bare.collect()) == as_multiset(s.fact_payments.drop("customer_key").collect())

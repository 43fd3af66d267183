"""Daily operations, dropped rows, review words, order history and delivery promises, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from martforge.operators import operations, staging
from martforge.plans import history, promises
from martforge.plans.history import add_to_history, orders_history, versions
from martforge.session import job_folder
from martforge.sources.tables import KeyedTable
from tests.conftest import as_multiset, make_landing


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def test_daily_operations(spark):
    def order(i, bought, sent=None, arrived=None, due=None, status="delivered"):
        return {"order_id": i, "customer_id": i, "order_status": status, "order_purchase_timestamp": day(bought, 9), "order_delivered_carrier_date": sent and day(sent, 9),
                "order_delivered_customer_date": arrived and day(arrived), "order_estimated_delivery_date": due and day(due)}

    orders = staging.stg_orders(make_landing(spark, "orders", [
        order("a", 1, 2, 5, 3), order("b", 4, 4, status=" Shipped "), order("c", 4, 3, 3), order("d", 1, 2), order("e", 1, -2, 2, 1)]))
    items = staging.stg_order_items(make_landing(spark, "order_items", [
        {"order_id": "a", "product_id": "p", "price": "5", "freight_value": "1"}, {"order_id": "a", "product_id": "p", "price": "7"}, {"order_id": "x", "product_id": "p", "price": "1", "freight_value": "1"}]))
    got = [tuple(r) for r in operations.daily_operations(orders, items).orderBy("calendar_date").collect()]
    assert got == [
        (day(1).date(), 3, D("6.00"), D("6.00"), 1, 1), (day(2).date(), 0, D(0), D("6.00"), 1, 0),
        (day(3).date(), 0, D(0), D("6.00"), 1, 1), (day(4).date(), 2, D(0), D("6.00"), 2, 1)]
    assert operations.daily_operations(orders.limit(0), items).collect() == []


def test_review_words(spark):
    reviews = make_landing(spark, "order_reviews", [
        {"review_id": "1", "order_id": "a", "review_score": "1", "review_comment_title": "N\u00c3O", "review_comment_message": "na\u0303o_chegou\nn\u00e3o \u2764\ufe0f"},
        {"review_id": "2", "order_id": "a", "review_score": "5", "review_comment_message": "chegou 10/10"},
        {"review_id": "3", "order_id": "a", "review_score": "1"}])
    got = {tuple(r) for r in operations.review_words(staging.stg_order_reviews(reviews)).collect()}
    assert got == {("n\u00e3o", 1, 1, 2.0), ("chegou", 2, 1, 1.0), ("10", 1, 0, 0.0)}


def test_rows_missing_from_facts(spark):
    found = operations.rows_missing_from_facts(
        make_landing(spark, "orders", [{"order_id": "a"}, {"order_id": "a"}]),
        make_landing(spark, "order_items", [{"order_id": "a", "order_item_id": "1", "price": "1"}, {"order_id": "a", "order_item_id": "2", "price": "-0.004"}, {"order_id": "A", "order_item_id": "01"}]),
        make_landing(spark, "order_payments", [{"order_id": "x", "payment_sequential": "1", "payment_value": "0"}, {"order_id": "a", "payment_sequential": "2"}]),
        make_landing(spark, "order_reviews", [{"review_id": str(i), "order_id": "x", "review_score": s} for i, s in enumerate(["5", "0", None, "great"])]))
    assert {(r.table_name, r.record_id, r.reasons, r.amount) for r in found.collect()} == {
        ("order_items", "2", "price negative", D("-0.0040")), ("order_items", "01", "price missing; order unknown", None), ("order_payments", "2", "value missing", None),
        ("order_reviews", "1", "score invalid", None), ("order_reviews", "2", "score missing", None), ("order_reviews", "3", "score invalid", None)}


def test_history_load_by_load(spark, monkeypatch):
    """However the rows are cut into loads, repeated loads and stopped ones included, the history is that of all at once."""
    rng = random.Random(3)
    rows = [{"order_id": f"o{rng.randint(0, 4)}", "customer_id": rng.choice(["c", None]), "order_status": rng.choice("ab"),
             "order_purchase_timestamp": day(40 * rng.randint(0, 1)), "_loaded_at": day(100 + t)} for t in range(40)]
    stored = orders_history(spark, job_folder(spark, "history"))
    for start in (0, 15, 15, 30):
        load = make_landing(spark, "orders", rows[start : start + 15])
        with monkeypatch.context() as m:
            m.setattr(KeyedTable, "change", lambda *_: None)
            add_to_history(stored, load)
        add_to_history(stored, load)
    got = stored.read().collect()
    assert as_multiset(got) == as_multiset(versions(make_landing(spark, "orders", rows)).collect())
    for order in {r["order_id"] for r in rows}:
        mine = [r for r in rows if r["order_id"] == order]
        for seen in mine:
            valid = [g for g in got if g.order_id == order and g.valid_from <= seen["_loaded_at"] and (g.valid_to is None or seen["_loaded_at"] < g.valid_to)]
            assert [tuple(g[c] for c in ("customer_id", "order_status", "order_purchase_timestamp")) for g in valid] == [
                (seen["customer_id"], seen["order_status"], seen["order_purchase_timestamp"])]
    assert history.COLUMNS == stored.schema.fieldNames()[:8]


def test_promises_follow_state_and_seller(spark):
    """Nine in ten arrive in time in each group, slow ones too; what happens after learning doesn't count."""
    rng = random.Random(5)
    orders, items = [], []
    for i in range(6000):
        slow_state, slow_seller, bought = i % 3 == 0, i % 5 == 0, day(rng.randint(0, 500), rng.randint(0, 23))
        days = rng.gammavariate(6, 1) * (2 if slow_state else 1) * (1.5 if slow_seller else 1)
        orders.append({"order_id": str(i), "customer_id": "slow" if slow_state else "fast", "order_purchase_timestamp": bought, "order_delivered_customer_date": bought + dt.timedelta(days=days)})
        items.append({"order_id": str(i), "product_id": "p", "seller_id": "s1" if slow_seller else "s2", "price": "1"})
    landed = make_landing(spark, "orders", orders)
    customers = make_landing(spark, "customers", [{"customer_id": "slow", "customer_state": "am"}, {"customer_id": "fast", "customer_state": "sp"}])
    traits = promises.order_traits(landed, staging.stg_order_items(make_landing(spark, "order_items", items)), customers, make_landing(spark, "sellers", []), make_landing(spark, "geolocation", []))
    learned = promises.learn(landed, traits, "2025-01-15 00:00:00")
    promised = {r.order_id: r.promised_days for r in promises.promised(traits, learned).collect()}
    assert len(promised) == 6000 and min(promised.values()) > 0
    for group in (lambda i: i % 3 == 0, lambda i: i % 3 > 0, lambda i: i % 5 == 0, lambda i: i % 5 > 0):
        mine = [o for o in orders if group(int(o["order_id"]))]
        kept = [o["order_delivered_customer_date"] - o["order_purchase_timestamp"] <= dt.timedelta(days=promised[o["order_id"]]) for o in mine]
        assert 0.86 < sum(kept) / len(kept) < 0.94
    known = [o for o in orders if o["order_purchase_timestamp"] < dt.datetime(2025, 1, 15)]
    assert as_multiset(learned.collect()) == as_multiset(promises.learn(make_landing(spark, "orders", known), traits, "2025-01-15 00:00:00").collect())

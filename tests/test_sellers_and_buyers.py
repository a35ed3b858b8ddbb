"""Hand-worked cases for payment shares, seller records, offers, parcels, complaints and export changes."""

from __future__ import annotations

import math
import tempfile
from decimal import Decimal

import pytest

from mercato.operators.checks import DataCheckError
from mercato.plans.buyers import complaint_words, parcel_arrival_curve, win_back_offers
from mercato.plans.changes import apply_changes, export_changes, write_changes
from mercato.plans.payments import item_payment_split, require_all_money
from mercato.plans.sellers import seller_history_at_purchase, seller_loss_exposure
from tests.builders import money, table, ts


def test_payments_are_split_to_the_cent(spark):
    def item(order, number, price, freight=None):
        return {"order_id": order, "order_item_id": number, "price": money(price), "freight_value": money(freight)}

    items = table(spark, "order_items", [
        *[item("thirds", k, 5) for k in (1, 2, 3)],
        item("free", 1, 0), item("free", 2, None),
        item("uneven", 1, "0.01"), item("uneven", 2, "0.98", "1.00"),
        item("refund", 1, 1), item("refund", 2, 2),
        item("unpaid", 1, 3),
    ])
    paid = [("thirds", "card", 10), ("thirds", "card", None), ("free", None, "0.03"), ("uneven", "card", 1), ("refund", "card", "-0.10"), ("gone", "card", 7), (None, "card", 2)]
    payments = table(spark, "order_payments", [{"order_id": o, "payment_type": t, "payment_value": money(v)} for o, t, v in paid])
    split = item_payment_split(items, payments)
    got = {(r.order_id, r.order_item_id): r.paid_amount for r in split.collect()}
    assert got == {key: Decimal(v) for key, v in {
        ("thirds", 1): "3.34", ("thirds", 2): "3.33", ("thirds", 3): "3.33", ("free", 1): "0.02", ("free", 2): "0.01",
        ("uneven", 1): "0.01", ("uneven", 2): "0.99", ("refund", 1): "-0.03", ("refund", 2): "-0.07", ("gone", None): "7", (None, None): "2",
    }.items()}
    require_all_money(split, payments)
    with pytest.raises(DataCheckError):
        require_all_money(split.where("order_id = 'thirds'"), payments)


def test_a_sellers_record_holds_nothing_from_the_purchase_on(spark):
    def order(name, bought, delivered=None, estimate="2023-02-01", status="delivered"):
        return {"order_id": name, "order_status": status, "order_purchase_timestamp": ts(bought), "order_delivered_customer_date": ts(delivered), "order_estimated_delivery_date": ts(estimate)}

    orders = table(spark, "order_headers", [
        order("a", "2023-01-01 10:00:00", "2023-01-05 12:00:00", estimate="2023-01-04"),
        order("b", "2023-01-01 10:00:00", "2023-01-03", status="shipped"),
        order("c", "2023-01-05 12:00:00"),  # the very moment a arrives
        order("d", "2023-01-05 12:00:01"),
        order("e", None, "2023-01-01"),
    ])
    items = table(spark, "order_items", [{"order_id": o, "seller_id": s} for o in "aabcde" for s in ("s", None)])
    review = {"review_id": "r", "order_id": "a", "review_score": 4, "review_creation_date": ts("2023-01-05 12:00:00")}
    reviews = table(spark, "order_reviews", [review, review, review | {"review_score": 1}, review | {"review_score": None}, review | {"review_creation_date": None}])
    got = {r.order_id: tuple(r)[2:] for r in seller_history_at_purchase(orders, items, reviews).collect()}
    assert got == {"a": (0, 0, 0, 0, None), "b": (0, 0, 0, 0, None), "c": (2, 0, 0, 0, None), "d": (3, 1, 1, 2, 2.5)}


def test_what_goes_with_a_seller(spark):
    sold = [("o1", "p1", "s1", 5), ("o1", "p1", "s1", 5), ("o2", "p2", "s1", None), ("o2", "p2", "s2", 3), ("o9", None, "s3", None), ("o1", "p3", None, 8)]
    items = table(spark, "order_items", [{"order_id": o, "product_id": p, "seller_id": s, "price": money(v)} for o, p, s, v in sold])
    orders = table(spark, "order_headers", [{"order_id": f"o{k}", "customer_id": f"c{k}"} for k in (1, 2)])
    customers = table(spark, "customers", [{"customer_id": f"c{k}", "customer_unique_id": f"u{k}"} for k in (1, 2)])
    got = {r.seller_id: tuple(r)[1:] for r in seller_loss_exposure(items, orders, customers).collect()}
    assert got == {"s1": (10, 1, 10, 2, 1), "s2": (3, 0, 0, 1, 0), "s3": (0, 0, 0, 0, 0)}


def test_one_time_buyers_get_what_others_bought_next(spark):
    bought = {"u1": ["toys", "books", "toys"], "u2": ["toys", "art"], "u3": ["art", None, "art"], "u4": ["toys"], "u5": ["books"], "u6": ["garden"], "u7": [None]}
    flat = [(person, f"{person}-{k}", category) for person, categories in bought.items() for k, category in enumerate(categories)]
    customers = table(spark, "customers", [{"customer_id": o, "customer_unique_id": p} for p, o, _ in flat])
    orders = table(spark, "order_headers", [{"order_id": o, "customer_id": o} for _, o, _ in flat])
    categories = spark.createDataFrame([(o, c) for _, o, c in flat if c], "order_id string, category_name string")
    got = {r.customer_unique_id: (r.bought_category, r.offer_category, r.offer_steps) for r in win_back_offers(customers, orders, categories).collect()}
    assert got == {"u4": ("toys", "art", 1), "u5": ("books", "toys", 1), "u6": ("garden", "art", 1), "u7": (None, "art", 1)}
    alone = win_back_offers(customers.where("customer_unique_id = 'u4'"), orders, categories).collect()
    assert [tuple(r)[2:] for r in alone] == [("toys", None, 0)]


def test_lost_parcels_stay_open(spark):
    rows = [("delivered", 1, 3), ("delivered", 1, 3), ("shipped", 1, None), ("delivered", 2, 7), ("delivered", 1, None), ("canceled", 1, 2), (None, 5, 4), ("shipped", 7, None)]
    day = lambda d: d and ts(f"2023-01-0{d}")
    fact = spark.createDataFrame([("SP", s, day(a), day(b)) for s, a, b in rows], "customer_state string, order_status string, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    got = [tuple(r)[1:4] + (round(r.open_share, 9),) for r in parcel_arrival_curve(fact).orderBy("days").collect()]
    assert got == [(2, 4, 2, 0.5), (5, 2, 1, 0.25)]


def test_words_of_complaints(spark):
    # made-up review texts
    texts = [(1, "Não", "chegou, não CHEGOU!"), (2, None, "chegou tarde2x"), (5, "bom", "chegou"), (3, "bom", None), (None, "bom", None), (1, "10", "!?"), (4, None, None)]
    reviews = spark.createDataFrame(texts, "review_score int, review_comment_title string, review_comment_message string")
    got = {r.word: r for r in complaint_words(reviews).collect()}
    assert {w: (r.detractor_reviews, r.promoter_reviews) for w, r in got.items()} == {"não": (1, 0), "chegou": (2, 1), "tarde": (1, 0), "x": (1, 0), "bom": (0, 1)}
    assert math.isclose(got["bom"].log_odds, math.log(0.5 / 2.5) - math.log(1.5 / 0.5))


def test_changes_bring_a_copy_up_to_date(spark, scratch):
    schema = "id string, state string, at timestamp_ntz"
    at = ts("2023-01-01 05:06:07")
    earlier = spark.createDataFrame([("same", None, at), ("new state", None, at), ("both", "a", at), ("gone", "a", None)], schema)
    later = spark.createDataFrame([("both", "A", None), ("same", None, at), ("new state", "", at), ("more", None, None)], schema)
    assert {tuple(r) for r in export_changes(earlier, later.select("at", "state", "id"), "id").collect()} == {
        ("new state", "changed", "state", None, ""), ("both", "changed", "state", "a", "A"), ("both", "changed", "at", "2023-01-01 05:06:07", None),
        ("gone", "removed", None, None, None), ("more", "added", None, None, None),
    }
    assert export_changes(later, later, "id").collect() == []
    folder = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    write_changes(earlier, later, "id", folder)
    assert sorted(apply_changes(earlier, folder, "id").collect(), key=str) == sorted(later.collect(), key=str)
    with pytest.raises(ValueError, match="different columns"):
        export_changes(earlier, later.drop("at"), "id")

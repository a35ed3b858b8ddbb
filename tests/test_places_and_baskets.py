"""Hand-worked cases for baskets, backlog, city names and address periods."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from mercato.plans.backlog import daily_order_backlog
from mercato.plans.baskets import frequently_bought_together
from mercato.plans.places import clean_city_names, person_address_history
from tests.builders import table, ts


def test_partners_equal_a_plain_count_also_for_giant_orders(spark):
    rng = random.Random(3)
    held = {f"o{i}": rng.choices([f"p{k}" for k in range(30)], k=rng.randint(1, 6)) for i in range(80)}
    held["giant"] = [f"p{k}" for k in range(300)]  # cut into many blocks below
    items = table(spark, "order_items", [{"order_id": o, "product_id": p} for o, ps in held.items() for p in ps] + [{"order_id": "o1"}])
    together = Counter(pair for ps in held.values() for pair in permutations(set(ps), 2))
    orders = Counter(p for ps in held.values() for p in set(ps))
    expected = set()
    for product in orders:
        partners = sorted(((-n, b) for (a, b), n in together.items() if a == product))[:3]
        expected |= {(product, b, k + 1, -n, orders[product], -n / orders[product]) for k, (n, b) in enumerate(partners)}
    assert {tuple(r) for r in frequently_bought_together(items, n=3, block=40).collect()} == expected


def test_backlog_counts_each_open_order_under_its_last_stage(spark):
    def order(status, *days):
        names = ("purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date")
        return {"order_id": "x", "order_status": status} | {f"order_{n}": ts(d and f"2023-01-{d}") for n, d in zip(names, days, strict=True)}

    rows = [
        order("delivered", "01 23:59:59", "02 00:00:00", "03 10:00:00", "05 09:00:00"),
        order(None, "02 10:00:00", None, "04 10:00:00", None),  # handed over without approval
        order("delivered", "03 10:00:00", "03 11:00:00", "03 12:00:00", "03 13:00:00"),  # within a day: never open
        order("delivered", "04 10:00:00", "01 10:00:00", None, "01 10:00:00"),  # delivered before it was bought
        order("canceled", "01 10:00:00", None, None, None),
        order("delivered", "09 10:00:00", None, None, None),
        order("created", None, None, None, None),
    ]
    got = [tuple(r)[1:] for r in daily_order_backlog(table(spark, "order_headers", rows)).orderBy("backlog_date").collect()]
    assert got == [(1, 0, 0, 1), (1, 1, 0, 2), (1, 0, 1, 2), (0, 0, 2, 2)]
    assert daily_order_backlog(table(spark, "order_headers", [])).collect() == []


def test_accents_case_and_blanks_do_not_matter(spark):
    cities = ["São Paulo"] * 3 + ["SAO PAULO ", "sao  paulo", "São Paulo", None, "-", ""]
    customers = table(spark, "customers", [{"customer_city": c, "customer_state": "sp"} for c in cities])
    sellers = table(spark, "sellers", [{"seller_city": "são paulo", "seller_state": s} for s in ("SP", "RJ", None)])
    places = {(r.city, r.state): r for r in clean_city_names(customers, sellers, table(spark, "geolocation", [])).collect()}
    assert {r.clean_city for (city, state), r in places.items() if state == "sp" and len(city) > 1} == {"são paulo"}
    assert places["São Paulo", "sp"].source_rows == 3 and places["são paulo", None].clean_state is None
    assert places["-", "sp"].clean_city == "-" and places["", "sp"].clean_city == ""
    again = table(spark, "customers", [{"customer_city": r.clean_city, "customer_state": r.clean_state} for r in places.values()])
    cleaned = clean_city_names(again, table(spark, "sellers", []), table(spark, "geolocation", []))
    assert all(r.clean_city == r.city for r in cleaned.collect())


def test_coming_back_to_an_address_starts_a_new_period(spark):
    zips = ["1", "1", "2", "1", None, None]
    customers = table(spark, "customers", [{"customer_id": f"c{i}", "customer_unique_id": "p", "customer_zip_code_prefix": z, "customer_city": f"city {i}"} for i, z in enumerate(zips)])
    orders = table(spark, "order_headers", [{"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": ts(f"2023-01-0{i + 1}")} for i in range(6)])
    got = person_address_history(customers, orders).orderBy("period_no").collect()
    assert [(r.customer_zip_code_prefix, r.customer_city, r.valid_from.day, r.valid_to and r.valid_to.day, r.orders) for r in got] == [
        ("1", "city 1", 1, 3, 2), ("2", "city 2", 3, 4, 1), ("1", "city 3", 4, 5, 1), (None, "city 5", 5, None, 2)
    ]

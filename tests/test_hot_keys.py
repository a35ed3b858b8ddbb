"""Results stay exact when one seller and one order each hold a third of the item rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mercato.plans import analyses as A
from mercato.plans import warehouse as W
from tests.builders import money, table

CATEGORIES = ["toys", "bed", "Bed", "garden", "audio", "books"]


def _skewed_rows(n=3000):
    rng = random.Random(17)
    rows = []
    giant = n // 3
    for i in range(giant):  # one order with a third of all rows, all from the hot seller
        rows.append(("big", i + 1, f"p{rng.randrange(30)}", "hot", rng.randint(1, 500)))
    for i in range(n - giant):
        seller = "hot" if i % 2 == 0 else f"s{rng.randrange(60)}"
        rows.append((f"o{i // 3}", i % 3 + 1, f"p{rng.randrange(30)}", seller, rng.randint(1, 500)))
    return rows


def test_affinity_and_seller_views_under_skew(spark):
    rows = _skewed_rows()
    items = table(
        spark,
        "order_items",
        [
            {"order_id": o, "order_item_id": k, "product_id": p, "seller_id": s, "price": money(v), "freight_value": money(1)}
            for o, k, p, s, v in rows
        ],
    )
    category = {f"p{i}": CATEGORIES[i % len(CATEGORIES)] for i in range(30)}
    products = W.dim_products(
        table(spark, "products", [{"product_id": p, "product_category_name": c} for p, c in category.items()]),
        table(spark, "category_translation", []),
    )

    per_order = defaultdict(Counter)
    for o, _, p, _, _ in rows:
        per_order[o][category[p]] += 1
    expected = Counter()
    for counts in per_order.values():
        for a, b in itertools.permutations(counts, 2):
            if a.lower() < b.lower():
                expected[(a, b)] += counts[a] * counts[b]
    got = {(r.Category_A, r.Category_B): r.Times_Bought_Together for r in A.category_pair_counts(items, products).collect()}
    assert got == dict(expected)

    sellers = table(spark, "sellers", [{"seller_id": s} for s in {r[3] for r in rows}])
    reviews = table(spark, "order_reviews", [{"review_id": f"r{o}", "order_id": o, "review_score": 1 + len(o) % 5} for o in per_order])
    matrix = {r.seller_id: r.Orders for r in A.seller_matrix(sellers, items, reviews, n=1000, min_orders=0).collect()}
    orders_by_seller = defaultdict(set)
    for o, _, _, s, _ in rows:
        orders_by_seller[s].add(o)
    assert matrix == {s: len(v) for s, v in orders_by_seller.items()}

    revenue = Counter()
    for _, _, _, s, v in rows:
        revenue[s] += v
    tiles = A.seller_concentration(items).orderBy("Decile").collect()
    ranked = sorted(revenue.items(), key=lambda kv: (-kv[1], kv[0]))
    q, m = divmod(len(ranked), 10)
    sizes = [q + 1 if t < m else q for t in range(10)]
    start, expected_tiles = 0, []
    for size in sizes:
        expected_tiles.append(sum(v for _, v in ranked[start : start + size]))
        start += size
    assert [int(r.Total_Revenue) for r in tiles] == expected_tiles
    assert items.where(F.col("seller_id") == "hot").count() > len(rows) // 2

"""Reusable operators against brute-force versions on small built rows."""

from __future__ import annotations

import csv
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators.checks import DataCheckError, key_violations, orphan_counts, require_key, width_violations
from mercato.operators.graph import bipartite_components, weighted_pagerank
from mercato.operators.tiles import equal_count_tiles, global_rank, grouped_median
from mercato.plans import estimates as E
from mercato.plans.reports import export_csv
from mercato.sources.raw import load_csv
from mercato.sources.store import TableStore


def ntile(n_rows: int, tiles: int) -> list[int]:
    q, m = divmod(n_rows, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + 1 if t <= m else q)
    return out


@pytest.mark.parametrize("n", [1, 7, 10, 23, 59, 200])
def test_tiles_equal_sql_ntile(spark, n):
    df = spark.createDataFrame([(f"k{i:04d}", random.Random(n).random()) for i in range(n)], "k string, v double")
    got = equal_count_tiles(df, [F.col("v").desc(), F.col("k")], 10, "t").orderBy(F.col("v").desc(), "k")
    assert [r.t for r in got.collect()] == ntile(n, 10)


def test_global_rank_is_a_permutation_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], "r").collect()
    expected = {rid: pos + 1 for pos, (_, _, rid) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert {r.id: r.r for r in ranked} == expected


def test_grouped_median_with_hot_key(spark):
    rng = random.Random(5)
    rows = [("hot", rng.random() * 100) for _ in range(3000)] + [(f"k{i % 7}", rng.random()) for i in range(301)]
    rows += [("nulls", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in grouped_median(df, ["k"], "v").collect()}
    by_key = defaultdict(list)
    for k, v in rows:
        if v is not None:
            by_key[k].append(v)
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        assert math.isclose(got[k], float(np.median(values)), rel_tol=1e-12)


def test_stratified_sample_exact_counts_and_repeatable(spark):
    statuses = ["delivered"] * 970 + ["shipped"] * 11 + ["canceled"] * 6 + ["created"] * 2 + [None]
    rows = [(f"o{i}", "c", s, None, None, None, None, None) for i, s in enumerate(statuses)]
    orders = spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    first = E.stratified_order_sample(orders, 0.01, seed=11).collect()
    counts = Counter(r.order_status for r in first)
    assert counts == {"delivered": 10, "shipped": 1, "canceled": 1, "created": 1, None: 1}
    again = E.stratified_order_sample(orders, 0.01, seed=11).collect()
    assert sorted(r.order_id for r in first) == sorted(r.order_id for r in again)
    assert len({r.order_id for r in first}) == len(first)


def test_no_task_gets_a_whole_stratum(spark):
    rows = spark.range(40_000).select(F.lit("delivered").alias("status"), "id")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    for k, v in zip(before, ("false", "-1", "8"), strict=True):
        spark.conf.set(k, v)
    try:
        tasks = E.stratified_sample(rows, "status", "id", 1.0).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 40_000
    assert max(r["count"] for r in tasks) < 10_000


def test_sketches_within_their_bounds(spark):
    rng = random.Random(9)
    rows = [(f"S{rng.randint(0, 3)}", f"p{rng.randint(0, 20000)}") for _ in range(30000)] + [("S9", None), (None, "p1")]
    customers = spark.createDataFrame(rows, "customer_state string, customer_unique_id string")
    est = {r.customer_state: r.persons_estimate for r in E.approx_distinct_buyers_by_state(customers).collect()}
    exact = defaultdict(set)
    for s, p in rows:
        if p is not None:
            exact[s].add(p)
    for state in {s for s, _ in rows}:
        n = len(exact[state])
        assert abs(est[state] - n) <= max(0.05 * n, 3)

    leads = [(f"S{i % 3}", rng.randint(1, 60)) for i in range(9000)]
    lead_rows = spark.createDataFrame(leads, "customer_state string, actual_lead_time_days int")
    for r in E.approx_lead_time_quantiles(lead_rows).collect():
        values = sorted(v for s, v in leads if s == r.customer_state)
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_sellers_exact(spark):
    rows = [("big",)] * 300 + [(f"s{i % 150}",) for i in range(700)] + [(None,)] * 20
    items = spark.createDataFrame(rows, "seller_id string")
    got = {r.seller_id: r.item_rows_estimate for r in E.heavy_sellers(items).collect()}
    total = len(rows)
    counts = Counter(r[0] for r in rows)
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * total}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    nodes = [f"c{i}" for i in range(12)]
    edges = {}
    for _ in range(30):
        a, b = sorted(rng.sample(nodes, 2))
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 9)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "a string, b string, w long")
    got = {r.node: (r.rank, r.degree) for r in weighted_pagerank(df, "a", "b", "w").collect()}
    present = sorted({n for e in edges for n in e})
    ix = {n: i for i, n in enumerate(present)}
    W = np.zeros((len(present), len(present)))
    for (a, b), w in edges.items():
        W[ix[a], ix[b]] += w
        W[ix[b], ix[a]] += w
    P = W / W.sum(axis=1, keepdims=True)
    r = np.full(len(present), 1 / len(present))
    for _ in range(1000):
        r = 0.15 / len(present) + 0.85 * P.T @ r
    for n in present:
        assert math.isclose(got[n][0], r[ix[n]], rel_tol=1e-8)
        assert got[n][1] == int((W[ix[n]] > 0).sum())
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, rel_tol=1e-9)


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(f"s{rng.randint(0, 40):02d}", f"p{rng.randint(0, 120)}") for _ in range(90)]
    df = spark.createDataFrame(edges, "s string, p string")
    got = {r.s: r.component for r in bipartite_components(df, "s", "p").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        parent[find(s)] = find(p)
    groups = defaultdict(list)
    for s, _ in edges:
        groups[find(s)].append(s)
    for members in groups.values():
        assert {got[s] for s in members} == {min(members)}


def test_key_width_and_orphan_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None), ("ccc", 3)], "k string, n int")
    got = {(r.violation, r.key_value): r.occurrences for r in key_violations(df, "t", ["k", "n"]).collect()}
    assert got == {("duplicate", "a|1"): 2, ("null", None): 2}
    with pytest.raises(DataCheckError):
        require_key(df, "t", ["k"])
    widths = width_violations(df, "t", {"k": 2}).collect()
    assert [(r.column_name, r.bad_rows, r.longest) for r in widths] == [("k", 1, 3)]
    parent = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    row = orphan_counts(df, "k", parent, "k", "t.k>p.k").first()
    assert (row.child_rows, row.orphan_rows, row.orphan_values) == (4, 1, 1)


def test_store_keeps_old_version_on_failed_check_and_upserts_partitions(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    store.write("t", good, validate=lambda df: require_key(df, "t", ["k"]))
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(DataCheckError):
        store.write("t", bad, validate=lambda df: require_key(df, "t", ["k"]))
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("b", 2)]

    part = F.col("k").substr(1, 1)
    rows = spark.createDataFrame([("a1", 1), ("a2", 2), ("b1", 3), (None, 9)], "k string, v int")
    store.write("p", rows, partition=F.coalesce(part, F.lit("none")))
    before = store._manifest("p")
    upd = spark.createDataFrame([("a2", 20), ("c1", 5), (None, 10)], "k string, v int")
    after = store.upsert("p", upd, ("k",), F.coalesce(part, F.lit("none")))
    assert sorted(map(tuple, after.collect()), key=str) == sorted(
        [("a1", 1), ("a2", 20), ("b1", 3), ("c1", 5), (None, 10)], key=str
    )
    manifest = store._manifest("p")
    assert manifest["b"] == before["b"]
    assert manifest["a"] != before["a"]


def test_appended_versions_replace_rows_without_rewriting_them(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    rows = lambda *given: spark.createDataFrame(given, "k string, v int")
    store.write("t", rows(("a", 1), ("b", 2), (None, 3)), partition=F.coalesce("k", F.lit("none")))
    before = store.folders("t")
    store.append_versions("t", rows(("b", 20), (None, None), ("c", 4)), ["k"])
    merged = store.append_versions("t", rows(("b", 200), ("d", 5)), ["k"], validate=lambda df: require_key(df, "t", ["k"]))
    expected = {("a", 1), ("b", 200), (None, None), ("c", 4), ("d", 5)}
    assert merged.count() == 5 and set(map(tuple, merged.collect())) == expected == set(map(tuple, store.read("t").collect()))
    assert before.items() <= store.folders("t").items()
    with pytest.raises(DataCheckError):
        store.append_versions("t", rows(("a", 7), ("a", 8)), ["k"], validate=lambda df: require_key(df, "t", ["k"]))
    with pytest.raises(ValueError, match="appended versions"):
        store.upsert("t", rows(("a", 7)), ["k"], F.col("k"))
    store.write("t", store.read("t"))
    assert len(store.folders("t")) == 1 and set(map(tuple, store.read("t").collect())) == expected


def test_csv_round_trip_with_awkward_text(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    path = os.path.join(folder, "reviews.csv")
    # made-up review text with a comma, doubled quotes and a line break
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\r\n")
        w.writerow(["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"])
        w.writerow(["r1", "o1", "5", "", 'Ótimo, "muito" bom\r\nchegou cedo', "2023-01-01 00:00:00", "2023-01-02 10:00:00"])
        w.writerow(["r2", "o2", "", "t", "ok", "2023-01-01 00:00:00", ""])
    df = load_csv(spark, path, "order_reviews")
    rows = {r.review_id: r for r in df.collect()}
    # the comma, the doubled quotes and the break survive; Spark's CSV reader
    # turns a CR LF inside quotes into LF
    assert rows["r1"].review_comment_message == 'Ótimo, "muito" bom\nchegou cedo'
    assert rows["r1"].review_comment_title is None and rows["r2"].review_score is None
    out = os.path.join(folder, "export")
    export_csv(df.select("review_id", "review_comment_message").union(spark.createDataFrame([("r3", " padded ")], "a string, b string")), out)
    back = {r.review_id: r.review_comment_message for r in load_csv_like(spark, out).collect()}
    assert back == {"r1": 'Ótimo, "muito" bom\nchegou cedo', "r2": "ok", "r3": " padded "}

    zips = os.path.join(folder, "customers.csv")
    with open(zips, "w", newline="") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\r\n")
        fh.write("c1,p1,01037,sao paulo,SP\r\nc2,,02000,,RJ\r\n")
    got = {r.customer_id: r for r in load_csv(spark, zips, "customers").collect()}
    assert got["c1"].customer_zip_code_prefix == "01037" and got["c1"].customer_state == "SP"
    assert got["c2"].customer_unique_id is None and got["c2"].customer_state == "RJ"


def load_csv_like(spark, folder):
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(folder)
    )

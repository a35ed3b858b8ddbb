"""Passage removal against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from mercato.llm.passages import remove_earlier_passages
from mercato.session import stored


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1 if doc is not None else 0):
            first[data[k : k + length]] = min(doc, first.get(data[k : k + length], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1 if doc is not None else 0):
            if first[data[k : k + length]] < doc:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((str(doc), len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


def test_removal_matches_a_plain_search(spark):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (49, 50, 51, 90, 400)]
    rows = [(k, noise(rng.randint(0, 80)) + rng.choice(passages) + noise(rng.randint(0, 80)) + rng.choice(passages)) for k in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 300), (63, "a" * 120 + "b"), (None, passages[4]), (5, passages[4]), rows[7], (64, passages[3])]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_passages(table).collect())
    assert got == plain(rows, 50)
    assert remove_earlier_passages(table.limit(0)).count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {p for folder in folders for p in Path(folder).rglob("shuffle_*")}
    before = files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert sum(r["count"] for r in table.collect()) == 1000
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not files() - before

"""Weights, scores and ranks of the importance draw equal a plain version over all words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm.resampling import drawn_documents, radix_ranked, resample, resampled_documents
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs: list[tuple], target: list[str], percent: int, min_words: int, longest: int, buckets: int) -> list[tuple]:
    """(doc_id, n_features, weight, score, rank) of every document."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    a, b = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[k] + 1) * a / ((s[k] + 1) * b))) for k in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, words))
    able = sorted((r for r in rows if r[0] is not None and r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    drawn = able[: percent * len(able) // 100]
    left = [r for r in rows if r[0] is None or r[4] < min_words] + able[len(drawn) :]
    return sorted([(*r[:4], k + 1) for k, r in enumerate(drawn)] + [(*r[:4], None) for r in left], key=repr)


def test_draw_equals_plain_version(spark):
    rng = random.Random(8)
    common, rare = [f"word{i}" for i in range(50)], [f"É{i}x" for i in range(50)]
    docs = [(i, " ".join(rng.choices(common + rare[: i % 50], k=rng.randint(0, 40)))) for i in range(200)]
    docs += [(None, "word1 " * 30), (300, None), (301, ""), (302, " ,; "), (303, "WORD1-word2\nword3 " * 3000), (5, docs[5][1])] + [(77, "word4 " * 25)] * 100
    target = [" ".join(rng.choices(rare, k=30)) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    ranked = resample(table, wanted, percent=30, min_words=10, longest_run=2, buckets=500).cache()
    got = sorted((tuple(r) for r in ranked.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=repr)
    assert got == plain_draw(docs, target, 30, 10, 2, 500)
    kept = drawn_documents(table, ranked)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in ranked.where("rank is not null").collect()}
    assert resample(table.limit(0), wanted).collect() == []
    even = resample(table, wanted.limit(0)).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted((tuple(r) for r in even.collect()), key=repr) == plain_draw(docs, [], 10, 20, 1, 10_000)


@pytest.mark.parametrize("digit_bits,tile_rows", [(3, 7), (12, 1 << 18)])
def test_radix_ranks_follow_the_composite_key(spark, digit_bits, tile_rows):
    rng = random.Random(2)
    keys = [(rng.choice([-(2**63), -5, -1, 0, 3, 2**63 - 1]), rng.randint(-40, 40)) for _ in range(300)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(5)
    ranked = radix_ranked(rows, ["a", "b"], digit_bits, tile_rows).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 301))
    assert [(r.a, r.b) for r in ranked] == sorted(keys)
    same = radix_ranked(rows.select(F.lit(1).alias("a")), ["a"], digit_bits, tile_rows)
    assert sorted(r.rank for r in same.collect()) == list(range(1, 301))


def test_documents_of_a_folder(spark):
    folder = data_dir("odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = sorted((tuple(r) for r in resampled_documents(spark, folder).collect()), key=repr)
    assert got == plain_draw(docs, target, 10, 20, 1, 10_000)

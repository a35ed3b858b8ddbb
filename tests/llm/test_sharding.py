"""Shards are equal in size, every place is taken once, and the shuffle does not depend on the partitioning."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.llm.sharding import SHARDS, sharded_documents, shuffle_into_shards, shuffled_place
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, shard string"


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 101, 1000, 4097])
def test_every_place_is_taken_once(spark, rows):
    numbers = spark.range(rows).select("id", shuffled_place(F.col("id"), rows, 9).alias("place")).collect()
    assert sorted(r.place for r in numbers) == list(range(rows))
    if rows > 100:
        assert sum(r.place == r.id for r in numbers) < 10
        near = sum(abs(a.place - b.place) < rows / 10 for a, b in zip(numbers, numbers[1:]))
        assert near < 0.35 * rows  # neighbours end up apart; a random shuffle has 0.19


def test_shards_differ_by_one_row_and_slots_have_no_gap(spark):
    # NULL ids and texts, empty texts, and one row repeated for a third of the table.
    rows = [(i, f"text {i}", "clash") for i in range(60)] + [(7, "same", "clash")] * 33 + [(None, None, None), (None, "", None), (3, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = shuffle_into_shards(docs, shards=5).collect()
    assert sorted(map(repr, (tuple(r.document) for r in placed))) == sorted(map(repr, rows))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffle_into_shards(docs.repartition(7), shards=5).collect()
    key = lambda r: repr(tuple(map(repr, r)))
    assert sorted(again, key=key) == sorted(placed, key=key)
    other = shuffle_into_shards(docs, shards=5, seed=2).collect()
    assert sorted(other, key=key) != sorted(placed, key=key)


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], SCHEMA)
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(docs).collect()) == [(0, 0), (1, 0)]
    assert shuffle_into_shards(docs.limit(0)).collect() == []


def test_documents_of_a_folder(spark):
    folder = data_dir("odd")
    placed = sharded_documents(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in texts)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == expected
    assert {(r.shard, r.slot) for r in placed} == {(n % SHARDS, n // SHARDS) for n in range(len(texts))}
    assert {(r.law, r.grown_shard) for r in placed} == {("rows", None)}

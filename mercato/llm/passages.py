"""Removal of passages that an earlier document has, byte by byte and exactly.

A match is a string of ``length`` bytes.  Each such string picks the smallest
hash among the ``ANCHOR``-byte strings in it, so equal strings pick the same
anchor wherever they stand, and neighbouring strings mostly share theirs: a
stretch of strings with one anchor is a unit.  Units are grouped by anchor.
A string reaches beyond its anchor by half of what is left of it, on one side at
least, so units that share an anchor but neither side of it have no string in
common and are dropped at once, as is text that occurs once.  Where a whole unit
stood in an earlier document, all of it goes; only at the edges of copied
passages, where units differ, are their strings looked at one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.lines import regrouped
from mercato.llm.text import byte_sums, range_hash, read_table, slices, text_bytes
from mercato.session import stored

LENGTH = 50
ANCHOR = 16
#: Bits of a text's hash kept beside each place in it, to tell apart texts that share an id.
TEXT_BITS = 20


def units(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first string (counted from the text's start), number of strings, number that reach far before the anchor, anchor and hash of each unit.

    ``anchor`` holds 32 bits of the anchor's hash, 16 of that with what stands before it, and 16 of that with what follows.
    A side that no string of the unit reaches far into is replaced by the unit's own hash, which only equal units share.
    """
    n, width, half = len(data) - length + 1, length - ANCHOR + 1, (length - ANCHOR) // 2
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = byte_sums(data)
    at = np.arange(n + width - 1)
    hashes, size = range_hash(sums, at, at + ANCHOR), 1
    lower = lambda a, b: np.where(hashes[b] < hashes[a], b, a)  # the first of equal ones
    while 2 * size <= width:  # smallest of 2, 4, 8 ... neighbours
        at, size = lower(at[:-size], at[size:]), 2 * size
    anchor = lower(at[:n], at[width - size : width - size + n])
    inside = np.zeros(n + 2, bool)
    starts, ends = np.minimum(bounds[:-1], n), np.minimum(bounds[1:] - length + 1, n)
    some = np.flatnonzero(ends > starts)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts[some], 1)
    np.add.at(steps, ends[some], -1)
    inside[1:-1] = np.cumsum(steps[:-1]) > 0
    change = np.ones(n + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    change[starts[some]] = True
    first = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:]))
    text, place, low = np.searchsorted(bounds, first, side="right") - 1, anchor[first], np.uint64(0xFFFF)
    n_strings, unit = last - first + 1, range_hash(sums, first, last + length)
    early = np.clip(place - half - first + 1, 0, n_strings)
    before = np.where(early > 0, range_hash(sums, np.maximum(place - half, bounds[text]), place + ANCHOR), unit) & low
    after = np.where(early < n_strings, range_hash(sums, place, np.minimum(place + ANCHOR + half, bounds[text + 1])), unit) & low
    key = hashes[place] >> np.uint64(32) << np.uint64(32) | before << np.uint64(16) | after
    return text, first - bounds[text], n_strings, early, key, unit


def text_tag(column: str = "text"):
    """``TEXT_BITS`` bits of the text's hash."""
    return F.xxhash64(column).bitwiseAND((1 << TEXT_BITS) - 1)


def earlier_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Strings that also start in a document with a smaller id: ``doc_id``, ``tag``, and ``found`` (first string, number).

    Places, and strings at edges, travel in as few and short columns as will do:
    there are many of each, and they decide how much disk the job takes.
    """
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", text_tag().alias("tag"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def placed(part: pa.RecordBatch, text: np.ndarray, at: np.ndarray) -> list[pa.Array]:
        tag = part.column("tag").to_numpy(zero_copy_only=False)
        return [part.column("doc_id").take(pa.array(text)), pa.array(at << TEXT_BITS | tag[text])]

    def split(batches):
        for part in slices(batches):
            text, first, n, early, anchor, unit = units(*text_bytes(part.column("text")), length)
            hashes = [pa.array(x.view(np.int64)) for x in (anchor, unit)]
            yield pa.RecordBatch.from_arrays([*placed(part, text, (first * length + n - 1) * (length + 1) + early), *hashes], names=["doc_id", "place", "key", "unit"])

    def strings(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part.column("text"))
            sums, spans = byte_sums(data), part.column("spans")
            text = np.repeat(np.arange(part.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
            first, n = (spans.flatten().field(k).to_numpy() for k in ("first", "n"))
            text = np.repeat(text, n)
            start = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hashed = range_hash(sums, bounds[text] + start, bounds[text] + start + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([*placed(part, text, start), pa.array(hashed)], names=["doc_id", "place", "string"])

    tag, at = F.col("place").bitwiseAND((1 << TEXT_BITS) - 1).alias("tag"), F.shiftright("place", TEXT_BITS)
    packed = rows.mapInArrow(split, f"doc_id {kind}, place long, key long, unit long").repartition(F.shiftright("key", 32))
    ranged = packed.select("doc_id", "place", "unit", F.shiftright("key", 32).alias("anchor"), F.shiftright("key", 16).bitwiseAND(0xFFFF).alias("before"), F.col("key").bitwiseAND(0xFFFF).alias("after"))
    for side in ("before", "after"):
        same = Window.partitionBy("anchor", side)
        ranged = ranged.withColumns({f"{side}_shared": F.min("doc_id").over(same) < F.max("doc_id").over(same), f"{side}_mixed": F.min("unit").over(same) != F.max("unit").over(same)})
    shared = ranged.where("before_shared or after_shared").withColumn("earliest", F.min("doc_id").over(Window.partitionBy("anchor", "unit")))
    early, unit = at % (length + 1), F.floor(at / (length + 1))
    shared = shared.select("doc_id", tag, F.floor(unit / length).alias("first"), (unit % length + 1).alias("n"), early.alias("early"), (F.col("doc_id") > F.col("earliest")).alias("whole"), "before_shared", "before_mixed", "after_shared", "after_mixed")
    # of a unit that is not whole, only the strings that reach into a shared side are looked at
    skipped = F.when(F.col("before_shared") & F.col("before_mixed"), 0).otherwise(F.col("early"))
    end = F.when(F.col("after_shared") & F.col("after_mixed"), F.col("n")).otherwise(F.col("early"))
    skipped, end = (F.when(F.col("whole"), x).otherwise(y) for x, y in ((0, skipped), (F.col("n"), end)))
    shared = stored(shared.select("doc_id", "tag", (F.col("first") + skipped).alias("first"), (end - skipped).alias("n"), "whole").where("n > 0"))
    whole = shared.where("whole").select("doc_id", "tag", "first", "n")
    edges = shared.where("not whole").groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    single = rows.join(regrouped(edges), ["doc_id", "tag"]).mapInArrow(strings, f"doc_id {kind}, place long, string long")
    single = single.withColumn("earliest", F.min("doc_id").over(Window.partitionBy("string"))).where("doc_id > earliest")
    found = whole.unionByName(single.select("doc_id", tag, at.alias("first"), F.lit(1).cast("long").alias("n")))
    return stored(found.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "n")).alias("found")))


def remove_earlier_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte of ``text`` covered by ``length`` bytes that also start in a document with a smaller ``doc_id``.

    Matches never run across documents, and are judged on the input, not on
    what is left.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes).  NULL and
    shorter texts lose nothing; documents without an id, or with the same id,
    do not count as earlier.
    """
    found = regrouped(earlier_strings(documents, length)).select(F.col("doc_id").alias("found_id"), F.col("tag").alias("found_tag"), "found")
    rows = documents.select("doc_id", "text").withColumn("tag", text_tag())
    joined = rows.join(found, (F.col("doc_id") == F.col("found_id")) & (F.col("tag") == F.col("found_tag")), "left")

    def cut(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part.column("text"))
            found = part.column("found")
            text = np.repeat(np.arange(part.num_rows), pc.fill_null(found.value_lengths(), 0).to_numpy(zero_copy_only=False))
            first, n = (found.flatten().field(k).to_numpy() for k in ("first", "n"))
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, bounds[text] + first, 1)
            np.add.at(steps, bounds[text] + first + n - 1 + length, -1)
            gone = np.cumsum(steps[:-1]) > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[bounds[:-1][np.diff(bounds) > 0]] = gone[bounds[:-1][np.diff(bounds) > 0]]
            total, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
            kept = data[~gone].tobytes()
            edges = bounds - total[bounds]
            texts = [kept[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            counts = [pa.array(np.diff(x), pa.int64()) for x in (bounds, total[bounds], spans[bounds])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, pa.array(texts, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "found").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to 50-byte matches with earlier ones, and a digest of what stays."""
    kept = remove_earlier_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

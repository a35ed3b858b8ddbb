"""Benchmark decontamination: find benchmark passages word for word in documents.

A passage is a run of ``window`` consecutive words of a benchmark item (a
shorter item is one run).  The runs are joined to the documents as sets of
word shingles with prefix filtering: shingles are ordered by how rare they are
in the documents, and since a run must be contained whole, its rarest shingle
alone is a necessary prefix.  Only documents' positions that hold such a
shingle are looked at; the run must then fit between the document's first and
last word, and its words must match exactly.

The benchmark is the stated, small side: it is read in blocks of bounded size,
and each block travels to the tasks and meets all documents there, so
documents are never shuffled and a frequent passage costs no more than a rare one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.text import HashSet, prefix_sums, range_hash, read_table, shingle_hashes, slices, text_bytes, words

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 8 << 20
PAIRS_AT_ONCE = 1 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@dataclass
class Passages:
    """Distinct runs of a block of items, with the shingles of each and the items that hold it."""

    hashes: np.ndarray
    sizes: np.ndarray
    shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by shingle size: hash, run, offset in the run
    items: list[list[str]]


def passages(texts: list[str], ids: list[list[str]], window: int) -> Passages:
    """All distinct runs of ``texts``; ``ids`` are the items that have each text."""
    hashes, bounds = words(*text_bytes(pa.array(texts, pa.string())))
    sums, counts = prefix_sums(hashes), np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
    text = np.repeat(np.arange(len(texts)), runs)
    starts = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    sizes = np.minimum(counts[text], window)
    values, first, which = np.unique(range_hash(sums, starts, starts + sizes), return_index=True, return_inverse=True)
    items: list[set[str]] = [set() for _ in values]
    for run, owner in zip(which, text, strict=True):
        items[run].update(ids[owner])
    starts, sizes = starts[first], sizes[first]
    shingles = {}
    for size in np.unique(np.minimum(sizes, SHINGLE)):
        own = np.flatnonzero(np.minimum(sizes, SHINGLE) == size)
        each = sizes[own] - size + 1
        run = np.repeat(own, each)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each)
        shingles[int(size)] = range_hash(sums, starts[run] + offset, starts[run] + offset + size), run, offset
    return Passages(values, sizes, shingles, [sorted(x) for x in items])


def shingle_counts(documents: DataFrame, found: Passages) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """How often the documents hold each shingle of the runs, by shingle size."""
    sets = {size: HashSet(x[0]) for size, x in found.shingles.items()}

    def count(batches):
        totals = {size: np.zeros(len(s.hashes), np.int64) for size, s in sets.items()}
        for part in slices(batches):
            hashes, bounds = words(*text_bytes(part.column("text")))
            for size, s in sets.items():
                which = s.find(shingle_hashes(hashes, bounds, size)[0])[1]
                totals[size] += np.bincount(which, minlength=len(s.hashes))
        for size, n in totals.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), size), pa.int32()), pa.array(some, pa.int64()), pa.array(n[some])], names=["size", "nth", "n"]
            )

    out = {size: (s.hashes, np.zeros(len(s.hashes), np.int64)) for size, s in sets.items()}
    counted = documents.select("text").mapInArrow(count, "size int, nth long, n long")
    for row in counted.groupBy("size", "nth").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["size"]][1][row["nth"]] = row["n"]
    return out


def rarest_shingles(
    found: Passages, counts: dict[int, tuple[np.ndarray, np.ndarray]]
) -> dict[int, tuple[HashSet, np.ndarray, np.ndarray, np.ndarray]]:
    """Each run's rarest shingle: the set of them, and for each the runs and offsets, gathered."""
    out = {}
    for size, (hashes, run, offset) in found.shingles.items():
        n = counts[size][1][np.searchsorted(counts[size][0], hashes)]
        order = np.lexsort((offset, hashes, n, run))
        first = order[np.unique(run[order], return_index=True)[1]]
        first = first[np.argsort(hashes[first], kind="stable")]
        prefix = HashSet(hashes[first])
        out[size] = prefix, np.searchsorted(hashes[first], prefix.hashes, side="right"), run[first], offset[first]
    return out


def occurrences(found: Passages, prefixes: dict, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of every run that occurs in a text."""
    sums = prefix_sums(hashes)
    starts, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (prefix, ends, run, offset) in prefixes.items():
        shingled, first_word = shingle_hashes(hashes, bounds, size, sums)
        at, which = prefix.find(shingled)
        word = first_word[at]
        each = np.diff(ends, prepend=0)[which]
        total = np.cumsum(each)
        done = 0
        while done < len(at):
            before = total[done - 1] if done else 0
            to = max(done + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
            n = each[done:to]
            nth = np.repeat(ends[which[done:to]] - np.cumsum(n), n) + np.arange(n.sum())
            start = np.repeat(word[done:to], n) - offset[nth]
            text = np.searchsorted(bounds, np.repeat(word[done:to], n), side="right") - 1
            end = start + found.sizes[run[nth]]
            fits = np.flatnonzero((start >= bounds[text]) & (end <= bounds[text + 1]))
            same = fits[range_hash(sums, start[fits], end[fits]) == found.hashes[run[nth[fits]]]]
            starts.append(start[same])
            runs.append(run[nth[same]])
            done = to
    return np.concatenate(starts), np.concatenate(runs)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: list[str] | None = None) -> DataFrame:
    """Benchmark passages in each row's whole ``text``.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``document`` (a struct
    of the columns ``carry``, by default all), ``n_words``, ``spans`` (word
    ranges covered by passages, merged) and ``items`` (sorted distinct ids, as
    text, of the items whose passages occur).  NULL and empty texts have no
    words, on either side; repeated rows are treated alike; an item without an
    id still covers words but is not named.  An empty benchmark finds nothing.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    kept = F.struct(*[F.col(f"`{c}`") for c in carry or documents.columns]).alias("document")
    rows = documents.select(kept, "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = sorted((r.text, sorted(r.ids)) for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator())
        found = passages([t for t, _ in part], [ids for _, ids in part], window)
        rows = rows.mapInArrow(_matcher(found, rarest_shingles(found, shingle_counts(documents, found)), block + 1 == blocks), rows.schema)
    return rows.select("document", "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _matcher(found: Passages, prefixes: dict, last: bool):
    """Adds one block's passages to the ranges and items found so far; the last block drops the text."""

    def match(batches):
        for part in slices(batches):
            hashes, bounds = words(*text_bytes(part.column("text")))
            starts, runs = occurrences(found, prefixes, hashes, bounds)
            text = np.searchsorted(bounds, starts, side="right") - 1
            items = part.column("items").to_pylist()
            for pair in np.unique(text * max(len(found.hashes), 1) + runs):
                items[pair // len(found.hashes)] += found.items[pair % len(found.hashes)]
            earlier = part.column("spans")
            owner = np.repeat(np.arange(part.num_rows), earlier.value_lengths().to_numpy(zero_copy_only=False))
            flat = earlier.flatten()
            starts = np.concatenate([starts, flat.field("start").to_numpy() + bounds[owner]])
            ends = np.concatenate([starts[: len(runs)] + found.sizes[runs], flat.field("end").to_numpy() + bounds[owner]])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("document"),
                    pa.nulls(part.num_rows, pa.string()) if last else part.column("text"),
                    pa.array(np.diff(bounds)),
                    merged_spans(starts, ends, bounds),
                    pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                ],
                names=part.schema.names,
            )

    return match


def merged_spans(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text, the ranges that [start, end) cover together, counted from its first word."""
    steps = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    covered = np.zeros(bounds[-1] + 2, bool)
    covered[1:-1] = np.cumsum(steps[:-1]) > 0
    edge = np.zeros(bounds[-1] + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(covered[1:] & (~covered[:-1] | edge))
    last = np.flatnonzero(covered[:-1] & (~covered[1:] | edge))
    text = np.searchsorted(bounds, first, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - bounds[text]), pa.array(last - bounds[text])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds), pa.int32()), spans)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )

"""Text columns as bytes: slicing Arrow batches and hashing words and windows with numpy.

Python workers receive Arrow batches whose size depends on the rows, not on
the text in them.  ``slices`` cuts them to a bounded number of text bytes, so
the arrays below stay small however long the documents are; a single longer
document forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``<name>.parquet``) of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_remainder(id_column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``; NULL ids count as 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor, F.lit(0))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batches`` with at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts (one more entry than texts); NULL is empty."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 21, 1 << (n + 1).bit_length()))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hash`` reads the hash of any stretch of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_for(len(values))[0][: len(values)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end), the same wherever a stretch stands."""
    return mix((sums[ends] - sums[starts]) * _powers_for(len(sums))[1][starts])


def byte_sums(data: np.ndarray) -> np.ndarray:
    """``prefix_sums`` over bytes."""
    return prefix_sums(_byte_values()[data])


def byte_classes(word_bytes: Iterable[int], lower: bool = True) -> np.ndarray:
    """Table from a byte to itself (A-Z to a-z) where it belongs to words, else to 0."""
    table = np.zeros(256, np.uint8)
    for b in word_bytes:
        table[b] = b + 32 if lower and 65 <= b <= 90 else b
    return table


#: Words of digits, ASCII letters and everything beyond ASCII.
ALNUM = byte_classes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Words of everything but ASCII white space.
NON_SPACE = byte_classes(b for b in range(256) if b not in (0x20, 9, 10, 11, 12, 13))
NON_SPACE[0] = 255  # the zero byte belongs to words too; 255 never occurs in UTF-8


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and where each text's words start (one more entry than texts)."""
    low = table[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(low, 0, out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # words never run from one text into the next
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return range_hash(byte_sums(low), starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(
    hashes: np.ndarray, bounds: np.ndarray, size: int, sums: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word of each run."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    return range_hash(prefix_sums(hashes) if sums is None else sums, starts, starts + size), starts


class HashSet:
    """Sorted distinct hashes; ``find`` gives the positions that hold one of them, and which."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        which = np.searchsorted(self.hashes, hashes[at])
        which[which == len(self.hashes)] = 0
        same = self.hashes[which] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[same], which[same]


def distinct_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and count of each distinct (text, hash) pair, texts in order."""
    keys = mix(hashes + mix(text.astype(np.uint64)))
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(first)
    return first[order], count[order]


def summed_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of distinct words with their counts from several."""
    word, which = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
    return word, np.bincount(which, np.concatenate([n for _, n in found]), len(word)).astype(np.int64)


def word_counts(documents: DataFrame, table: np.ndarray, per_document: bool) -> DataFrame:
    """How often each word (its hash) occurs in ``text``, or in how many documents: ``word``, ``n``."""

    def count(batches):
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches):
            hashes, bounds = words(*text_bytes(part.column("text")), table)
            if per_document:
                hashes = hashes[distinct_in_text(hashes, np.repeat(np.arange(part.num_rows), np.diff(bounds)))[0]]
            found.append(np.unique(hashes, return_counts=True))
            if len(found) == 32:
                found = [summed_counts(found)]
        if found:
            word, n = summed_counts(found)
            for at in range(0, len(word), 100_000):
                own = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(word[own].view(np.int64)), pa.array(n[own])], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))

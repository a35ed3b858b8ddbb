"""Best-fit packing of tokenized documents into training sequences of fixed length.

Only the number of pieces of each length matters for where they fit, and a
sequence holds few thousand tokens, so the plan is made from a histogram of at
most that many counts: lengths in falling order, each into the fullest
sequences with room, many alike at a time.  Pieces then take the planned slots
by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.text import read_table, slices
from mercato.llm.tokens import as_bytes, word_token_ids
from mercato.session import ensure_checkpoint_dir

CAPACITY = 4096
END_ID = 1
RANKS_PER_BLOCK = 1024

#: A run of slots: from rank ``first``, ``count`` sequences from ``sequence_id`` take ``each`` pieces, from ``offset``.
SLOTS = "length long, first long, count long, each long, sequence_id long, offset long"


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length; yields ``SLOTS`` rows.

    Sequences with equal room are kept as ranges and filled together, so the
    number of rows depends on the lengths and not on the number of pieces.
    """
    ranges: dict[int, list[tuple[int, int]]] = {}
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for room in [*sorted(r for r in ranges if r >= length), capacity]:
            if not left:
                break
            each = room // length
            if room == capacity:
                ranges[room] = [(opened, -(-left // each))]
                opened += -(-left // each)
            waiting = ranges.pop(room)
            while waiting and left:
                first, n = waiting.pop()
                full = min(n, left // each)
                for count, pieces in ((full, each), (int(full < n and left % each > 0), left % each)):
                    if count and pieces:
                        yield length, rank, count, pieces, first, capacity - room
                        ranges.setdefault(room - pieces * length, []).append((first, count))
                        first, n, rank, left = first + count, n - count, rank + count * pieces, left - count * pieces
                if n:
                    waiting.append((first, n))
            if waiting:
                ranges.setdefault(room, []).extend(waiting)


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Every document's ids and one end, cut where longer than ``capacity``; ``nth`` counts the task's pieces of a length."""
    definition, end = Path(tokenizer).read_text(encoding="utf-8"), as_bytes([end_id])
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    rows = documents.select(kept, "text")
    schema = T.StructType([rows.schema["document"]])
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("ids", "binary"), ("task", "integer"), ("nth", "long")):
        schema = schema.add(name, kind)

    def cut(batches):
        store, seen, task = word_token_ids(definition), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for part in slices(batches):
            out = []
            for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                ids = store.of_text(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    size = len(own) // 4
                    out.append((row, piece, at // 4, size, zlib.crc32(own), own if keep_ids else None, task, seen[size]))
                    seen[size] += 1
            row, *columns = zip(*out, strict=True)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, pa_schema, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("document").take(pa.array(row)), *arrays], names=schema.names)

    pa_schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])
    return rows.mapInArrow(cut, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    ``tokenizer`` is the file of a tokenizer that drops white space.  Returns
    one row per piece: ``document`` (a struct of all columns but ``text``),
    ``piece``, ``start``, ``length``, ``ids_crc32`` (CRC-32 of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``; with
    ``keep_ids`` also ``ids``, in that form.  NULL and empty texts are a
    single end; repeated rows are packed one by one; no rows give no pieces.

    The pieces are written to the session's checkpoint folder first: ranks
    and histogram then agree even where lost tasks run again.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = tokenized_pieces(documents, tokenizer, capacity, end_id, keep_ids).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", rank).withColumn("block", F.floor(F.col("rank") / RANKS_PER_BLOCK))
    end = F.col("first") + F.col("count") * F.col("each")
    slots = (
        documents.sparkSession.createDataFrame(list(plan_slots(counts, capacity)), SLOTS)
        .withColumn("end", end)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / RANKS_PER_BLOCK), F.floor((F.col("end") - 1) / RANKS_PER_BLOCK))))
    )
    taken = ranked.join(slots, ["length", "block"]).where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    nth = F.col("rank") - F.col("first")
    return taken.select(
        "document",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence_id") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("each") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, by the lower-case word tokenizer."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return packed.select("document.*", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

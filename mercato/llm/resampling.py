"""Draws documents that resemble a target corpus, by importance resampling.

Both corpora are reduced to counts of hashed features.  A feature's gain is the
logarithm of how much likelier it is in the target; a document's weight is the
sum of its gains, looked up in one array.  Adding Gumbel noise to the weights
and keeping the highest scores draws documents without replacement, each with
a chance in proportion to its importance.

Ranks come from a radix sort on Spark.  Each pass orders the rows by one digit
of the key and keeps the order they had: rows are counted by tile and digit,
running sums of these counts tell where each tile's rows of a digit begin, and
a row's number within its tile and digit gives its new position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import idiv
from mercato.llm.lines import regrouped
from mercato.llm.text import ALNUM, read_table, slices
from mercato.session import stored

LONGEST_RUN = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
DIGIT_BITS = 10
TILE_ROWS = 1 << 13

_WORDS_ONLY = bytes(int(b) or 32 for b in ALNUM)


class FeatureBuckets(dict):
    """Bucket of a feature, by CRC-32; remembers up to a million features."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.buckets
        return bucket

    def of(self, text: bytes, longest_run: int) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of 1 to ``longest_run`` words."""
        words = text.translate(_WORDS_ONLY).split()
        runs = (map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) for size in range(2, longest_run + 1))
        return len(words), np.fromiter(map(self.__getitem__, chain(words, *runs)), np.int64)


def texts(part: pa.RecordBatch) -> Iterator[bytes]:
    """UTF-8 bytes of each text; none for NULL."""
    return (text or b"" for text in part.column("text").cast(pa.binary()).to_pylist())


def feature_counts(documents: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total, lookup = np.zeros(buckets, np.int64), FeatureBuckets(buckets)
        for part in slices(batches):
            for text in texts(part):
                found = lookup.of(text, longest_run)[1]
                if len(found):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed share in ``target`` to that in ``source``."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    ratios = (((float(t) + 1) * (all_source + n)) / ((float(s) + 1) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([np.floor(1000 * log(ratio)) for ratio in ratios]).astype(np.int64)


def weighted_documents(documents: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """``doc_id``, ``text_id`` (hash of the text), ``n_words``, ``n_features`` and ``weight``, the summed gains."""

    def weigh(batches):
        lookup = FeatureBuckets(len(gains))
        for part in slices(batches):
            found = [(words, len(at), int(gains[at].sum())) for words, at in (lookup.of(text, longest_run) for text in texts(part))]
            columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), *columns], names=["doc_id", "text_id", "n_words", "n_features", "weight"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {kind}, text_id long, n_words long, n_features long, weight long")


def radix_ranked(rows: DataFrame, keys: Sequence[str], digit_bits: int = DIGIT_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``rows`` with ``rank``, from 1 in ascending order of the whole-number columns ``keys``, the first one deciding.

    Rows equal in all keys keep the order they came in.  Bits that are the
    same in all rows are not sorted by.  ``keys`` hold no NULL.
    """
    rows = stored(rows.withColumn("position", F.monotonically_increasing_id()))
    ends = rows.agg(*[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]).first()
    if ends[0] is None:
        return rows.withColumnRenamed("position", "rank")
    varying = {k: ((ends[f"low_{k}"] ^ ends[f"high_{k}"]) & ((1 << 64) - 1)).bit_length() for k in keys}
    passes = [(k, shift) for k in reversed(keys) for shift in range(0, varying[k], digit_bits)]
    for key, shift in passes or [(keys[0], 0)]:
        unsigned = F.col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63)))
        digit = F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << digit_bits) - 1).cast("long"))
        rows = stored(_counting_pass(rows.withColumns({"digit": digit, "tile": idiv(F.col("position"), F.lit(tile_rows))})))
    return rows.withColumn("rank", F.col("position") + 1).drop("position")


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Stable order by ``digit``: each row's new ``position``, dense from 0."""
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = rows.groupBy("digit", "tile").agg(F.count("*").alias("n"))
    in_tiles = counts.withColumn("earlier_tiles", before(Window.partitionBy("digit").orderBy("tile")))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).withColumn("smaller_digits", before(Window.orderBy("digit")))
    starts = in_tiles.join(digits.drop("n"), "digit").select("digit", "tile", (F.col("earlier_tiles") + F.col("smaller_digits")).alias("start"))
    nth = F.row_number().over(Window.partitionBy("digit", "tile").orderBy("position"))
    placed = rows.withColumn("nth", nth).join(starts, ["digit", "tile"])
    return placed.withColumn("position", F.col("start") + F.col("nth") - 1).drop("digit", "tile", "nth", "start")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest_run: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, the likelier the more they resemble ``target``.

    Returns a row for each document: ``doc_id``, ``text_id`` (hash of the
    text), ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; NULL if
    not drawn).  Words are runs of digits, ASCII letters (A-Z as a-z) and all
    characters beyond ASCII; features are runs of 1 to ``longest_run`` words.

    The noise comes from the id alone, so a draw can be repeated.  Equal scores
    rank by the smaller id.  NULL, empty and shorter texts have a score and are
    never drawn; a document without an id has neither.  Repeated rows are
    scored alike and drawn one by one.  Without any target text all documents
    are weighed against an even distribution.
    """
    gains = bucket_gains(feature_counts(documents, longest_run, buckets), feature_counts(target, longest_run, buckets))
    hashed = F.conv(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256).substr(1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighted_documents(documents, gains, longest_run).withColumn("score", F.col("weight") + noise))
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    ranked = radix_ranked(scored.where(takes_part).withColumn("descending", F.bitwise_not("score")), ["descending", "doc_id"])
    drawn = percent * ranked.count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("descending")
    return ranked.unionByName(scored.where(~takes_part), allowMissingColumns=True).drop("n_words")


def drawn_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``resample`` has drawn; repeated rows stay if one of them was."""
    drawn = ranked.where("rank is not null").select(F.col("doc_id").alias("drawn_id"), F.col("text_id").alias("drawn_text")).distinct()
    same = (F.col("doc_id") == F.col("drawn_id")) & (F.xxhash64("text") == F.col("drawn_text"))
    return documents.join(regrouped(drawn), same, "left_semi")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the rank of the tenth that is drawn."""
    ranked = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")

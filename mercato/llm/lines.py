"""Removal of runs of lines that stood earlier in the corpus, by winnowing.

Each window of ``min_lines`` lines selects its smallest line hash as a
fingerprint, so any two copies of a run at least that long select the same
line.  Fingerprints that occur once are dropped at little cost; the positions
of the others are extended by the lines before and after them to whole
windows, and each window that an earlier document (or an earlier line) has too
is deleted.  Overlapping windows join into runs of any length.

A passage may also stand in fewer lines, as a paragraph does that is one line:
one or two lines with ``min_words`` words or more are a window of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import read_table

MIN_LINES = 3
MIN_WORDS = 50
#: A word between blanks; longer stretches, as in scripts without blanks, count once for every 16 characters.
WORD = r"\S{1,16}"


def regrouped(df: DataFrame) -> DataFrame:
    """``df`` dealt out afresh, so that a join with it shuffles both sides and Spark can split frequent keys."""
    return df.hint("rebalance")


def _fingerprints(lines: Column, min_lines: int) -> Column:
    """Selected lines: hash, position, and the hashes of up to ``min_lines`` - 1 lines on either side."""
    last = F.size(lines) - min_lines

    def selected(hashes: Column) -> Column:
        def at(i: Column) -> Column:
            window = F.slice(hashes, i + 1, F.lit(min_lines))
            return i + F.array_position(window, F.array_min(window)).cast("int") - 1

        positions = F.array_distinct(F.transform(F.sequence(F.lit(0), last), at))
        first = lambda p: F.greatest(p - (min_lines - 1), F.lit(0))
        return F.transform(
            positions,
            lambda p: F.struct(
                F.element_at(hashes, p + 1).alias("fingerprint"),
                first(p).alias("first"),
                F.slice(hashes, first(p) + 1, p - first(p) + min_lines).alias("around"),
            ),
        )

    hashed = F.transform(lines, lambda x: F.xxhash64(x))
    return F.when(last >= 0, F.element_at(F.transform(F.array(hashed), selected), 1))


def _wordy_windows(lines: Column, min_words: int) -> Column:
    """Single lines and pairs of lines with at least ``min_words`` words: hash, first line and number of lines."""

    def windows(counted: Column) -> Column:
        def of(size: int) -> Column:
            starts = F.filter(
                F.sequence(F.lit(1), F.size(counted)),
                lambda i: (i + size - 1 <= F.size(counted))
                & (F.aggregate(F.slice(counted, i, F.lit(size)), F.lit(0), lambda n, x: n + x["words"]) >= min_words),
            )
            return F.transform(
                starts,
                lambda i: F.struct(F.xxhash64(F.slice(counted, i, F.lit(size))["hash"]).alias("window"), (i - 1).alias("start"), F.lit(size).alias("size")),
            )

        return F.concat(of(1), of(2))

    counted = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    return F.element_at(F.transform(F.array(counted), windows), 1)


def repeated_windows(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows that stood earlier: ``doc_id``, ``digest`` of the text, ``found`` (``start`` and ``size`` in lines)."""
    prints = documents.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.explode(_fingerprints(F.split("text", "\n"), min_lines)).alias("p")
    ).select("doc_id", "digest", "p.*")
    shared = prints.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    windows = (
        prints.join(regrouped(shared), "fingerprint")
        .select("doc_id", "digest", "first", "around", F.explode(F.sequence(F.lit(0), F.size("around") - min_lines)).alias("i"))
        .select(F.struct("doc_id", "digest", (F.col("first") + F.col("i")).alias("start")).alias("place"), F.xxhash64(F.slice("around", F.col("i") + 1, F.lit(min_lines))).alias("window"), F.lit(min_lines).alias("size"))
    )
    wordy = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.explode(_wordy_windows(F.split("text", "\n"), min_words)).alias("w")).select("doc_id", "digest", "w.*")
    again = wordy.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    windows = windows.unionByName(wordy.join(regrouped(again), "window").select(F.struct("doc_id", "digest", "start").alias("place"), "window", "size"))
    earliest = windows.groupBy("window").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
    earliest = earliest.where(~F.col("earliest").eqNullSafe(F.col("latest"))).drop("latest")
    later = windows.join(regrouped(earliest), "window").where(~F.col("place").eqNullSafe(F.col("earliest")))
    return later.groupBy("place.doc_id", "place.digest").agg(F.collect_set(F.struct("place.start", "size")).alias("found"))


def drop_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every line within a run that stood earlier and has ``min_lines`` lines or ``min_words`` words.

    Earlier means in a document with a smaller ``doc_id`` (NULL first), or
    further up in the same one.  Returns ``document`` (a struct of all columns,
    with what is left of ``text``), ``n_lines`` and ``n_removed``.  NULL text
    stays NULL and has no lines; empty text is one empty line.  Rows with both
    the same id and the same text count as one document and are cut alike.
    """
    cut = regrouped(repeated_windows(documents, min_lines, min_words)).select(F.col("doc_id").alias("cut_id"), "digest", "found")
    columns = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*columns).alias("document"), F.xxhash64("text").alias("text_digest"))
    joined = rows.join(cut, F.col("document.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_digest") == F.col("digest")), "left")
    lines = F.split("document.text", "\n")
    removed = F.array_distinct(F.flatten(F.transform("found", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1))))
    marked = joined.withColumn("removed", removed).withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(left)
    return marked.select(
        F.struct(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns]).alias("document"),
        F.when(F.col("document.text").isNull(), 0).otherwise(F.col("n_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    ).withColumn("n_removed", F.greatest("n_removed", F.lit(0)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents have."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("document.doc_id", "n_lines", "n_removed", "document.text")

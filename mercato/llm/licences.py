"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts and templates are normalised alike: words between white space, in lower
case and without punctuation.  A notice may stand in a line of its own or fill a
paragraph, so both are compared.  Two sets of bigrams can only reach the
wanted coefficient if their sizes (counted with repeats) are close; that check
comes first and leaves few templates, mostly none, to intersect.

Whole licences and their standard headers span lines and paragraphs.  They are
compared with stretches of their own length anywhere in the document, by
distinct bigrams on both sides, and so are short notices within running text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import read_table

SIMILARITY = 0.8
NOTICE_WORDS = 40  # longer templates are not compared with single lines and paragraphs

#: Common short notices by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Released under the CC0 1.0 Universal Public Domain Dedication"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def licence_texts() -> tuple[tuple[str, str], ...]:
    """Full texts and standard headers by SPDX identifier, from the files beside this module."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return tuple((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text(encoding="utf-8")) for f in files)


def _words(text: Column) -> Column:
    """Words between white space, in lower case, without their punctuation."""
    pieces = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")
    return F.transform(pieces, lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}]+", ""))


def _short(unit: Column, most: int) -> Column:
    """False for units with over ``most`` words, found by counting blanks; the rare units with wider gaps pass."""
    blanks = F.length(unit) - F.length(F.replace(unit, F.lit(" "), F.lit("")))
    return (blanks <= most) | F.contains(unit, F.lit("  ")) | unit.startswith(" ") | unit.endswith(" ")


def _bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, repeats numbered so that each counts; ``words`` must be a plain column or variable."""
    pair = lambda i: F.concat_ws(" ", F.element_at(words, i), F.element_at(words, i + 1))
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), pair)
    numbered = lambda p: F.transform(p, lambda x, i: F.concat_ws(" ", x, F.size(F.filter(F.slice(p, F.lit(1), i), lambda y: y == x)).cast("string")))
    return _with(pairs, numbered)


def _with(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def template_bigrams(spark: SparkSession, templates: list[tuple[str, str]]) -> list[tuple[str, int, list[str]]]:
    """Each template's licence, number of word pairs and bigrams."""
    table = spark.createDataFrame(templates, "licence string, text string")
    table = table.select("licence", _words(F.col("text")).alias("words")).where(F.size("words") > 1)
    return [tuple(r) for r in table.select("licence", F.size("words") - 1, _bigrams(F.col("words"))).collect()]


def _with_pairs(table: DataFrame) -> DataFrame:
    """``table`` with the ``words`` of ``text`` (letters and digits, in lower case) and hashes of their neighbouring ``pairs``."""
    table = table.withColumn("words", F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " "))
    pair = lambda x, i: F.xxhash64(x, F.get("words", i + 1))
    return table.withColumn("pairs", F.slice(F.transform("words", pair), F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))))


def _with_stretches(table: DataFrame, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """``table`` with the ``stretches`` of ``words`` that are like a template and as long.

    A stretch that reaches ``similarity`` shares a known part of the template's
    pairs, so most documents need no comparison.  In the others, stretches a
    sixteenth of their length apart are compared first, with allowance for the
    distance, and then every one around those that pass, so none is missed.
    """
    known = _with_pairs(table.sparkSession.createDataFrame(templates, "licence string, text string"))
    known = [t for t in known.select("licence", F.size("pairs").alias("n"), F.array_distinct("pairs").alias("pairs")).collect() if t.n]
    if not known:
        return _with_pairs(table).withColumn("stretches", F.array().cast("array<struct<order:double,start:int,n:int,licence:string,whole:boolean>>"))
    part = similarity / (2 - similarity)
    array = F.array(
        *[
            F.struct(
                F.lit(t.licence).alias("licence"),
                F.lit(t.n).alias("n"),
                F.lit(len(t.pairs)).alias("size"),
                F.lit(max(1, t.n // 16)).alias("step"),
                F.lit(similarity - 2 * max(1, t.n // 16) / len(t.pairs) if t.n >= 32 else similarity).alias("coarse"),
                F.split(F.lit(" ".join(map(str, t.pairs))), " ").cast("array<bigint>").alias("pairs"),
            )
            for t in known
        ]
    )
    every = ",".join(f"{h}L" for h in sorted({h for t in known for h in t.pairs}))
    least = min(len(t.pairs) for t in known) * part

    def score(start: Column, t: Column) -> Column:
        own = F.slice("pairs", start, t["n"])
        return 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(F.array_distinct(own)) + t["size"])

    def alike(t: Column) -> Column:
        last = F.greatest(F.size("pairs") - t["n"] + 1, F.lit(1))
        starts = F.filter(F.sequence(F.lit(1), last + t["step"] - 1, t["step"]), lambda s: score(F.least(s, last), t) >= t["coarse"])
        around = lambda s: F.sequence(F.greatest(s - t["step"] + 1, F.lit(1)), F.greatest(F.least(s + t["step"] - 1, last), s - t["step"] + 1, F.lit(1)))
        scored = lambda i: F.struct((-score(i, t)).alias("order"), i.alias("start"), t["n"].alias("n"), t["licence"].alias("licence"), (t["n"] >= NOTICE_WORDS).alias("whole"))
        return F.array_distinct(F.transform(starts, lambda s: F.array_min(F.transform(around(s), scored))))

    def best(stretches: Column) -> Column:
        shared = lambda a, b: F.least(a["start"] + a["n"], b["start"] + b["n"]) - F.greatest(a["start"], b["start"])
        better = lambda a, b: (b < a) & (2 * shared(a, b) > F.greatest(a["n"], b["n"]))
        return F.filter(stretches, lambda a: ~F.exists(stretches, lambda b: better(a, b)))

    table = _with_pairs(table).withColumn("hits", F.expr(f"array_distinct(filter(pairs, p -> p IN ({every})))"))
    near = F.filter(array, lambda t: (F.size("hits") >= t["size"] * part) & (F.size(F.array_intersect("hits", t["pairs"])) >= t["size"] * part))
    found = F.filter(F.flatten(F.transform(near, alike)), lambda s: -s["order"] >= similarity)
    return table.withColumn("stretches", F.when(F.size("hits") >= least, _with(found, best)))


def find_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """Notices in each row's whole ``text`` that are like a template (licence, text), by default all known ones.

    Returns ``document`` (a struct of all columns) and ``notices``: for every
    line or paragraph that reaches ``similarity``, its best ``licence``, the
    ``score`` and the normalised ``notice``; equal scores go to the first licence
    by name.  Stretches like a whole licence or header follow, and those like a
    short notice whose licence no line or paragraph has.  NULL, empty and other texts without a notice have an empty list;
    repeated rows are treated alike.
    """
    templates = [*TEMPLATES, *licence_texts()] if templates is None else list(templates)
    template_sizes = template_bigrams(documents.sparkSession, [t for t in templates if len(t[1].split()) <= NOTICE_WORDS])
    known = [
        F.struct(F.lit(licence).alias("licence"), F.lit(n).alias("n"), F.array(*map(F.lit, grams)).alias("bigrams"))
        for licence, n, grams in template_sizes
    ]
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    none = F.array().cast("array<struct<licence:string,score:double,notice:string>>")
    if not templates:
        return documents.select(kept, none.alias("notices"))
    ratio = similarity / (2 - similarity)

    def best(words: Column) -> Column:
        n = F.size(words) - 1

        def compared(near: Column) -> Column:
            def scored(grams: Column) -> Column:
                dice = lambda t: 2 * F.size(F.array_intersect(grams, t["bigrams"])) / (n + t["n"])
                return F.array_min(F.transform(near, lambda t: F.struct((-dice(t)).alias("order"), t["licence"].alias("licence"))))

            return F.when(F.size(near) > 0, _with(_bigrams(words), scored))

        top = _with(F.filter(F.array(*known), lambda t: (n >= t["n"] * ratio) & (n * ratio <= t["n"])), compared)
        return _with(top, lambda x: F.struct(x["licence"].alias("licence"), (-x["order"]).alias("score"), F.array_join(words, " ").alias("notice")))

    notices = none
    if known:
        most = int(max(n for _, n, _ in template_sizes) / ratio) + 1
        lines = F.filter(F.split("text", "\n"), lambda u: _short(u, most))
        paragraphs = F.transform(F.split("text", r"\n\s*\n"), lambda p: F.replace(p, F.lit("\n"), F.lit(" ")))
        units = F.array_distinct(F.concat(lines, F.filter(paragraphs, lambda u: _short(u, most))))
        notices = F.filter(F.transform(F.transform(units, _words), best), lambda n: n["score"] >= similarity)
    found = _with_stretches(documents.select(kept, "text", F.coalesce(notices, none).alias("notices")), templates, similarity)
    more = F.filter("stretches", lambda s: s["whole"] | ~F.exists("notices", lambda n: n["licence"] == s["licence"]))
    more = F.transform(more, lambda s: F.struct(s["licence"].alias("licence"), (-s["order"]).alias("score"), F.array_join(F.slice("words", s["start"], s["n"] + 1), " ").alias("notice")))
    return found.select("document", F.when(F.size("stretches") > 0, F.concat("notices", more)).otherwise(F.col("notices")).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with the notices found."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")

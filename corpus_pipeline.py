"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, documents, data_dir) and returns a table, which
``run`` writes as Parquet and reads again as the next stage's documents.  All
but the last return the columns of ``documents``, whatever they are besides
``doc_id`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.decontaminate import find_passages
from mercato.llm.language import UNKNOWN, fit_language_model, label_languages
from mercato.llm.lines import drop_repeated_lines
from mercato.llm.near_duplicates import keep_one_of_each_class
from mercato.llm.packing import pack_documents
from mercato.llm.text import read_table
from mercato.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those that are NULL or have no letter."""
    return label_languages(docs, fit_language_model(docs)).where(F.col("lang_pred") != UNKNOWN).select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents have; drop documents of which nothing is left."""
    kept = drop_repeated_lines(docs)
    left = kept.where((F.col("n_removed") == 0) | (F.trim("document.text") != "")).select("document.*")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).where(F.size("spans") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens."""
    packed = pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("document.*", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

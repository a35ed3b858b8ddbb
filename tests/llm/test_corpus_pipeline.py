"""The corpus pipeline keeps clean documents and its stages keep the columns they got."""

from __future__ import annotations

import corpus_pipeline
from mercato.llm.text import read_table
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert 0.9 * before <= docs.count() <= before
    assert docs.select("doc_id").distinct().count() >= 0.8 * before

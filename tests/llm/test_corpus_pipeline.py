"""The whole pipeline on a small table."""

from __future__ import annotations

import os

import corpus_pipeline
from fedipost.llm.common import documents, stored


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = documents(spark, base)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stored(stage(spark, docs, base), "test")
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()

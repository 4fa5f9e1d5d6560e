"""The pipeline's stages on made-up documents: each decision takes effect and documents keep their columns."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages(spark, docs, texts):
    rows = docs.select("doc_id", "text", "lang", "source", "n").withColumnRenamed("n", "n_chars")
    results = []
    for name, stage in pipeline.STAGES:
        rows = stage(spark, rows, "").persist()
        results.append({r["doc_id"]: r.asDict() for r in rows.collect()})
        if name != "packing":
            assert rows.columns == pipeline.COLUMNS
    known, lines, distinct, mixed, packed = results
    assert {200, 202, 204, 211}.isdisjoint(known) and set(range(175)) <= set(known)
    assert set(range(100)) <= set(lines) and len(lines[170]["text"]) < len(texts[170])
    assert set(range(10)) <= set(distinct) and set(range(100, 125)).isdisjoint(distinct)
    assert set(packed) == set(mixed)


def test_stages_of_an_empty_table(spark, no_docs):
    rows = no_docs.select("doc_id", "text", "lang", "source", "n").withColumnRenamed("n", "n_chars")
    for _, stage in pipeline.STAGES:
        rows = stage(spark, rows, "")
        assert rows.count() == 0

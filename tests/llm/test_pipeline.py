"""The corpus pipeline over a folder of small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, small_dir)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        rest = {r.doc_id for r in result.collect()}
        assert rest <= ids and rest
        if i < 3:
            docs, ids = result, rest


def test_run(spark, mid_dir):
    result = corpus_pipeline.run(spark, mid_dir)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    assert result.columns == ["doc_id", "size", "text_crc32", "shard", "slot", *docs.columns[1:]]
    rows = sorted((r.shard, r.slot, r.doc_id, r.text) for r in result.collect())
    assert {r[2:] for r in rows} <= {(r.doc_id, r.text) for r in docs.collect()}
    assert len({r[2] for r in rows}) < len(rows)  # small sources are repeated
    beside = [a[2] for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and a[2] == b[2]]
    assert len(beside) <= len(rows) // 200  # as few as chance brings together in shards of some fifty rows


def test_stages_on_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0

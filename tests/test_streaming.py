"""Streaming jobs run to completion over staged files: per-batch laws, restarts, final updates."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from skein.plans import logs, topics as topic_plans
from skein.sinks import search
from skein.sources.tables import load_table
from skein.sources.topics import ENVELOPE_SCHEMA, read_topics
from skein.streaming import jobs

NOW = {"availableNow": True}


def _stage(spark, records, folder, parts, start_mtime=1_700_000_000):
    """Write ``records`` as ``parts`` Parquet files split by offset range, oldest first."""
    os.makedirs(folder, exist_ok=True)
    bounds = records.agg(F.max("offset")).first()[0] + 1
    step = -(-bounds // parts)
    for i in range(parts):
        part = records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"records-{i}.parquet")
        os.replace(os.path.join(path, name), target)
        os.utime(target, (start_mtime + i * 10, start_mtime + i * 10))


def _stream(spark, folder, topics):
    return read_topics(spark, "files", topics, {"maxFilesPerTrigger": "1", "pathGlobFilter": "records-*.parquet"}, path=folder)


def test_archive_batches_cover_every_record(spark, small_dir, tmp_out):
    recs = load_table(spark, small_dir, "topic_records").select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    src = os.path.join(tmp_out, "src")
    _stage(spark, recs, src, 2)
    topics = ["words", "products", "app_logs", "peg_logs"]
    prefix, counts = os.path.join(tmp_out, "arch"), os.path.join(tmp_out, "counts")
    jobs.archive_batches(_stream(spark, src, topics), prefix, counts, os.path.join(tmp_out, "cp"),
                         NOW).awaitTermination()
    sizes = spark.read.parquet(counts).collect()
    decoded = topic_plans.decode_topic_records(spark, small_dir)
    assert sum(r.records for r in sizes) == decoded.count()
    assert sorted(d for d in os.listdir(prefix)) == ["batch-0", "batch-1"]
    lines = spark.read.text(prefix + "/batch-*").count()
    assert lines == decoded.where(F.col("key").isNotNull() | F.col("value").isNotNull()).count()


def test_decode_to_table_once_per_record(spark, small_dir, tmp_out):
    recs = load_table(spark, small_dir, "topic_records").select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    src = os.path.join(tmp_out, "src")
    _stage(spark, recs, src, 3)
    table = os.path.join(tmp_out, "table")
    jobs.decode_to_table(_stream(spark, src, ["words", "products", "app_logs", "peg_logs"]), table,
                         os.path.join(tmp_out, "cp"), NOW).awaitTermination()
    got = spark.read.parquet(table).drop("batch_id")
    want = topic_plans.decode_topic_records(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_state_of_a_long_stream_stays_bounded(spark, tmp_out):
    """Twelve days of records, a day for each batch: two days of windows stay in the state, and no record ids."""
    days = spark.range(12 * 24 * 6).selectExpr(
        "'words' as topic", "0 as partition", "id as offset", "cast(null as binary) as key", "cast(concat('w', id % 5) as binary) as value",
        "timestamp_seconds(1767225600 + id * 600) as timestamp")
    _stage(spark, days.unionAll(days.where("offset % 7 = 0")), os.path.join(tmp_out, "src"), 12)
    jobs.on_time_records(_stream(spark, os.path.join(tmp_out, "src"), ["words"]), f"{tmp_out}/kept", f"{tmp_out}/cp-1", NOW).awaitTermination()
    assert spark.read.parquet(f"{tmp_out}/kept/records").count() == days.count()
    assert spark.read.parquet(f"{tmp_out}/kept/read/batch=11").count() == 1
    query = jobs.windowed_word_count(jobs.read_on_time(spark, f"{tmp_out}/kept", 1), f"{tmp_out}/out", f"{tmp_out}/cp-2", NOW, keep_for="2 days")
    query.awaitTermination()
    sizes = [sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress]
    assert sizes[0] == 144 and max(sizes) <= 4 * 144
    final = jobs.final_counts(spark, f"{tmp_out}/out", ["word", "start"], ["count"])
    assert final.count() == days.count() and final.where("count != 1").isEmpty()


def test_peg_upsert_snapshot_matches_batch(spark, small_dir, tmp_out):
    recs = load_table(spark, small_dir, "topic_records").select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    src = os.path.join(tmp_out, "src")
    _stage(spark, recs, src, 3)
    root = os.path.join(tmp_out, "snap")
    jobs.peg_log_upsert(_stream(spark, src, ["peg_logs"]), root, os.path.join(tmp_out, "cp"),
                        NOW).awaitTermination()
    got = spark.read.parquet(root).drop("part")
    want = logs.peg_log_upsert(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_upsert_rewrites_only_touched_parts(spark, tmp_out):
    path = os.path.join(tmp_out, "docs")
    docs = lambda rows: spark.createDataFrame(rows, "doc_id string, index string, doc_type string, body string, offset long")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}
    search.merge_into(docs([(f"d{i}", "i", "t", "old", 1) for i in range(40)]), path)
    before = files()
    for _ in range(2):  # the same batch again changes nothing
        search.merge_into(docs([("d7", "i", "t", "new", 2), ("d7", "i", "t", "older", 0)]), path)
        assert len(files().items() - before.items()) == 1 and len(before) == len(files())
        assert {r.doc_id: r.body for r in spark.read.parquet(path).collect()} == {f"d{i}": "new" if i == 7 else "old" for i in range(40)}

"""Structured Streaming jobs over topic envelopes and watched directories.

Every job takes a streaming DataFrame (from ``sources.topics.read_topics`` or a
file stream), a checkpoint location, and sink paths; it returns the started
``StreamingQuery``.  The transformations are the same functions the batch jobs
use.  Two families:

- micro-batch jobs (``foreachBatch``): each batch is processed on its own and
  written to a folder named by its batch id, so a replayed batch overwrites its
  own output; redeliveries are dropped by record id, in whatever order records
  arrive, with the seen ids kept in the checkpoint's state;
- stateful windowed counts in update mode: changed counts are emitted every
  trigger, and window state lives in the checkpoint.  They read the table that
  ``on_time_records`` keeps, because lateness is judged within each topic
  partition while a Spark watermark is one clock for all of them.  A restart, the
  borders of batches and records delivered again change no final count.

State is kept in RocksDB on the executors' disks, since the ids of all records
outgrow memory; a session that names another state store keeps that one.  It is cut
into at most ``STATE_PARTITIONS`` parts: every task of a batch reports on all parts,
so what the driver receives grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.json import is_json_object, to_compact_json
from skein.functions.text import split_spaces
from skein.operators.relational import last_per_key
from skein.operators.tokens import token_counts
from skein.operators.windows import windowed_count
from skein.plans.logs import level_window_counts
from skein.plans.topics import TRACKED_PRODUCTS, product_window_counts, status_messages
from skein.plans.words import ROUTES, classify, timed_word_tokens, word_window_counts
from skein.sinks import search
from skein.sources import logs as lg
from skein.sources import topics as tp


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
#: Most parts of a stream's state.  A checkpoint keeps the number that it began with.
STATE_PARTITIONS = 64


def _start(df: DataFrame, checkpoint: str, name: str | None, trigger: dict, batch_fn=None, mode: str = "append",
           stateful: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    if not stateful:
        return writer.start()
    # A query copies the settings of its session when it starts.
    conf = df.sparkSession.conf
    store, partitions = conf.get(STATE_STORE, None), conf.get(PARTITIONS)
    conf.set(STATE_STORE, store or DISK_STORE)
    conf.set(PARTITIONS, min(int(partitions), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set(PARTITIONS, partitions)
        if store is None:
            conf.unset(STATE_STORE)


def write_topic(df: DataFrame, transport: str, topic: str, path_or_servers: str, batch_id: int) -> None:
    """Write ``(key binary or NULL, value string)`` rows to an output topic.

    ``kafka`` uses Spark's Kafka sink (``path_or_servers`` is the bootstrap list);
    ``files`` writes JSON lines under ``<path>/<topic>/batch=<id>`` (overwriting that batch).
    """
    if transport == "kafka":
        (df.select(F.col("key").cast("binary"), F.col("value").cast("string")).write.format("kafka")
         .option("kafka.bootstrap.servers", path_or_servers).option("topic", topic).save())
    elif transport == "files":
        df.select(F.hex("key").alias("key"), "value").write.mode("overwrite").json(
            f"{path_or_servers.rstrip('/')}/{topic}/batch={batch_id}")
    else:
        raise ValueError(f"unknown transport {transport!r}")


def decode_to_table(records: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded record once to a Parquet table, resuming from the checkpoint."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        tp.decode(fresh).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/batch_id={batch_id}")

    return _start(tp.distinct_records(records), checkpoint, "decoded_records", trigger or {"processingTime": "1 second"}, batch_fn)


def micro_batch_word_count(records: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Count space-split words within each micro-batch of the words topic; nothing carries over."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("topic") == "words")
        values = tp.decode(fresh).where(F.col("value").isNotNull())
        tokens = values.select(F.explode(split_spaces(F.col("value"))).alias("token"))
        counts = token_counts(tokens).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "count")
        counts.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    return _start(tp.distinct_records(records), checkpoint, "micro_batch_word_count", trigger or {"processingTime": "2 seconds"}, batch_fn)


def archive_batches(records: DataFrame, prefix: str, counts_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch as ``key<TAB>value`` lines in its own folder and record its size."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        decoded = tp.decode(fresh).persist()
        lines = decoded.select(F.concat_ws("\t", "key", "value").alias("value")).where(
            F.col("key").isNotNull() | F.col("value").isNotNull())
        lines.write.mode("overwrite").text(f"{prefix.rstrip('/')}/batch-{batch_id}")
        size = decoded.agg(F.count(F.lit(1)).alias("records")).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "records")
        size.write.mode("overwrite").parquet(f"{counts_path.rstrip('/')}/batch={batch_id}")
        decoded.unpersist()

    return _start(tp.distinct_records(records), checkpoint, "archive_batches", trigger or {"processingTime": "100 seconds"}, batch_fn)


def on_time_records(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the records that are not late to the table ``<out>/records``, decoded, each once.

    A record is late when it is more than a day older than the newest record at a
    lower offset of its topic partition.  Batches must follow the offsets, as a
    broker delivers them; within a batch the order is free.  What is known of earlier
    batches is one row for each topic partition, its newest time and last offset.  It is
    kept per batch in ``<out>/read``, so a replayed batch starts from the same row.
    """
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{out}/read/batch={batch_id - 1}") if batch_id else None
        batch = batch.persist()
        tp.on_time_records(batch, before=before).write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        tp.read_so_far(batch, before).write.mode("overwrite").parquet(f"{out}/read/batch={batch_id}")
        batch.unpersist()

    return _start(records, checkpoint, "on_time_records", trigger or {"processingTime": "1 second"}, batch_fn, stateful=False)


def read_on_time(spark: SparkSession, out: str, files: int | None = None) -> DataFrame:
    """Stream of the records that ``on_time_records`` keeps in ``out``, ``files`` per batch (None: all present)."""
    schema = "topic string, partition int, offset long, key string, value string, timestamp timestamp"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(f"{out}/records")


def _chosen(records: DataFrame, topics: list[str], keep_for: str | None) -> DataFrame:
    """Records of ``topics``, as ``on_time_records`` keeps them.

    Without ``keep_for`` every window stays in the state, and counts are exact.  With
    it, windows that much older than the newest record leave the state, which then
    holds as many days however long the stream runs.  Counts stay exact as long as no
    record comes later than that after the newest one of all topic partitions.
    """
    chosen = records.where(F.col("topic").isin(*topics))
    return chosen if keep_for is None else chosen.withWatermark("timestamp", keep_for)


def _emit_updates(counts: DataFrame, out: str, checkpoint: str, name: str, trigger: dict | None,
                  messages: Callable[[DataFrame], dict[str, DataFrame]] | None = None, transport: str = "files",
                  target: str | None = None) -> StreamingQuery:
    """Write every trigger's changed counts to ``<out>/batch=<id>`` and their ``messages`` to output topics."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        for topic, rows in (messages(batch) if messages else {}).items():
            write_topic(rows, transport, topic, target or f"{out}-topics", batch_id)
        batch.unpersist()

    return _start(counts, checkpoint, name, trigger or {"processingTime": "1 second"}, sink, mode="update")


def final_counts(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """The last count emitted for each key; earlier ones are superseded."""
    return last_per_key(spark.read.parquet(out), keys, "batch", values)


def word_messages(counts: DataFrame) -> DataFrame:
    """Word counts as messages: a NULL key and a JSON value."""
    return counts.select(F.lit(None).cast("binary").alias("key"), to_compact_json(*(F.col(c) for c in (
        "word", "count", "start", "end"))).alias("value"))


def windowed_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        keep_for: str | None = None, transport: str = "files", target: str | None = None) -> StreamingQuery:
    """Word counts in 5-second windows of record time, also sent to the topic ``word-counts``.

    Records without a value cannot be decoded; they are skipped and counted in the
    query's observed metric ``undecodable`` (see ``StreamingQuery.lastProgress``).
    """
    chosen = _chosen(records, ["words"], keep_for).observe("undecodable", F.count(F.when(F.col("value").isNull(), 1)).alias("records"))
    return _emit_updates(word_window_counts(chosen.where(F.col("value").isNotNull())), out, checkpoint, "windowed_word_count",
                         trigger, lambda batch: {"word-counts": word_messages(batch)}, transport, target)


def hopping_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       keep_for: str | None = None, transport: str = "files", target: str | None = None) -> StreamingQuery:
    """Word counts in windows of 5 seconds that start every second, also sent to the topic ``hopping-word-counts``."""
    words = _chosen(records, ["words"], keep_for).where(F.col("value").isNotNull())
    return _emit_updates(word_window_counts(words, advance="1 second"), out, checkpoint, "hopping_word_count", trigger,
                         lambda batch: {"hopping-word-counts": word_messages(batch)}, transport, target)


def classified_word_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           keep_for: str | None = None, transport: str = "files", target: str | None = None) -> StreamingQuery:
    """Counts of the routed words only, each also sent to its own topic (ecount, fcount, scount)."""
    words = _chosen(records, ["words"], keep_for).where(F.col("value").isNotNull())
    counts = windowed_count(classify(timed_word_tokens(words)), ["topic", "word"], "timestamp", "5 seconds")
    return _emit_updates(counts, out, checkpoint, "classified_word_counts", trigger, lambda batch: {
        topic: word_messages(batch.where(F.col("topic") == topic)) for _, topic in ROUTES}, transport, target)


def windowed_product_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           keep_for: str | None = None, transport: str = "files", target: str | None = None) -> StreamingQuery:
    """Counts of the tracked products in 5-second windows, also sent to the topic ``product-status`` under the 4-byte id."""
    counts = product_window_counts(_chosen(records, ["products"], keep_for), TRACKED_PRODUCTS)
    return _emit_updates(counts, out, checkpoint, "windowed_product_count", trigger, lambda batch: {
        "product-status": status_messages(batch).select("key", "value")}, transport, target)


def log_level_window_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                            keep_for: str | None = None) -> StreamingQuery:
    """Log events per application and level in one-minute windows of record time."""
    events = lg.decode_logs(_chosen(records, ["app_logs", "peg_logs"], keep_for), keep_record_time=True)
    return _emit_updates(level_window_counts(events), out, checkpoint, "log_level_window_counts", trigger)


def error_hits(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, keep_for: str | None = None) -> StreamingQuery:
    """Append ``(session, partition, offset, app, timestamp)`` for every application error that may have hit a session.

    That is an error on a host on which the session was active up to five minutes later.
    Both sides are joined by host and five-minute bucket, so a busy host is spread over
    many keys.  A pair may be repeated in later batches.
    """
    events = lg.decode_logs(_chosen(records, ["app_logs", "peg_logs"], keep_for), keep_record_time=True)
    bucket = F.floor(F.unix_timestamp("timestamp") / 300)
    errors = events.where("topic = 'app_logs' and level = 'ERROR'").select(
        "hostname", "partition", "offset", "app", "timestamp", F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    active = events.where("topic = 'peg_logs' and key != ''").select(
        F.col("key").alias("session"), F.col("hostname").alias("host"), F.col("timestamp").alias("at"), bucket.alias("at_bucket"))
    hits = errors.join(active, F.expr(
        "hostname = host and bucket = at_bucket and at >= timestamp and at <= timestamp + interval 5 minutes"))
    hits = hits.select("session", "partition", "offset", "app", "timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(hits, checkpoint, "error_hits", trigger or {"processingTime": "1 minute"}, sink)


def wallclock_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         transport: str = "files", target: str | None = None) -> StreamingQuery:
    """Word counts in 5-second windows of processing time, also sent to the topic ``raw-word-counts``.

    Takes records as they come from the topics: none is late, and redeliveries count once.
    """
    words = tp.decode(tp.distinct_records(records.where(F.col("topic") == "words"))).where(F.col("value").isNotNull())
    counts = word_window_counts(words.withColumn("processed_at", F.current_timestamp()), time_col="processed_at")
    return _emit_updates(counts, out, checkpoint, "wallclock_word_count", trigger,
                         lambda batch: {"raw-word-counts": word_messages(batch)}, transport, target)


def peg_log_upsert(records: DataFrame, snapshot: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch's keyed log documents into the table ``snapshot`` (latest offset wins).

    The table is cut into ``search.PARTS`` parts by document id; a batch reads and
    replaces only the parts that hold its documents.  A replayed batch changes nothing.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        decoded = tp.decode(batch.where(F.col("topic") == "peg_logs"))
        search.merge_into(search.upsert_documents(decoded.where(is_json_object(F.col("value"))), "peg_logs", "peg"), snapshot)

    return _start(tp.distinct_records(records), checkpoint, "peg_log_upsert", trigger or {"processingTime": "1 second"}, batch_fn)

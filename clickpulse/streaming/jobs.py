"""Long-running streaming jobs: the counter, minute-window, burst and session jobs,
topic and upload ingestion, the keyed totals table and the event producer.

Each job takes a streaming DataFrame of records (Kafka-shaped, or uploaded
lines), output folders and a checkpoint folder, starts its queries and returns
them by name.  Offsets and state live in the checkpoint, so a stopped job
restarted on the same folders resumes after the last committed batch: file
sinks are exactly-once through their commit log, and the ``foreachBatch``
writers either land rows by key or replace the version a batch writes, so a
restart neither loses nor repeats rows.  The default trigger commits a batch every 5 seconds; a finite replay
passes ``{"availableNow": True}``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from clickpulse.functions import messages as M
from clickpulse.functions.codec import encode_json
from clickpulse.operators.cleaning import without_resends
from clickpulse.operators.decode import EVENT_FIELDS, TOPIC_EVENT_COLUMNS, UPLOAD_EVENT_COLUMNS, _fail_unless_accepted
from clickpulse.operators.decode import decode_records, decode_upload_lines
from clickpulse.operators.generator import draw_events, producer_records
from clickpulse.sources import fs
from clickpulse.streaming import analytics as A

EVERY_5_SECONDS = {"processingTime": "5 seconds"}
KAFKA_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.compression.type": "snappy"}


def start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = "append",
          fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a file sink at ``path`` with its own checkpoint."""
    writer = (df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or EVERY_5_SECONDS)))
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def _decoded_topic(records: DataFrame) -> DataFrame:
    return decode_records(records, keep=["partition", "offset", "timestamp"])


def _events(decoded: DataFrame) -> DataFrame:
    return decoded.where("accepted").select("partition", "offset", "timestamp", *EVENT_FIELDS)


def _rejects(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return decoded.where(~F.col("accepted")).select(
        "partition", "offset", F.call_function("make_valid_utf8", F.col("_text")).alias("value"), "reason",
        *(extra or []))


def _strict_events(records: DataFrame) -> DataFrame:
    decoded = _fail_unless_accepted(_decoded_topic(records), ["partition", "offset"])
    return decoded.select("partition", "offset", "timestamp", *EVENT_FIELDS)


def running_count_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> dict:
    """The counter job: lenient decode, a running count per user, one log line per
    event; undecodable records go to a rejects sink with their reason."""
    decoded = _decoded_topic(records)
    counts = A.stream_running_count(_events(decoded)).withColumn(
        "line", M.prefixed(M.COUNTER_PREFIX, M.counter_message(F.col("user_id"), F.col("event_count"))))
    return {"counts": start(counts, os.path.join(out, "counts"), os.path.join(checkpoint, "counts"), trigger),
            "rejects": start(_rejects(decoded), os.path.join(out, "rejects"), os.path.join(checkpoint, "rejects"),
                             trigger)}


def window_count_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     size_ms: int = 60000, delay_ms: int = 5000) -> dict:
    """The minute-window job: lenient decode, per-user counts in one-minute windows
    with a 5-second watermark, one log line per closed window, rejects reported.
    Rejected records don't move event time."""
    decoded = _decoded_topic(records)
    windows = A.stream_tumbling_count(_events(decoded), size_ms, delay_ms).withColumn(
        "line", M.prefixed(M.WINDOW_PREFIX, M.window_message(F.col("user_id"), F.col("event_count"),
                                                             F.col("window_start_ms"), F.col("window_end_ms"))))
    return {"windows": start(windows, os.path.join(out, "windows"), os.path.join(checkpoint, "windows"), trigger),
            "rejects": start(_rejects(decoded), os.path.join(out, "rejects"), os.path.join(checkpoint, "rejects"),
                             trigger)}


def window_count_wallclock_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                               size_ms: int = 60000, delay_ms: int = 5000) -> dict:
    """The minute-window job timed with a wall-clock fallback: an undecodable record
    takes the processing time as its event time, which moves the watermark (and
    can make the rest of a replayed history late); only decoded events are
    counted."""
    decoded = _decoded_topic(records)
    timed = decoded.withColumn("event_time", F.when(F.col("accepted"), F.col("event_time"))
                               .otherwise(F.current_timestamp()))
    windows = A.stream_tumbling_count(timed.withColumn("user_id", F.coalesce("user_id", F.lit(""))), size_ms,
                                      delay_ms, counted=F.col("accepted"))
    return {"windows": start(windows, os.path.join(out, "windows"), os.path.join(checkpoint, "windows"), trigger)}


def click_alert_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    size_ms: int = 30000, slide_ms: int = 5000, threshold: int = 10, delay_ms: int = 5000) -> dict:
    """The burst job: strict decode (the job fails on an undecodable record), one
    alert line per closed window with more than ``threshold`` clicks."""
    alerts = A.stream_burst_alerts(_strict_events(records), size_ms, slide_ms, threshold, delay_ms).withColumn(
        "line", M.prefixed(M.ALERT_PREFIX, M.alert_message(F.col("user_id"), F.col("click_count"))))
    return {"alerts": start(alerts, os.path.join(out, "alerts"), os.path.join(checkpoint, "alerts"), trigger)}


def session_watch_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      gap_ms: int = 30000, delay_ms: int = 5000, strict: bool = True) -> dict:
    """The session job: acknowledge each event and report re-armed inactivity
    timeouts in one log; strict decode by default."""
    events = _strict_events(records) if strict else _events(_decoded_topic(records))
    activity = A.stream_session_activity(events, gap_ms, delay_ms)
    line = F.when(F.col("kind") == "received", M.received_message(F.col("user_id"), F.col("ts_ms"))) \
        .otherwise(M.timeout_message(F.col("user_id"), F.col("ts_ms")))
    activity = activity.withColumn("line", line)
    return {"activity": start(activity, os.path.join(out, "activity"), os.path.join(checkpoint, "activity"),
                              trigger)}


class LateRowCounter(StreamingQueryListener):
    """Rows that stateful operators dropped behind the watermark, by query id.

    Register it with ``spark.streams.addListener`` before a query starts: a query itself
    only keeps its last progress reports, so a sum over those would fall short.
    """

    def __init__(self) -> None:
        self.dropped: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self.dropped.setdefault(str(event.id), 0)

    def onQueryProgress(self, event) -> None:
        query = str(event.progress.id)
        late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self.dropped[query] = self.dropped.get(query, 0) + late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


# Offsets per landing folder within a topic partition.
LANDING_BLOCK = 1 << 20
LANDING = "_landing"


def topic_landing(partition: F.Column, offset: F.Column) -> F.Column:
    """Landing folder of a topic record: its partition and block of offsets."""
    return F.concat_ws("-", partition.cast("string"), F.floor(offset / F.lit(LANDING_BLOCK)).cast("string"))


def upload_landing(file_name: F.Column) -> F.Column:
    """Landing folder of an uploaded line: the date and hour in its file name."""
    hour = F.regexp_extract(file_name, r"dt=([0-9-]+)/hr=([0-9]+)", 0)
    return F.when(hour != "", F.regexp_replace(hour, "[^0-9-]", "")).otherwise(F.lit("undated"))


def land_once(batch: DataFrame, table_dir: str, keys: list[str]) -> None:
    """Append the rows of ``batch`` whose ``keys`` the table doesn't hold yet.

    The table is partitioned by ``_landing``; only the folders the batch touches are
    read back (partition pruning), so the check stays bounded by the batch.  Any
    replay of a batch, or a rerun over records already landed, adds nothing twice.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(LANDING).distinct().collect()]
    if not touched:
        return
    fresh = batch
    if fs.exists(spark, table_dir):
        existing = spark.read.parquet(table_dir).where(F.col(LANDING).isin(touched)).select(*keys)
        fresh = batch.join(existing, keys, "left_anti")
    fresh.write.mode("append").partitionBy(LANDING).parquet(table_dir)


def _landing_writer(events_dir: str, quarantine_dir: str, keys: list[str], split, reject_keys: list[str] | None = None):
    """A ``foreachBatch`` writer landing events and quarantine rows once each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            events, rejects = split(batch)
            land_once(events, events_dir, keys)
            land_once(rejects, quarantine_dir, reject_keys or keys)
        finally:
            batch.unpersist()
    return write


def ingest_topic(records: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Land the topic as an events table and a quarantine table of undecodable
    records with reasons.  Rows are keyed by ``(partition, offset)`` and landed
    only when absent, so restarts, replays and reruns land each record once."""
    decoded = _decoded_topic(records).withColumn(LANDING, topic_landing(F.col("partition"), F.col("offset")))

    def split(batch: DataFrame):
        return (batch.where("accepted").select(*TOPIC_EVENT_COLUMNS, LANDING),
                _rejects(batch, extra=[LANDING]))
    writer = _landing_writer(events_dir, quarantine_dir, ["partition", "offset"], split)
    return (decoded.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_5_SECONDS)).start())


CLEAN_SCHEMA = "src_partition int, src_offset bigint, topic string, key binary, value binary"


def clean_topic_job(records: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str,
                    topic: str = "member-activity-clean", trigger: dict | None = None) -> StreamingQuery:
    """Land a clean copy of the topic: keyed by user, without resends, rejected records in a quarantine.

    A resend has the send time of its original, so the clean table is laid out by the hour
    of sending and a batch is only compared with the hours it touches, however late a
    resend comes.  ``publish_clean_topic`` sends the table's records on.
    """
    decoded = _decoded_topic(records)

    def split(batch: DataFrame):
        sent = without_resends(batch)
        value = encode_json(*[F.col(c) for c in ("user_id", "event_id", "event_type", "page_id", "ts_ms")])
        hour = F.floor(F.unix_seconds("timestamp") / 3600)
        clean = sent.select(
            F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), F.lit(topic).alias("topic"),
            F.encode("user_id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
            F.col("timestamp").alias("sent_at"), F.sha2("_text", 256).alias("source_digest"),
            F.concat(F.lit("hour-"), hour.cast("string")).alias(LANDING))
        rejects = batch.withColumn(LANDING, topic_landing(F.col("partition"), F.col("offset")))
        return clean, _rejects(rejects, extra=[LANDING])
    writer = _landing_writer(clean_dir, quarantine_dir, ["src_partition", "sent_at", "source_digest"], split,
                             ["partition", "offset"])
    return (decoded.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_5_SECONDS)).start())


def publish_clean_topic(spark, clean_dir: str, servers: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send what ``clean_topic_job`` lands to Kafka, from the clean table's new files on."""
    landed = spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_dir)
    return start_kafka(landed.select("topic", "key", "value"), servers, checkpoint, trigger=trigger)


def ingest_uploads(lines: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Ingest uploaded JSON-lines files (a file stream, oldest first) into events
    and a quarantine of bad lines.  The file source remembers processed files in
    its checkpoint, so a file is read once; a copy under a new name is new.  Rows
    are keyed by ``(file_name, line_no)`` and landed only when absent."""
    decoded = (decode_upload_lines(lines, keep=["file_name", "line_no"])
               .withColumn(LANDING, upload_landing(F.col("file_name"))))

    def split(batch: DataFrame):
        return (batch.where("accepted").select(*UPLOAD_EVENT_COLUMNS, LANDING),
                batch.where(~F.col("accepted")).select("file_name", "line_no", F.col("_text").alias("value"),
                                                       "reason", LANDING))
    writer = _landing_writer(events_dir, quarantine_dir, ["file_name", "line_no"], split)
    return (decoded.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_5_SECONDS)).start())


def upload_window_count_job(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                            size_ms: int = 60000, delay_ms: int = 5000) -> dict:
    """The minute-window job over a landing folder of uploaded files."""
    decoded = decode_upload_lines(lines, keep=["file_name", "line_no"])
    events = decoded.where("accepted").select(*UPLOAD_EVENT_COLUMNS)
    windows = A.stream_tumbling_count(events, size_ms, delay_ms)
    return {"windows": start(windows, os.path.join(out, "windows"), os.path.join(checkpoint, "windows"), trigger)}


def combined_window_job(records: DataFrame, lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        size_ms: int = 60000, delay_ms: int = 5000) -> dict:
    """The minute-window job over the topic and the landing folder of uploads together."""
    uploads = decode_upload_lines(lines, keep=["file_name", "line_no"]).where("accepted")
    windows = A.stream_combined_count(_events(_decoded_topic(records)), uploads, size_ms, delay_ms)
    return {"windows": start(windows, os.path.join(out, "windows"), os.path.join(checkpoint, "windows"), trigger)}


def read_landed(spark, path: str, schema: str) -> DataFrame:
    """Read a table ``ingest_topic`` / ``ingest_uploads`` landed, without its folder column."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[c.split()[0] for c in schema.split(", ")])


def upsert_user_totals(records: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                       compact_every: int = 8) -> StreamingQuery:
    """Keep ``user_id, event_count, last_ts_ms`` per user, merged by each micro-batch.

    Batch ``b`` writes its own per-user totals as delta ``b``, touching only the
    users it saw; every ``compact_every`` batches the latest base and the deltas
    after it are merged into base version ``b``.  ``read_user_totals`` reads the
    latest base plus the later deltas.  Every file a batch writes is a function of
    the batch and of earlier versions, so a replayed batch rewrites the same
    content and nothing is counted twice.  Batch numbers belong to a checkpoint, so a
    table only takes the batches of the checkpoint it was started with.
    """
    _claim_table(records.sparkSession, table_dir, checkpoint)
    events = _events(_decoded_topic(records))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_totals(batch, batch_id, table_dir, compact_every)
    return (events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_5_SECONDS)).start())


def _claim_table(spark, table_dir: str, checkpoint: str) -> None:
    """Note the checkpoint that writes a table; fail when the table has another one."""
    note = os.path.join(table_dir, "checkpoint")
    if not fs.exists(spark, os.path.join(note, "_SUCCESS")):
        spark.createDataFrame([(checkpoint,)], "path string").coalesce(1).write.mode("append").parquet(note)
    owner = spark.read.parquet(note).first()["path"]
    if owner != checkpoint:
        raise ValueError(f"{table_dir} is kept by the query with checkpoint {owner}")


def merge_into_totals(events: DataFrame, batch_id: int, table_dir: str, compact_every: int = 8) -> None:
    """Merge one micro-batch of events into the totals table as delta ``batch_id``,
    compacting when ``batch_id + 1`` is a multiple of ``compact_every``."""
    delta = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"),
                                          F.max("ts_ms").alias("last_ts_ms"))
    delta.write.mode("overwrite").parquet(os.path.join(table_dir, "deltas", f"b={batch_id}"))
    if (batch_id + 1) % compact_every == 0:
        merged = _totals_upto(events.sparkSession, table_dir, batch_id)
        merged.write.mode("overwrite").parquet(os.path.join(table_dir, "base", f"v={batch_id}"))


def _versions(spark, folder: str, prefix: str) -> list[int]:
    """Numbers of the complete ``<prefix><n>`` folders under ``folder``."""
    out = []
    for name in fs.list_names(spark, folder):
        if name.startswith(prefix) and fs.exists(spark, os.path.join(folder, name, "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _totals_upto(spark, table_dir: str, last_batch: int | None = None) -> DataFrame:
    """Totals per user from the latest base at or below ``last_batch`` and the deltas
    after it, up to ``last_batch`` (all when None)."""
    limit = last_batch if last_batch is not None else float("inf")
    bases = [v for v in _versions(spark, os.path.join(table_dir, "base"), "v=") if v <= limit]
    base = bases[-1] if bases else -1
    deltas = [b for b in _versions(spark, os.path.join(table_dir, "deltas"), "b=") if base < b <= limit]
    paths = ([os.path.join(table_dir, "base", f"v={base}")] if bases else []) + \
        [os.path.join(table_dir, "deltas", f"b={b}") for b in deltas]
    schema = "user_id string, event_count bigint, last_ts_ms bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(*paths)
    return parts.groupBy("user_id").agg(F.sum("event_count").cast("bigint").alias("event_count"),
                                        F.max("last_ts_ms").alias("last_ts_ms"))


def read_user_totals(spark, table_dir: str) -> DataFrame:
    """The current totals table written by ``upsert_user_totals``."""
    return _totals_upto(spark, table_dir)


def synthetic_event_stream(spark, profiles: DataFrame, weights: DataFrame, profile: str,
                           rows_per_batch: int = 10000, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Synthetic events of one profile as a stream, ``rows_per_batch`` per batch,
    seq 0 upwards until the profile's ``total_events``; keyed JSON records."""
    chosen = profiles.where(F.col("profile") == profile)
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
            .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism)).load())
    seqs = (rate.select(F.lit(profile).alias("profile"), F.col("value").cast("bigint").alias("seq"))
            .join(F.broadcast(chosen.select("profile", "total_events")), "profile")
            .where(F.col("seq") < F.col("total_events")).drop("total_events"))
    return producer_records(draw_events(seqs, chosen, weights, seed))


def write_kafka(df: DataFrame, servers: str, topic: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``key, value`` (and optionally ``topic``) records to Kafka as the producer
    does: acknowledged by all replicas, 3 retries, snappy compression."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in {**KAFKA_PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def start_kafka(df: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                trigger: dict | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream ``key, value`` records to Kafka with the producer's delivery settings."""
    writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)))
    for k, v in {**KAFKA_PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()

"""Named batch analytics over a folder of tables.

Each function takes a SparkSession and a folder holding one ``<name>.parquet``
per table (``activity_records``, ``upload_lines``, ``offset_commits``,
``producer_profiles``, ``producer_weights``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import messages as M
from clickpulse.functions.codec import encode_json
from clickpulse.functions.windows import tumbling_start, window_end
from clickpulse.operators import arrival, behaviour, cleaning, counts, decode, offsets, reports, sessions
from clickpulse.operators.generator import generate_events, mix_check, producer_records
from clickpulse.operators.ordered import materialize
from clickpulse.sources.topic import read_records, table_path
from clickpulse.sources.uploads import read_upload_lines

DEFAULT_OUTPUT_TOPIC = "member-activity-clean"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.accepted_events(_records(spark, folder))


def _shared_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events for a query that reads them in several branches: decoded once,
    narrowed to the columns the analytics use, and checkpointed."""
    return materialize(_events(spark, folder).select("partition", "offset", "user_id", "event_type", "ts_ms"))


# Decoding ---------------------------------------------------------------------------

def decode_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into typed events; records that don't bind are dropped."""
    return _events(spark, folder)


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``decode_lenient``, but the job fails on the first record that doesn't bind."""
    return decode.strict_events(_records(spark, folder))


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records the lenient decode drops, with their text and the reason."""
    return decode.rejected_records(_records(spark, folder))


def decode_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of uploaded JSON-lines files decoded with the topic's rules."""
    return decode.upload_events(read_upload_lines(spark, folder))


def event_time_fallback(spark: SparkSession, folder: str, fallback_ms: int = 0) -> DataFrame:
    """Each record's event time: the payload's, or ``fallback_ms`` when it doesn't decode."""
    decoded = decode.decode_records(_records(spark, folder))
    return decoded.select("partition", "offset",
                          F.when(F.col("accepted"), F.col("ts_ms")).otherwise(F.lit(fallback_ms).cast("bigint"))
                          .alias("ts_ms"),
                          F.col("accepted").alias("from_payload"))


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events whose type is exactly ``click``."""
    return counts.click_events(_events(spark, folder))


def encode_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events re-encoded as the producer's JSON text."""
    ev = _events(spark, folder)
    return ev.select("partition", "offset",
                     encode_json(F.col("user_id"), F.col("event_id"), F.col("event_type"), F.col("page_id"),
                                 F.col("ts_ms")).alias("json"))


def kafka_records_out(spark: SparkSession, folder: str, topic: str = DEFAULT_OUTPUT_TOPIC) -> DataFrame:
    """Decoded events as keyed records for an output topic (key = user id)."""
    ev = _events(spark, folder)
    value = encode_json(F.col("user_id"), F.col("event_id"), F.col("event_type"), F.col("page_id"), F.col("ts_ms"))
    return ev.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                     F.lit(topic).alias("topic"), F.encode(F.col("user_id"), "UTF-8").alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def unified_events(spark: SparkSession, folder: str) -> DataFrame:
    """Topic and uploaded events in one table, without resends and files uploaded again."""
    return cleaning.unified_events(_records(spark, folder), read_upload_lines(spark, folder))


# Counts and windows -----------------------------------------------------------------

def user_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total accepted events per user: the final value of the running count."""
    return counts.user_totals(_events(spark, folder))


def tumbling_event_count(spark: SparkSession, folder: str, size_ms: int = 60000) -> DataFrame:
    """Events per user in one-minute event-time windows over the whole table."""
    return counts.tumbling_count(_events(spark, folder), size_ms)


def sliding_click_count(spark: SparkSession, folder: str, size_ms: int = 30000, slide_ms: int = 5000) -> DataFrame:
    """Clicks per user in 30-second windows sliding by 5 seconds."""
    return counts.sliding_click_count(_events(spark, folder), size_ms, slide_ms)


def click_burst_alerts(spark: SparkSession, folder: str, size_ms: int = 30000, slide_ms: int = 5000,
                       threshold: int = 10) -> DataFrame:
    """Windows in which a user clicked more than ``threshold`` times."""
    return counts.burst_alerts(_events(spark, folder), size_ms, slide_ms, threshold)


def combined_window_counts(spark: SparkSession, folder: str, size_ms: int = 60000) -> DataFrame:
    """Per-user minute counts over topic and uploaded events, with each source's share."""
    topic = _events(spark, folder).select("user_id", "ts_ms", F.lit(True).alias("_from_topic"))
    uploads = decode.upload_events(read_upload_lines(spark, folder)).select(
        "user_id", "ts_ms", F.lit(False).alias("_from_topic"))
    both = topic.unionByName(uploads).withColumn("window_start_ms", tumbling_start(F.col("ts_ms"), size_ms))
    return (both.groupBy("user_id", "window_start_ms")
            .agg(F.count_if(F.col("_from_topic")).alias("topic_count"),
                 F.count_if(~F.col("_from_topic")).alias("upload_count"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("user_id", "window_start_ms", window_end(F.col("window_start_ms"), size_ms).alias("window_end_ms"),
                    "topic_count", "upload_count", "event_count"))


# Arrival order ----------------------------------------------------------------------

def _arrived(spark: SparkSession, folder: str) -> DataFrame:
    return arrival.arrived_events(_records(spark, folder))


def running_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each user's events, one row per event in arrival order."""
    return arrival.running_event_count(_arrived(spark, folder)).select("partition", "offset", "user_id",
                                                                      "event_count")


def late_records(spark: SparkSession, folder: str, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """Events a one-minute window job with a 5-second watermark drops as late."""
    return arrival.late_records(_arrived(spark, folder), size_ms, delay_ms)


def late_window_drops(spark: SparkSession, folder: str, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """Per user and window: late and on-time event counts, for windows with a late event."""
    return arrival.late_window_drops(_arrived(spark, folder), size_ms, delay_ms)


def inactivity_timers(spark: SparkSession, folder: str, gap_ms: int = 30000, delay_ms: int = 5000) -> DataFrame:
    """Timeouts of the re-armed per-user inactivity timer, replayed in arrival order."""
    return arrival.inactivity_timers(_arrived(spark, folder), gap_ms, delay_ms)


def watermark_delay_needed(spark: SparkSession, folder: str,
                           keep_permille: tuple[int, ...] = (950, 970, 980, 990, 995, 1000)) -> DataFrame:
    """The watermark delay that the minute-window job needs to count a wanted share of the events."""
    return arrival.watermark_delays(_arrived(spark, folder), keep_permille)


# Sessions ---------------------------------------------------------------------------

def session_timeouts(spark: SparkSession, folder: str, gap_ms: int = 30000) -> DataFrame:
    """Session ends per user after ``gap_ms`` without events, by event time."""
    return sessions.session_timeouts(_events(spark, folder), gap_ms)


def session_activity(spark: SparkSession, folder: str, gap_ms: int = 30000) -> DataFrame:
    """An acknowledgement per event plus the session timeouts, in one result."""
    ev = _shared_events(spark, folder)
    return sessions.session_activity(ev, sessions.session_timeouts(ev, gap_ms))


def session_burst_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: span, event and click counts and burst-alert windows."""
    return sessions.session_burst_flags(_events(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per user: totals, clicks, time span, sessions and alerts."""
    ev = _shared_events(spark, folder)
    base = (ev.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("event_type") == F.lit(counts.CLICK)).alias("click_count"),
                 F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")))
    session_count = sessions.session_timeouts(ev).groupBy("user_id").agg(F.count(F.lit(1)).alias("session_count"))
    alert_count = counts.burst_alerts(ev).groupBy("user_id").agg(F.count(F.lit(1)).alias("alert_count"))
    return (base.join(session_count, "user_id", "left").join(alert_count, "user_id", "left")
            .select("user_id", "event_count", "click_count", "first_ts_ms", "last_ts_ms",
                    F.coalesce(F.col("session_count"), F.lit(0)).cast("bigint").alias("session_count"),
                    F.coalesce(F.col("alert_count"), F.lit(0)).cast("bigint").alias("alert_count")))


# Reports ----------------------------------------------------------------------------

def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events, clicks and distinct users per hour and page, with subtotals."""
    return reports.traffic_report(_events(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Steps from page to page within sessions, with entry and exit pages."""
    return reports.page_transitions(_events(spark, folder))


def burst_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's overlapping burst alerts merged into incidents."""
    return reports.burst_incidents(_events(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per day by duration and by number of events."""
    return reports.session_length_histogram(_events(spark, folder))


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and users per day that get from the home page to product, cart and checkout."""
    return behaviour.checkout_funnel(_events(spark, folder))


def online_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users on the site at the same time, minute by minute."""
    return behaviour.online_users(sessions.session_burst_flags(_events(spark, folder)))


# Messages ---------------------------------------------------------------------------

def formatted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The five result kinds rendered as the jobs' exact message texts and log lines."""
    ev = _shared_events(spark, folder)
    arrived = arrival.arrived_events(_records(spark, folder))
    counter = arrival.running_event_count(arrived).select(
        F.lit("counter").alias("kind"), M.counter_message(F.col("user_id"), F.col("event_count")).alias("message"))
    window = counts.tumbling_count(ev).select(
        F.lit("window").alias("kind"),
        M.window_message(F.col("user_id"), F.col("event_count"), F.col("window_start_ms"),
                         F.col("window_end_ms")).alias("message"))
    alert = counts.burst_alerts(ev).select(
        F.lit("alert").alias("kind"), M.alert_message(F.col("user_id"), F.col("click_count")).alias("message"))
    received = ev.select(F.lit("received").alias("kind"),
                         M.received_message(F.col("user_id"), F.col("ts_ms")).alias("message"))
    timeout = sessions.session_timeouts(ev).select(
        F.lit("timeout").alias("kind"), M.timeout_message(F.col("user_id"), F.col("timeout_ms")).alias("message"))
    prefix = (F.when(F.col("kind") == "counter", F.lit(M.COUNTER_PREFIX))
              .when(F.col("kind") == "window", F.lit(M.WINDOW_PREFIX))
              .when(F.col("kind") == "alert", F.lit(M.ALERT_PREFIX))
              .otherwise(F.lit("")))
    return (counter.unionByName(window).unionByName(alert).unionByName(received).unionByName(timeout)
            .withColumn("line", F.concat(prefix, F.col("message"))))


# Consumer groups --------------------------------------------------------------------

def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where each consumer group resumes in each partition, and its backlog."""
    commits = spark.read.parquet(table_path(folder, "offset_commits"))
    return offsets.resume_points(commits, _records(spark, folder))


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group was behind the topic at each of its commits."""
    commits = spark.read.parquet(table_path(folder, "offset_commits"))
    return offsets.lag_history(commits, _records(spark, folder))


# Generator --------------------------------------------------------------------------

def event_producer_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Synthetic events per producer profile as keyed JSON records."""
    profiles = spark.read.parquet(table_path(folder, "producer_profiles"))
    weights = spark.read.parquet(table_path(folder, "producer_weights"))
    return producer_records(generate_events(profiles, weights, seed))


def synthetic_events(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Synthetic events per producer profile as typed columns."""
    profiles = spark.read.parquet(table_path(folder, "producer_profiles"))
    weights = spark.read.parquet(table_path(folder, "producer_weights"))
    return generate_events(profiles, weights, seed)


def producer_mix_check(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Each choice's observed share in the synthetic events next to its probability."""
    profiles = spark.read.parquet(table_path(folder, "producer_profiles"))
    weights = spark.read.parquet(table_path(folder, "producer_weights"))
    return mix_check(generate_events(profiles, weights, seed), profiles, weights)


def synthetic_burst_alerts(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Burst alerts, default thresholds, over each profile's synthetic events."""
    events = synthetic_events(spark, folder, seed)
    alerts = counts.sliding_windows(counts.click_events(events), extra=["profile"])
    return (alerts.groupBy("profile", "user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("click_count"))
            .where(F.col("click_count") > 10)
            .select("profile", "user_id", "window_start_ms", window_end(F.col("window_start_ms"), 30000).alias("window_end_ms"),
                    "click_count"))

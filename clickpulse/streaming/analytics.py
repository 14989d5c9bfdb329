"""Streaming forms of the analytics, on built-in stateful operators where they fit.

Inputs are streaming DataFrames of Kafka-shaped records (``read_topic_stream``)
or of decoded events.  Event time is ``event_time``; the watermark trails the
largest event time seen by ``delay_ms``.  Window results are emitted once, in
append mode, when the watermark passes the window end; rows for windows already
closed are dropped as late.

Two notes on Spark's streaming semantics that shape these plans:

* A filter written after ``withWatermark`` is pushed below it, so filtered-out
  rows would stop moving event time.  Click windows therefore count
  ``count_if(event_type == 'click')`` over all events and keep windows with a
  click; every accepted event moves the watermark.
* The watermark advances between micro-batches, so a row can be dropped as late
  up to one batch after it became late, never earlier.

The running count and the re-armed timer are ``transformWithStateInPandas``
processors keyed by user: one count, or one pending timer, per user in
checkpointed state.  Within a micro-batch a user's rows are taken in arrival
order, ``(timestamp, partition, offset)``: with a topic whose record timestamps
are broker append times, that is the order the consumer saw them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.counts import CLICK
from clickpulse.streaming.processors import (
    ACTIVITY_SCHEMA,
    RUNNING_COUNT_SCHEMA,
    TIMER_SCHEMA,
    InactivityTimer,
    RunningCounter,
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def _ms(delay_ms: int) -> str:
    return f"{int(delay_ms)} milliseconds"


def with_event_watermark(events: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Events with a watermark ``delay_ms`` behind the largest ``event_time`` seen."""
    return events.withWatermark("event_time", _ms(delay_ms))


def _window_columns(window_col: str = "window") -> list:
    return [F.unix_millis(F.col(f"{window_col}.start")).alias("window_start_ms"),
            F.unix_millis(F.col(f"{window_col}.end")).alias("window_end_ms")]


def stream_tumbling_count(events: DataFrame, size_ms: int = 60000, delay_ms: int = 5000,
                          counted=None) -> DataFrame:
    """``user_id, window_start_ms, window_end_ms, event_count`` per closed window.

    ``counted`` (a boolean column) restricts what is counted without stopping the
    other rows from moving event time; windows with nothing counted are left out.
    """
    wm = with_event_watermark(events, delay_ms)
    agg = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    out = (wm.groupBy("user_id", F.window("event_time", _ms(size_ms)).alias("window"))
           .agg(agg.alias("event_count")))
    if counted is not None:
        out = out.where(F.col("event_count") > 0)
    return out.select("user_id", *_window_columns(), "event_count")


def stream_combined_count(topic: DataFrame, uploads: DataFrame, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """``user_id, window_start_ms, window_end_ms, topic_count, upload_count, event_count`` per closed window over two streams.

    Each stream has a watermark of its own and the slower one closes windows, so a stream
    that lags behind loses nothing.  After a start, windows stay open until both have brought events.
    """
    spark = topic.sparkSession
    if spark.conf.get(WATERMARK_POLICY, "min") != "min":
        raise ValueError(f"{WATERMARK_POLICY} must be min, or the faster stream closes the other one's windows")
    both = with_event_watermark(topic.select("user_id", "event_time", F.lit(True).alias("_from_topic")), delay_ms).unionByName(
        with_event_watermark(uploads.select("user_id", "event_time", F.lit(False).alias("_from_topic")), delay_ms))
    return (both.groupBy("user_id", F.window("event_time", _ms(size_ms)).alias("window"))
            .agg(F.count_if("_from_topic").alias("topic_count"), F.count_if(~F.col("_from_topic")).alias("upload_count"),
                 F.count(F.lit(1)).alias("event_count"))
            .select("user_id", *_window_columns(), "topic_count", "upload_count", "event_count"))


def stream_sliding_click_count(events: DataFrame, size_ms: int = 30000, slide_ms: int = 5000, delay_ms: int = 5000,
                               event_type: str = CLICK, threshold: int = 0) -> DataFrame:
    """``user_id, window_start_ms, window_end_ms, click_count`` per closed sliding
    window with more than ``threshold`` clicks (0: any click)."""
    wm = with_event_watermark(events, delay_ms)
    is_click = F.col("event_type") == F.lit(event_type)
    return (wm.groupBy("user_id", F.window("event_time", _ms(size_ms), _ms(slide_ms)).alias("window"))
            .agg(F.count_if(is_click).alias("click_count"))
            .where(F.col("click_count") > threshold)
            .select("user_id", *_window_columns(), "click_count"))


def stream_burst_alerts(events: DataFrame, size_ms: int = 30000, slide_ms: int = 5000, threshold: int = 10,
                        delay_ms: int = 5000, event_type: str = CLICK) -> DataFrame:
    """Closed sliding windows with more than ``threshold`` clicks, each emitted once."""
    return stream_sliding_click_count(events, size_ms, slide_ms, delay_ms, event_type, threshold)


def stream_session_timeouts(events: DataFrame, gap_ms: int = 30000, delay_ms: int = 5000) -> DataFrame:
    """``user_id, timeout_ms, session_start_ms, event_count`` per closed session.

    Sessions are Spark session windows: a session ends ``gap_ms`` after its last
    event, and an event exactly ``gap_ms`` after the previous one continues it, as
    in the table form.
    """
    wm = with_event_watermark(events, delay_ms)
    return (wm.groupBy("user_id", F.session_window("event_time", _ms(gap_ms)).alias("session"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("user_id", F.unix_millis(F.col("session.end")).alias("timeout_ms"),
                    F.unix_millis(F.col("session.start")).alias("session_start_ms"), "event_count"))


def use_rocksdb_state(spark) -> None:
    """Keyed processors keep their state in RocksDB; set it unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _keyed_input(events: DataFrame) -> DataFrame:
    return events.select("user_id", "timestamp", "partition", "offset", "ts_ms")


def stream_running_count(events: DataFrame, saved_counts: DataFrame | None = None) -> DataFrame:
    """``partition, offset, user_id, event_count``: one row per event, no event time.

    ``events`` carries ``timestamp`` (the record time) with the decoded columns.
    ``saved_counts`` (``user_id, event_count``), when given, seeds the counts of a
    job restarted from committed positions instead of its own checkpoint.
    """
    use_rocksdb_state(events.sparkSession)
    initial = None if saved_counts is None else saved_counts.select("user_id", "event_count").groupBy("user_id")
    return (_keyed_input(events).groupBy("user_id")
            .transformWithStateInPandas(RunningCounter(), RUNNING_COUNT_SCHEMA, "append", "none",
                                        initialState=initial))


def _timer_input(events: DataFrame, delay_ms: int) -> DataFrame:
    # The watermark is defined on event_time, then the column is dropped: timers
    # follow the watermark, but an event behind it is still taken, as the timer
    # rule accepts late events.
    return with_event_watermark(events, delay_ms).select("user_id", "timestamp", "partition", "offset", "ts_ms")


def stream_inactivity_timers(events: DataFrame, gap_ms: int = 30000, delay_ms: int = 5000) -> DataFrame:
    """``user_id, timeout_ms`` for each re-armed inactivity timer that fires."""
    use_rocksdb_state(events.sparkSession)
    return (_timer_input(events, delay_ms).groupBy("user_id")
            .transformWithStateInPandas(InactivityTimer(gap_ms), TIMER_SCHEMA, "append", "eventTime"))


def stream_session_activity(events: DataFrame, gap_ms: int = 30000, delay_ms: int = 5000) -> DataFrame:
    """``user_id, kind, ts_ms``: a ``received`` row per event and a ``timeout`` row per
    fired inactivity timer, in one stream."""
    use_rocksdb_state(events.sparkSession)
    return (_timer_input(events, delay_ms).groupBy("user_id")
            .transformWithStateInPandas(InactivityTimer(gap_ms, acknowledge=True), ACTIVITY_SCHEMA, "append",
                                        "eventTime"))

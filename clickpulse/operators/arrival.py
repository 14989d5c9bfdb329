"""Arrival order of topic records, and the analytics defined on it.

A consumer reading all partitions sees a record once the largest producer time
of its partition up to its offset has passed: ``arrival_ms`` is that running
maximum of the record ``timestamp``, over all records (decodable or not).
Records arrive in ascending ``(arrival_ms, partition, offset)``; that order
drives the running count, the event-time watermark and the re-armed timers.

Every scan here is a distributed prefix scan (see ``ordered``), so neither the
hot user nor the single global order puts the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.codec import event_time
from clickpulse.functions.windows import later, tumbling_start, window_end
from clickpulse.operators.decode import EVENT_FIELDS, decode_records
from clickpulse.operators.ordered import CHUNK, materialize, range_chunks, with_neighbor, with_running_max, with_running_sum

ARRIVAL_ORDER = ["arrival_ms", "partition", "offset"]
#: Longest wait that still has a longer delay in 64 bits.
MAX_WAIT = (1 << 63) - 2
NARROW_FIELDS = [c for c in EVENT_FIELDS if c != "event_time"]


def with_arrival_time(records: DataFrame) -> DataFrame:
    """Add ``arrival_ms`` to records with ``partition, offset, timestamp``."""
    sent = records.withColumn("_sent_ms", F.unix_millis(F.col("timestamp")))
    chunked = range_chunks(sent, ["partition"], ["offset"])
    return with_running_max(chunked, ["partition"], ["offset"], "_sent_ms", "arrival_ms").drop(CHUNK, "_sent_ms")


def arrived_events(records: DataFrame) -> DataFrame:
    """Accepted events with ``partition, offset, arrival_ms``.

    Every record's producer time counts towards arrival, so the scan runs over all
    decoded records, carrying only the event columns (not the payload text).
    """
    decoded = decode_records(records, keep=["partition", "offset", "timestamp"])
    narrow = decoded.select("partition", "offset", "timestamp", "accepted", *NARROW_FIELDS)
    timed = with_arrival_time(narrow)
    return (timed.where("accepted")
            .withColumn("event_time", event_time(F.col("ts_ms")))
            .select("partition", "offset", "arrival_ms", *EVENT_FIELDS))


def running_event_count(events: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``event_count``: the user's accepted events arriving at or before each one."""
    order = order or ARRIVAL_ORDER
    chunked = range_chunks(events.select("user_id", *order), ["user_id"], order)
    return with_running_sum(chunked, ["user_id"], order, None, "event_count").drop(CHUNK)


def with_max_seen_before(events: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Add ``max_seen_ms``: the largest ``ts_ms`` among events arriving before each one
    (any user, any type); null for the first event."""
    order = order or ARRIVAL_ORDER
    chunked = range_chunks(events, [], order)
    return with_running_max(chunked, [], order, "ts_ms", "max_seen_ms", inclusive=False).drop(CHUNK)


def with_lateness(events: DataFrame, size_ms: int = 60000, delay_ms: int = 5000,
                  order: list[str] | None = None) -> DataFrame:
    """Add ``max_seen_ms``, the window bounds and ``late``: the window of the event
    had already closed (end at most ``max_seen_ms - delay_ms``) when it arrived."""
    order = order or ARRIVAL_ORDER
    seen = with_max_seen_before(events.select("user_id", "ts_ms", *order), order)
    start = tumbling_start(F.col("ts_ms"), size_ms)
    return (seen.withColumn("window_start_ms", start)
            .withColumn("window_end_ms", window_end(start, size_ms))
            .withColumn("late", F.coalesce(F.col("window_end_ms") <= later(F.col("max_seen_ms"), -delay_ms), F.lit(False))))


def late_records(events: DataFrame, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """``partition, offset, user_id, ts_ms, max_seen_ms`` of each event a one-minute
    window job with a ``delay_ms`` watermark drops as late."""
    return (with_lateness(events, size_ms, delay_ms).where("late")
            .select("partition", "offset", "user_id", "ts_ms", "max_seen_ms"))


def late_window_drops(events: DataFrame, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """Per user and window holding a late event: ``late_count`` and ``on_time_count``."""
    return (with_lateness(events, size_ms, delay_ms)
            .groupBy("user_id", "window_start_ms", "window_end_ms")
            .agg(F.count_if(F.col("late")).alias("late_count"), F.count_if(~F.col("late")).alias("on_time_count"))
            .where(F.col("late_count") > 0))


def watermark_delays(events: DataFrame, keep_permille: Sequence[int], size_ms: int = 60000) -> DataFrame:
    """``keep_permille, delay_ms, late_count, short_windows, lost_windows`` per wanted share of events that
    the minute-window job counts: the smallest watermark delay that keeps it, and what is still lost.

    An event's wait is how far event time had passed the end of its window when it arrived; it
    is late with every delay up to that.  Only one number a share reaches the driver.
    """
    # The first event has waited for nothing, nor has one whose window was still open.
    passed = F.when(F.col("max_seen_ms") >= F.col("window_end_ms"),
                    F.least(F.try_subtract("max_seen_ms", "window_end_ms"), F.lit(MAX_WAIT)))
    waits = materialize(with_lateness(events, size_ms).select("user_id", "window_start_ms", passed.alias("wait_ms")))
    total = waits.count()
    counted = waits.where("wait_ms is not null").groupBy((-F.col("wait_ms")).alias("_order")).agg(F.count(F.lit(1)).alias("_events"))
    longest_first = with_running_sum(range_chunks(counted, [], ["_order"]), [], ["_order"], F.col("_events"), "_late")
    allowed = [total * (1000 - keep) // 1000 for keep in keep_permille]
    delays = longest_first.agg(*[F.coalesce(F.max(F.when(F.col("_late") > most, -F.col("_order"))) + 1, F.lit(0)) for most in allowed]).first()
    windows = waits.groupBy("user_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("wait_ms") >= delay).alias(f"_{n}") for n, delay in enumerate(delays)])
    rows = windows.agg(*[
        F.struct(F.lit(keep).alias("keep_permille"), F.lit(delay).cast("bigint").alias("delay_ms"),
                 F.coalesce(F.sum(f"_{n}"), F.lit(0)).alias("late_count"), F.count_if(F.col(f"_{n}") > 0).alias("short_windows"),
                 F.count_if(F.col(f"_{n}") == F.col("_all")).alias("lost_windows")).alias(f"share_{n}")
        for n, (keep, delay) in enumerate(zip(keep_permille, delays))])
    return rows.select(F.inline(F.array(*[f"share_{n}" for n in range(len(delays))])))


def inactivity_timers(events: DataFrame, gap_ms: int = 30000, delay_ms: int = 5000) -> DataFrame:
    """The re-armed inactivity timer, replayed over the arrival order.

    Each arriving event of a user replaces the user's pending timer with one at
    ``ts_ms + gap_ms``; after each arrival event time is ``M - delay_ms - 1`` (``M``
    the largest ``ts_ms`` so far) and timers at or below it fire.  Event time only
    grows, so the timer set by an event fires exactly when it is the user's last
    event, or when event time just before the user's next event has reached it:
    ``ts_ms + gap_ms <= max_seen_ms(next) - delay_ms - 1``.  A timer beyond 64 bits is null.
    """
    seen = with_max_seen_before(events.select("user_id", "ts_ms", *ARRIVAL_ORDER))
    chunked = range_chunks(seen, ["user_id"], ARRIVAL_ORDER)
    nxt = with_neighbor(chunked, ["user_id"], ARRIVAL_ORDER, "max_seen_ms", "_next_seen").drop(CHUNK)
    timer = later(F.col("ts_ms"), gap_ms)
    fires = F.col("_next_seen").isNull() | F.coalesce(timer <= later(F.col("_next_seen"), -delay_ms - 1), F.lit(False))
    return nxt.where(fires).select("user_id", timer.alias("timeout_ms"))

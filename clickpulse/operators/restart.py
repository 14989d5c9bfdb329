"""The running count of a topic, stopped at committed positions and taken up again.

Partitions are not committed in step: when a counter stops, it has read some records that
arrived after the first one it hasn't read elsewhere.  To continue with the counts of an
uninterrupted run, the restarted counter reads those records again, takes their events off the
saved counts and counts on in arrival order.  Earlier records are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.arrival import ARRIVAL_ORDER, with_arrival_time
from clickpulse.operators.counts import user_totals
from clickpulse.operators.decode import accepted_events, decode_records
from clickpulse.operators.ordered import range_chunks, with_running_sum

LEAST = -(1 << 63)


def with_starts(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records with their partition's ``start_offset``; ``starts`` has a row for each partition."""
    return records.join(F.broadcast(starts.select("partition", "start_offset")), "partition")


def saved_counter(records: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a counter has saved when it stops before ``starts`` (``partition, start_offset``).

    ``user_id, event_count`` of the accepted events read, and ``partition, clock_ms``, the latest
    send time read.
    """
    read = with_starts(records, starts).where("offset < start_offset")
    clocks = read.groupBy("partition").agg(F.max(F.unix_millis("timestamp")).alias("clock_ms"))
    return user_totals(accepted_events(read)), clocks


def resumed_running_count(records: DataFrame, starts: DataFrame, counts: DataFrame, clocks: DataFrame) -> DataFrame:
    """``partition, offset, user_id, event_count`` of accepted events from ``starts`` on.

    ``counts`` and ``clocks`` are those of ``saved_counter``.
    """
    known = with_starts(records, starts.join(clocks, "partition", "left").select("partition", "start_offset"))
    sent = F.unix_millis("timestamp")
    first = (known.where("offset >= start_offset").groupBy("partition").agg(F.min_by(sent, "offset").alias("sent_ms"))
             .join(F.broadcast(clocks), "partition", "left"))
    first_arrival = first.agg(F.min(F.greatest("sent_ms", "clock_ms"))).first()[0]
    ahead = (known.where((F.col("offset") < F.col("start_offset")) & (sent >= F.lit(first_arrival)))
             .groupBy("partition").agg(F.min("offset").alias("from_offset")))
    places = F.broadcast(starts.select("partition", "start_offset").join(ahead, "partition", "left").join(clocks, "partition", "left"))
    tail = records.join(places, "partition").where(F.col("offset") >= F.coalesce("from_offset", "start_offset"))
    carried = ["start_offset", F.when(F.col("from_offset").isNull(), F.col("clock_ms")).alias("clock_ms")]
    decoded = decode_records(tail.select("partition", "offset", "timestamp", "value", *carried),
                             ["partition", "offset", "timestamp", "start_offset", "clock_ms"])
    timed = with_arrival_time(decoded.select("partition", "offset", "timestamp", "start_offset", "clock_ms", "accepted", "user_id"))
    events = timed.where("accepted").select(
        "user_id", F.greatest("arrival_ms", "clock_ms").alias("arrival_ms"), "partition", "offset",
        (F.col("offset") >= F.col("start_offset")).alias("unread"), F.lit(1).cast("bigint").alias("weight"))
    again = events.groupBy("user_id").agg(F.count_if(~F.col("unread")).alias("again"))
    saved = counts.join(again, "user_id").select(
        "user_id", F.lit(LEAST).alias("arrival_ms"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
        F.lit(False).alias("unread"), (F.col("event_count") - F.col("again")).alias("weight"))
    chunked = range_chunks(events.unionByName(saved), ["user_id"], ARRIVAL_ORDER)
    return (with_running_sum(chunked, ["user_id"], ARRIVAL_ORDER, F.col("weight"), "event_count").where("unread")
            .select("partition", "offset", "user_id", "event_count"))

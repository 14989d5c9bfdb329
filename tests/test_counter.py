"""The kept running count: crowded users, replayed batches, and jobs that continue another's counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from clickpulse.operators.decode import decode_records
from clickpulse.sources.topic import read_records, records_stream_from_files
from clickpulse.streaming import analytics, jobs
from clickpulse.streaming.counter import (
    RunningCounts,
    counts_in_checkpoint,
    keep_running_counts,
    read_running_counts,
    unread_records,
)
from tests.conftest import data_dir

SCHEMA = "partition int, offset bigint, timestamp timestamp, user_id string, accepted boolean"
SENT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
NOW = {"availableNow": True}


def batch(spark, number, size=300):
    """Two thirds of the events are of one user; every seventh record is undecodable."""
    return spark.createDataFrame([(k % 3, number * size + k, SENT, None if k % 7 == 0 else f"u{k}" if k % 3 == 0 else "hot", k % 7 != 0)
                                  for k in range(size)], SCHEMA)


def numbered(rows):
    seen, out = {}, {}
    for r in sorted(rows, key=lambda r: (r.offset // 300, r.partition, r.offset)):
        if r.accepted:
            seen[r.user_id] = seen.get(r.user_id, 0) + 1
            out[r.partition, r.offset] = (r.user_id, seen[r.user_id])
    return out


def found(rows):
    out = {(r.partition, r.offset): (r.user_id, r.event_count) for r in rows}
    assert len(out) == len(rows)
    return out


def test_replayed_batches_change_nothing(spark, scratch):
    tables = RunningCounts(spark, scratch, compact_every=2)
    batches = [batch(spark, k) for k in range(5)]
    for k, rows in enumerate(batches):
        tables.add(rows, k)
        tables.add(rows, k)
    expected = numbered([r for rows in batches for r in rows.collect()])
    assert found(tables.counts.read().collect()) == expected
    latest = {r.user_id: r.event_count for r in tables.users.read().collect()}
    assert latest == {user: max(n for u, n in expected.values() if u == user) for user, _ in expected.values()}
    assert {r.partition: r.next_offset for r in tables.positions.read().collect()} == {0: 1498, 1: 1499, 2: 1500}


def test_batch_that_failed_half_way_is_finished(spark, scratch):
    tables = RunningCounts(spark, scratch)
    rows = batch(spark, 0)
    spark.range(1).write.parquet(f"{scratch}/counts/0/attempt")
    os.remove(f"{scratch}/counts/0/attempt/_SUCCESS")
    tables.add(rows, 0)
    assert found(tables.counts.read().collect()) == numbered(rows.collect())


def test_new_job_continues_from_positions_and_counts(spark, scratch):
    records = read_records(spark, data_dir("sf0.001"))
    half = records.where(F.col("offset") < 40)
    for name, rows in (("half", half), ("all", records)):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
    first = keep_running_counts(records_stream_from_files(spark, f"{scratch}/half"), f"{scratch}/first", f"{scratch}/c1", trigger=NOW)
    first.awaitTermination()
    old = RunningCounts(spark, f"{scratch}/first")
    unread = unread_records(records_stream_from_files(spark, f"{scratch}/all"), old.positions.read())
    keep_running_counts(unread, f"{scratch}/second", f"{scratch}/c2", old.users.read(), NOW).awaitTermination()
    both = found(read_running_counts(spark, f"{scratch}/first").collect() + read_running_counts(spark, f"{scratch}/second").collect())
    events = decode_records(records).where("accepted").collect()
    assert set(both) == {(r.partition, r.offset) for r in events}
    counts = {}
    for user, n in both.values():
        counts.setdefault(user, []).append(n)
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in counts.values())


def test_counts_are_read_from_a_stopped_query(spark, scratch):
    records = read_records(spark, data_dir("sf0.001"))
    records.write.parquet(f"{scratch}/topic")
    decoded = decode_records(records_stream_from_files(spark, f"{scratch}/topic", None), ["partition", "offset", "timestamp"])
    jobs.start(analytics.stream_running_count(decoded.where("accepted")), f"{scratch}/out", f"{scratch}/checkpoint", NOW).awaitTermination()
    saved = {r.user_id: r.event_count for r in counts_in_checkpoint(spark, f"{scratch}/checkpoint").collect()}
    assert saved == {r.user_id: r["count"] for r in decode_records(records).where("accepted").groupBy("user_id").count().collect()}

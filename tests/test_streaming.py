"""Streaming analytics on small file streams written batch by batch."""

from __future__ import annotations

import json
import os
import tempfile
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators.decode import EVENT_FIELDS, decode_records
from clickpulse.sources.topic import records_stream_from_files
from clickpulse.streaming import analytics as A
from clickpulse.streaming import jobs as J

BASE = 1704067200000  # 2024-01-01 00:00 UTC


class Replay:
    """A landing folder fed one parquet file per micro-batch, and a job run over it
    with ``availableNow`` after each file, on one checkpoint."""

    def __init__(self, spark, build):
        self.spark = spark
        self.build = build
        self.root = tempfile.mkdtemp(prefix="clickpulse-stream-test-")
        self.source = os.path.join(self.root, "source")
        os.makedirs(self.source)
        self.batches = 0

    def add(self, events):
        """events: (user, offset_ms, type); each record arrives at its event time."""
        n = self.batches
        payloads = [json.dumps({"userId": u, "eventId": str(i), "eventType": t, "pageId": "p", "timestamp": BASE + ms})
                    for i, (u, ms, t) in enumerate(events)]
        table = pa.table({
            "key": pa.array([u.encode() for u, _, _ in events], pa.binary()),
            "value": pa.array([p.encode() for p in payloads], pa.binary()),
            "topic": pa.array(["t"] * len(events)),
            "partition": pa.array([0] * len(events), pa.int32()),
            "offset": pa.array([n * 1000 + i for i in range(len(events))], pa.int64()),
            "timestamp": pa.array([(BASE + ms) * 1000 for _, ms, _ in events], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([1] * len(events), pa.int32())})
        path = os.path.join(self.source, f"batch-{n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        self.batches += 1
        return self.run()

    def run(self):
        decoded = decode_records(records_stream_from_files(self.spark, self.source),
                                 keep=["partition", "offset", "timestamp"])
        events = decoded.where("accepted").select("partition", "offset", "timestamp", *EVENT_FIELDS)
        q = J.start(self.build(events), os.path.join(self.root, "out"), os.path.join(self.root, "checkpoint"),
                    {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        out = os.path.join(self.root, "out")
        return self.spark.read.parquet(out).collect() if os.path.exists(out) else []


def test_window_closes_after_end_plus_delay(spark):
    replay = Replay(spark, A.stream_tumbling_count)
    assert replay.add([("101", 1000, "click")]) == []
    assert [r for r in replay.add([("999", 64999, "view")]) if r.user_id == "101"] == []
    rows = [r for r in replay.add([("999", 65000, "view")]) if r.user_id == "101"]
    assert [(r.window_start_ms - BASE, r.event_count) for r in rows] == [(0, 1)]
    replay.add([("999", 65001, "view")])
    rows = [r for r in replay.run() if r.user_id == "101"]
    assert len(rows) == 1


def test_non_click_moves_event_time_for_click_windows(spark):
    replay = Replay(spark, A.stream_sliding_click_count)
    replay.add([("101", 1000, "click")])
    replay.add([("999", 200000, "scroll")])
    rows = replay.add([("999", 200001, "scroll")])
    assert sorted(r.window_start_ms - BASE for r in rows if r.user_id == "101") == [-25000, -20000, -15000,
                                                                                     -10000, -5000, 0]
    assert all(r.user_id != "999" for r in rows)


def test_late_rows_drop_within_one_batch(spark):
    replay = Replay(spark, A.stream_tumbling_count)
    replay.add([("101", 1000, "click")])
    replay.add([("999", 100000, "view")])
    replay.add([("101", 2000, "click")])
    replay.add([("101", 3000, "click")])
    rows = {r.window_start_ms - BASE: r.event_count for r in replay.add([("999", 300000, "view")])
            if r.user_id == "101"}
    assert 1 <= rows[0] <= 3


def test_timer_follows_last_arrival_and_fires(spark):
    replay = Replay(spark, A.stream_inactivity_timers)
    replay.add([("101", 10000, "click")])
    replay.add([("101", 8000, "click")])
    replay.add([("999", 100000, "view")])
    rows = replay.add([("999", 100001, "view")])
    assert [r.timeout_ms - BASE for r in rows if r.user_id == "101"] == [38000]


def test_own_event_cancels_timer_in_stream(spark):
    replay = Replay(spark, A.stream_session_activity)
    replay.add([("101", 1000, "click")])
    replay.add([("101", 100000, "click")])
    replay.add([("999", 200000, "view")])
    rows = replay.add([("999", 200001, "view")])
    mine = sorted((r.kind, r.ts_ms - BASE) for r in rows if r.user_id == "101")
    assert mine == [("received", 1000), ("received", 100000), ("timeout", 130000)]


def test_running_count_continues_from_saved_counts(spark):
    saved = spark.createDataFrame([("101", 5)], "user_id string, event_count bigint")
    replay = Replay(spark, lambda ev: A.stream_running_count(ev, saved_counts=saved))
    replay.add([("101", 1, "click"), ("102", 2, "click")])
    rows = replay.add([("101", 3, "click")])
    assert sorted((r.user_id, r.event_count) for r in rows) == [("101", 6), ("101", 7), ("102", 1)]


def test_late_rows_are_counted_over_all_batches(spark):
    counter = J.LateRowCounter()
    spark.streams.addListener(counter)
    try:
        replay = Replay(spark, A.stream_tumbling_count)
        replay.add([("999", 600000, "view")])
        for second in (1, 2, 3):
            replay.add([("101", second * 1000, "click")])
        deadline = time.monotonic() + 30
        while sum(counter.dropped.values()) < 3 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(counter)
    assert sum(counter.dropped.values()) == 3


def test_partly_late_click_counts_in_open_windows_only(spark):
    replay = Replay(spark, A.stream_sliding_click_count)
    replay.add([("999", 120000, "view")])
    replay.add([("999", 120001, "view")])
    replay.add([("101", 101000, "click")])
    rows = replay.add([("999", 400000, "view")])
    assert sorted(r.window_start_ms - BASE for r in rows if r.user_id == "101") == [90000, 95000, 100000]


def test_totals_merge_is_idempotent_under_replay(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="clickpulse-totals-test-"), "totals")
    schema = "user_id string, ts_ms bigint"
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 3), ("a", 4)], [("b", 9)]]
    for i, rows in enumerate(batches):
        J.merge_into_totals(spark.createDataFrame(rows, schema), i, table, compact_every=2)
        if i in (1, 2):
            # A batch replayed after a failure writes the same delta (and base) again.
            J.merge_into_totals(spark.createDataFrame(rows, schema), i, table, compact_every=2)
    got = {r.user_id: (r.event_count, r.last_ts_ms) for r in J.read_user_totals(spark, table).collect()}
    assert got == {"a": (3, 5), "b": (2, 9), "c": (1, 3)}


def test_totals_refuse_a_second_checkpoint(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    records = records_stream_from_files(spark, os.path.join(scratch, "in"))
    for _ in range(2):
        J.upsert_user_totals(records, os.path.join(scratch, "totals"), os.path.join(scratch, "one"), {"availableNow": True}).awaitTermination()
    with pytest.raises(ValueError, match="is kept by"):
        J.upsert_user_totals(records, os.path.join(scratch, "totals"), os.path.join(scratch, "two"), {"availableNow": True})


def test_land_once_adds_nothing_twice(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="clickpulse-land-test-"), "events")
    rows = spark.createDataFrame([(0, i, f"u{i}") for i in range(5)], "partition int, offset bigint, user_id string")
    rows = rows.withColumn(J.LANDING, J.topic_landing(F.col("partition"), F.col("offset")))
    J.land_once(rows.where("offset < 3"), table, ["partition", "offset"])
    J.land_once(rows, table, ["partition", "offset"])
    J.land_once(rows, table, ["partition", "offset"])
    got = sorted(r.offset for r in spark.read.parquet(table).collect())
    assert got == [0, 1, 2, 3, 4]

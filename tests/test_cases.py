"""Small hand-built inputs with known answers: window edges, thresholds, arrival
order, session gaps, message texts, the codec round trip and the generator."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from clickpulse.functions.codec import encode_json
from clickpulse.operators import arrival, counts, decode
from clickpulse.operators.generator import generate_events
from tests.brute_decode import decode as brute

BASE = 1704067200000  # 2024-01-01 00:00 UTC
RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _records(spark, events):
    """events: (partition, offset, user, offset_ms, type, send_ms or None)."""
    rows = []
    for part, off, user, t, etype, sent in events:
        payload = {"userId": user, "eventId": str(off), "eventType": etype, "pageId": "home", "timestamp": BASE + t}
        send = dt.datetime.fromtimestamp((BASE + (t if sent is None else sent)) / 1000, dt.timezone.utc)
        rows.append((user.encode(), json.dumps(payload).encode(), "member-activity", part, off, send, 0))
    return spark.createDataFrame(rows, RECORDS)


def _events(spark, events):
    return decode.accepted_events(_records(spark, events))


def test_running_count_follows_arrival_and_keeps_repeats(spark):
    recs = _records(spark, [(0, 0, "101", 1000, "click", None), (0, 1, "102", 2000, "click", None),
                            (0, 2, "101", 500, "click", 2000), (0, 3, "101", 500, "click", 2000)])
    got = {r.offset: r.event_count for r in arrival.running_event_count(arrival.arrived_events(recs)).collect()}
    assert got == {0: 1, 1: 1, 2: 2, 3: 3}


def test_running_count_interleaves_partitions_by_arrival(spark):
    # Partition 1's record is sent between partition 0's two records.
    recs = _records(spark, [(0, 0, "7", 0, "view", 100), (0, 1, "7", 0, "view", 300), (1, 0, "7", 0, "view", 200)])
    got = {(r.partition, r.offset): r.event_count
           for r in arrival.running_event_count(arrival.arrived_events(recs)).collect()}
    assert got == {(0, 0): 1, (1, 0): 2, (0, 1): 3}


def test_tumbling_edges(spark):
    ev = _events(spark, [(0, 0, "101", 0, "click", None), (0, 1, "101", 59999, "click", None),
                         (0, 2, "101", 60000, "click", None), (0, 3, "102", 30000, "click", None)])
    got = {(r.user_id, r.window_start_ms - BASE, r.window_end_ms - BASE): r.event_count
           for r in counts.tumbling_count(ev).collect()}
    assert got == {("101", 0, 60000): 2, ("101", 60000, 120000): 1, ("102", 0, 60000): 1}


def test_tumbling_rounds_down_before_epoch(spark):
    rows = [(0, 0, bytearray(b'{"userId":"1","timestamp":-1}'))]
    ev = decode.accepted_events(spark.createDataFrame(rows, "partition int, offset bigint, value binary"))
    r = counts.tumbling_count(ev).first()
    assert (r.window_start_ms, r.window_end_ms) == (-60000, 0)


def test_sliding_membership(spark):
    ev = _events(spark, [(0, 0, "101", 30000, "click", None)])
    starts = sorted(r.window_start_ms - BASE for r in counts.sliding_click_count(ev).collect())
    assert starts == [5000, 10000, 15000, 20000, 25000, 30000]


def test_burst_of_eleven_gives_four_alerts(spark):
    ev = _events(spark, [(0, i, "101", i * 1000, "click", None) for i in range(11)])
    got = sorted((r.window_start_ms - BASE, r.click_count) for r in counts.burst_alerts(ev).collect())
    assert got == [(-15000, 11), (-10000, 11), (-5000, 11), (0, 11)]


def test_exactly_ten_clicks_no_alert(spark):
    rows = [(0, i, "102", i * 1000, "click", None) for i in range(10)]
    rows += [(0, 10, "102", 1000, "scroll", None), (0, 11, "102", 1000, "Click", None),
             (0, 12, "102", 1000, None, None)]
    ev = _events(spark, rows)
    assert counts.burst_alerts(ev).count() == 0
    assert counts.click_events(ev).count() == 10


def test_inactivity_timer_moves_back_on_out_of_order_event(spark):
    # 101@10000 then 101@8000: the later arrival sets the timer, even though earlier in time.
    recs = _records(spark, [(0, 0, "101", 10000, "click", None), (0, 1, "101", 8000, "click", 10001),
                            (0, 2, "999", 100000, "click", None)])
    got = Counter((r.user_id, r.timeout_ms - BASE) for r in arrival.inactivity_timers(arrival.arrived_events(recs))
                  .collect())
    assert got[("101", 38000)] == 1 and got[("101", 40000)] == 0


TEXT = st.one_of(st.none(), st.text(st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.text(st.characters(codec="utf-8", exclude_categories=["Cs"]), min_size=1, max_size=8),
                          TEXT, TEXT, TEXT, st.integers(-2 ** 62, 2 ** 62)), min_size=1, max_size=6))
def test_encode_then_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "u string, e string, t string, p string, ms bigint")
    enc = df.select(encode_json(F.col("u"), F.col("e"), F.col("t"), F.col("p"), F.col("ms")).alias("json")).collect()
    for (u, e, t, p, ms), r in zip(rows, enc):
        assert brute(r.json) == {"user_id": u, "event_id": e, "event_type": t, "page_id": p, "ts_ms": ms}
        assert r.json == json.dumps({"userId": u, "eventId": e, "eventType": t, "pageId": p, "timestamp": ms},
                                    ensure_ascii=False, separators=(",", ":"))


def test_encode_lower_case_hex_escapes(spark):
    df = spark.createDataFrame([("a\x1fb\\u001F\x01",)], "u string")
    r = df.select(encode_json(F.col("u"), F.lit(None).cast("string"), F.lit(None).cast("string"),
                              F.lit(None).cast("string"), F.lit(0)).alias("j")).first()
    assert r.j == '{"userId":"a\\u001fb\\\\u001F\\u0001","eventId":null,"eventType":null,"pageId":null,"timestamp":0}'


def test_generator_laws(spark):
    profiles = spark.createDataFrame(
        [("p", 3.0, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 20000, "t")],
        "profile string, events_per_second double, start_time timestamp, total_events bigint, topic string")
    weights = spark.createDataFrame(
        [("p", "userId", "a", 3), ("p", "userId", "b", 1), ("p", "userId", "a", 1), ("p", "userId", "z", 0),
         ("p", "eventType", "click", 5), ("p", "eventType", "scroll", 1),
         ("p", "pageId", "home", 1), ("p", "pageId", "home ", 1)],
        "profile string, field string, choice string, weight int")
    rows = generate_events(profiles, weights, seed=3, min_block=7000).collect()
    assert sorted(r.seq for r in rows) == list(range(20000))
    start = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert all(r.ts_ms == start + math.floor(r.seq * 1000 / 3.0) for r in rows)
    assert all(0 <= int(r.event_id) < 2147483647 for r in rows)
    n = len(rows)
    for field, probs in [("user_id", {"a": 0.8, "b": 0.2}), ("event_type", {"click": 5 / 6, "scroll": 1 / 6}),
                         ("page_id", {"home": 0.5, "home ": 0.5})]:
        share = Counter(getattr(r, field) for r in rows)
        assert set(share) == set(probs)
        for choice, p in probs.items():
            assert abs(share[choice] / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.001
    again = generate_events(profiles, weights, seed=3, min_block=3000).collect()
    assert {r.seq: (r.user_id, r.event_id) for r in again} == {r.seq: (r.user_id, r.event_id) for r in rows}


def test_kafka_settings():
    from clickpulse.sources.topic import _kafka_options
    from clickpulse.streaming.jobs import KAFKA_PRODUCER_OPTIONS

    opts = _kafka_options("broker:9092", "member-activity", {"maxOffsetsPerTrigger": "1000"})
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "member-activity"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert KAFKA_PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "3", "kafka.compression.type": "snappy"}

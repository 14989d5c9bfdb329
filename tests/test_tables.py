"""The named table analytics against plain-Python versions of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

from clickpulse.plans import tables as T
from tests import brute_analytics as B
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_dir(request.param)
    records = B.load_records(f"{folder}/activity_records.parquet")
    return folder, records, B.events(records)


def test_tumbling(spark, case):
    folder, _, evs = case
    got = {(r.user_id, r.window_start_ms, r.window_end_ms): r.event_count
           for r in T.tumbling_event_count(spark, folder).collect()}
    assert got == B.tumbling(evs)
    assert sum(got.values()) == len(evs)


def test_sliding_and_alerts(spark, case):
    folder, _, evs = case
    expected = B.sliding(evs)
    got = {(r.user_id, r.window_start_ms, r.window_end_ms): r.click_count
           for r in T.sliding_click_count(spark, folder).collect()}
    assert got == expected
    alerts = {(r.user_id, r.window_start_ms, r.window_end_ms): r.click_count
              for r in T.click_burst_alerts(spark, folder).collect()}
    assert alerts == {k: v for k, v in expected.items() if v > 10}


def test_session_timeouts(spark, case):
    folder, _, evs = case
    got = Counter((r.user_id, r.timeout_ms) for r in T.session_timeouts(spark, folder).collect())
    assert got == B.session_timeouts(evs)


def test_running_count(spark, case):
    folder, records, _ = case
    got = {(r.partition, r.offset): (r.user_id, r.event_count) for r in T.running_event_count(spark, folder).collect()}
    assert got == B.running_count(records)


def test_late_records_and_drops(spark, case):
    folder, records, evs = case
    expected = B.late(records)
    got = {(r.partition, r.offset): (r.user_id, r.ts_ms, r.max_seen_ms) for r in T.late_records(spark, folder).collect()}
    assert got == expected
    drops = T.late_window_drops(spark, folder).collect()
    assert sum(r.late_count for r in drops) == len(expected)
    windows = B.tumbling(evs)
    for r in drops:
        assert r.late_count + r.on_time_count == windows[(r.user_id, r.window_start_ms, r.window_end_ms)]


def test_inactivity_timers(spark, case):
    folder, records, _ = case
    got = Counter((r.user_id, r.timeout_ms) for r in T.inactivity_timers(spark, folder).collect())
    assert got == B.inactivity_timers(records)


def test_user_totals_and_profile(spark, case):
    folder, _, evs = case
    totals = {r.user_id: r.event_count for r in T.user_event_totals(spark, folder).collect()}
    assert totals == Counter(e["user_id"] for e in evs)
    sessions = Counter(u for (u, _), n in B.session_timeouts(evs).items() for _ in range(n))
    alerts = Counter(u for (u, _, _), v in B.sliding(evs).items() if v > 10)
    first, last, clicks = {}, {}, Counter()
    for e in evs:
        u, t = e["user_id"], e["ts_ms"]
        first[u] = min(first.get(u, t), t)
        last[u] = max(last.get(u, t), t)
        clicks[u] += e["event_type"] == "click"
    rows = T.user_activity_profile(spark, folder).collect()
    assert len(rows) == len(totals)
    for r in rows:
        assert r.event_count == totals[r.user_id]
        assert (r.first_ts_ms, r.last_ts_ms, r.click_count) == (first[r.user_id], last[r.user_id], clicks[r.user_id])
        assert r.session_count == sessions[r.user_id]
        assert r.alert_count == alerts.get(r.user_id, 0)


def test_session_burst_flags_laws(spark, case):
    folder, _, evs = case
    rows = T.session_burst_flags(spark, folder).collect()
    assert sum(r.event_count for r in rows) == len(evs)
    assert sum(r.alert_windows for r in rows) == sum(1 for v in B.sliding(evs).values() if v > 10)
    assert Counter((r.user_id, r.timeout_ms) for r in rows) == B.session_timeouts(evs)


def test_session_activity(spark, case):
    folder, _, evs = case
    rows = T.session_activity(spark, folder).collect()
    kinds = Counter(r.kind for r in rows)
    assert kinds["received"] == len(evs)
    assert kinds["timeout"] == sum(B.session_timeouts(evs).values())


def test_rejects_and_fallback_partition_records(spark, case):
    folder, records, evs = case
    assert T.decode_rejects(spark, folder).count() + len(evs) == len(records)
    fb = T.event_time_fallback(spark, folder, fallback_ms=-7).collect()
    assert len(fb) == len(records)
    assert sum(r.from_payload for r in fb) == len(evs)
    assert all(r.ts_ms == -7 for r in fb if not r.from_payload)


def test_combined_window_counts_laws(spark, case):
    folder, _, evs = case
    import pyarrow.parquet as pq

    from tests.brute_decode import decode as brute

    lines = pq.read_table(f"{folder}/upload_lines.parquet", columns=["value"]).to_pylist()
    uploads = [ev for ev in (brute(r["value"]) for r in lines) if ev is not None]
    rows = T.combined_window_counts(spark, folder).collect()
    assert sum(r.topic_count for r in rows) == len(evs)
    assert sum(r.upload_count for r in rows) == len(uploads)
    assert all(r.event_count == r.topic_count + r.upload_count and r.event_count > 0 for r in rows)
    expected = Counter((e["user_id"], e["ts_ms"] // 60000 * 60000) for e in evs + uploads)
    assert {(r.user_id, r.window_start_ms): r.event_count for r in rows} == dict(expected)


def test_producer_shares_within_tolerance(spark, case):
    import math

    import pyarrow.parquet as pq

    folder, _, _ = case
    weights = pq.read_table(f"{folder}/producer_weights.parquet").to_pylist()
    rows = T.synthetic_events(spark, folder).collect()
    by_profile = {}
    for r in rows:
        by_profile.setdefault(r.profile, []).append(r)
    for profile, evs in by_profile.items():
        n = len(evs)
        assert sorted(e.seq for e in evs) == list(range(n))
        for field, col in [("userId", "user_id"), ("eventType", "event_type"), ("pageId", "page_id")]:
            w = Counter()
            for x in weights:
                if x["profile"] == profile and x["field"] == field and x["weight"] > 0:
                    w[x["choice"]] += x["weight"]
            total = sum(w.values())
            seen = Counter(getattr(e, col) for e in evs)
            assert set(seen) <= set(w)
            for choice, weight in w.items():
                p = weight / total
                assert abs(seen[choice] / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.001, (profile, choice)

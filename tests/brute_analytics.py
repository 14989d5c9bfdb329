"""Plain-Python versions of the analytics, written directly from their rules, for
checking the Spark plans on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.brute_decode import decode


def load_records(path: str) -> list[dict]:
    table = pq.read_table(path, columns=["partition", "offset", "timestamp", "value"])
    sent = pc.cast(pc.cast(table["timestamp"], pa.timestamp("ms", tz="UTC")), pa.int64()).to_pylist()
    rows = table.drop(["timestamp"]).to_pylist()
    for r, ms in zip(rows, sent):
        r["sent_ms"] = ms
    return rows


def events(records: list[dict]) -> list[dict]:
    out = []
    for r in records:
        ev = decode(r["value"])
        if ev is not None:
            ev = dict(ev, partition=r["partition"], offset=r["offset"])
            out.append(ev)
    return out


def arrival_sorted(records: list[dict]) -> list[dict]:
    """Accepted events in arrival order, each with arrival_ms."""
    by_part = defaultdict(list)
    for r in records:
        by_part[r["partition"]].append(r)
    arrival = {}
    for p, rows in by_part.items():
        m = None
        for r in sorted(rows, key=lambda x: x["offset"]):
            m = r["sent_ms"] if m is None else max(m, r["sent_ms"])
            arrival[(p, r["offset"])] = m
    evs = events(records)
    for e in evs:
        e["arrival_ms"] = arrival[(e["partition"], e["offset"])]
    return sorted(evs, key=lambda e: (e["arrival_ms"], e["partition"], e["offset"]))


def running_count(records):
    seen = Counter()
    out = {}
    for e in arrival_sorted(records):
        seen[e["user_id"]] += 1
        out[(e["partition"], e["offset"])] = (e["user_id"], seen[e["user_id"]])
    return out


def tumbling(evs, size=60000):
    c = Counter((e["user_id"], e["ts_ms"] // size * size) for e in evs)
    return {(u, s, s + size): n for (u, s), n in c.items()}


def sliding(evs, size=30000, slide=5000):
    c = Counter()
    for e in evs:
        if e["event_type"] != "click":
            continue
        t = e["ts_ms"]
        s = t // slide * slide
        while s + size > t:
            c[(e["user_id"], s)] += 1
            s -= slide
    return {(u, s, s + size): n for (u, s), n in c.items()}


def session_timeouts(evs, gap=30000):
    by_user = defaultdict(list)
    for e in evs:
        by_user[e["user_id"]].append(e["ts_ms"])
    out = Counter()
    for u, ts in by_user.items():
        ts.sort()
        for i, t in enumerate(ts):
            if i == len(ts) - 1 or ts[i + 1] - t > gap:
                out[(u, t + gap)] += 1
    return out


def max_seen_before(records):
    m = None
    out = []
    for e in arrival_sorted(records):
        out.append((e, m))
        m = e["ts_ms"] if m is None else max(m, e["ts_ms"])
    return out


def late(records, size=60000, delay=5000):
    out = {}
    for e, m in max_seen_before(records):
        end = e["ts_ms"] // size * size + size
        if m is not None and end <= m - delay:
            out[(e["partition"], e["offset"])] = (e["user_id"], e["ts_ms"], m)
    return out


def inactivity_timers(records, gap=30000, delay=5000):
    """Straight simulation of the re-armed timer."""
    pending = {}
    fired = Counter()
    m = None
    for e in arrival_sorted(records):
        pending[e["user_id"]] = e["ts_ms"] + gap
        m = e["ts_ms"] if m is None else max(m, e["ts_ms"])
        wm = m - delay - 1
        for u in [u for u, t in pending.items() if t <= wm]:
            fired[(u, pending.pop(u))] += 1
    for u, t in pending.items():
        fired[(u, t)] += 1
    return fired

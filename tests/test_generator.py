"""Synthetic events: whole sequences at any block size, and draws that follow the weights."""

from __future__ import annotations

import datetime as dt

from clickpulse.operators.generator import generate_events, mix_check, sequence_rows
from clickpulse.plans import tables as T
from tests.conftest import data_dir


def test_blocks_cover_every_event_once(spark):
    profiles = spark.createDataFrame([("none", 0), ("one", 1), ("even", 27), ("odd", 100)], "profile string, total_events long")
    got = sorted(map(tuple, sequence_rows(profiles, block=3).collect()))
    assert got == sorted((name, i) for name, n in [("one", 1), ("even", 27), ("odd", 100)] for i in range(n))


def test_mix_of_large_zero_and_repeated_weights(spark):
    # Profiles and weights made up for the test.
    start = dt.datetime(2026, 3, 2)
    profiles = spark.createDataFrame([("big", 2.0, start, 20000, "t"), ("none", 1.0, start, 0, "t")],
                                     "profile string, events_per_second double, start_time timestamp, total_events long, topic string")
    fields = [(p, f, c, w) for p in ("big", "none") for f, c, w in
              [("userId", "a", 6000), ("userId", "b", 1500), ("userId", "b", 500), ("userId", "never", 0),
               ("eventType", "click", 1), ("pageId", "home", 1)]]
    weights = spark.createDataFrame([*fields, ("unknown", "userId", "x", 1)], "profile string, field string, choice string, weight int")
    rows = mix_check(generate_events(profiles, weights), profiles, weights).collect()
    got = {(r.profile, r.field, r.choice): r for r in rows}
    assert len(got) == len(rows) == 10
    assert [got["big", "userId", c].probability for c in ("a", "b", "never")] == [0.75, 0.25, 0.0]
    assert got["big", "userId", "never"].observed_count == 0
    assert all(r.within_limit for r in rows if r.profile == "big")
    assert all(r.observed_count == 0 and r.observed_share is None and r.within_limit is None for r in rows if r.profile == "none")


def test_mix_of_the_profiles(spark):
    rows = T.producer_mix_check(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.within_limit is not False for r in rows)

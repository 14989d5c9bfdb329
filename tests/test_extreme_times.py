"""Every analysis of a topic over records with the largest and smallest 64-bit event times."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from clickpulse.plans import tables

NOW = 1_772_400_000_000
TIMES = [2**63 - 1, 2**63 - 1, -(2**63), -(2**63) + 1, NOW, NOW + 1000, 0, NOW + 10**6]
ANALYSES = [tables.running_event_count, tables.tumbling_event_count, tables.sliding_click_count, tables.click_burst_alerts,
            tables.session_timeouts, tables.session_activity, tables.session_burst_flags, tables.inactivity_timers,
            tables.late_records, tables.late_window_drops, tables.user_activity_profile, tables.formatted_messages,
            tables.burst_incidents, tables.page_transitions, tables.session_length_histogram, tables.traffic_report,
            tables.encode_events_json, tables.event_time_fallback, tables.combined_window_counts]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extreme"))
    sent = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    values = [json.dumps({"userId": "u", "eventId": str(k), "eventType": "click", "pageId": "home", "timestamp": t})
              for k, t in enumerate(TIMES * 3)]
    spark.createDataFrame(
        [(b"u", v.encode(), "member-activity", 0, k, sent + dt.timedelta(seconds=k), 0) for k, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    ).write.parquet(os.path.join(path, "activity_records.parquet"))
    spark.createDataFrame([("uploads/a.jsonl", sent, k, v) for k, v in enumerate(values)],
                          "file_name string, file_time timestamp, line_no int, value string",
                          ).write.parquet(os.path.join(path, "upload_lines.parquet"))
    return path


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_analysis_survives(spark, folder, analysis):
    analysis(spark, folder).collect()


def test_sessions_end_after_each_far_time(spark, folder):
    found = sorted((r.timeout_ms for r in tables.session_timeouts(spark, folder).collect()), key=lambda t: (t is None, t))
    assert found == [-(2**63) + 30001, 30000, NOW + 31000, NOW + 10**6 + 30000, None]


def test_late_records_count_the_largest_time(spark, folder):
    found = {r.offset for r in tables.late_records(spark, folder).collect()}
    # Everything after the first record is late, but for events as late as it: their window never closes.
    assert found == {k for k, t in enumerate(TIMES * 3) if k and t != 2**63 - 1 and t > -(2**63) + 60000}

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.functions.codec import PLAIN_SCHEMA, field_texts, parse_payload, plain_parts, plain_texts, variant_schema
from clickpulse.operators.counts import sliding_click_count, tumbling_count
from clickpulse.operators.decode import (
    accepted_events,
    decode_records,
    decode_upload_lines,
    rejected_records,
    strict_events,
)
from tests.brute_decode import decode
from tests.conftest import data_dir

RECORD_SCHEMA = "partition int, offset bigint, value binary"

# Payload cases with the expected decode: None for a reject, else
# (user_id, event_id, event_type, page_id, ts_ms).
CASES = [
    ('{"userId":"1","timestamp":5}', ("1", None, None, None, 5)),
    ('{"userId":101,"timestamp":5}', ("101", None, None, None, 5)),
    ('{"userId":"1"}', ("1", None, None, None, 0)),
    ('{"userId":"1","timestamp":null}', ("1", None, None, None, 0)),
    ('{"userId":"1","timestamp":"5"}', ("1", None, None, None, 5)),
    ('{"userId":"1","timestamp":5.9}', ("1", None, None, None, 5)),
    ('{"userId":"1","timestamp":-5.9}', ("1", None, None, None, -5)),
    ('{"userId":"1","timestamp":"x"}', None),
    ('{"userId":"1","timestamp":"5.9"}', None),
    ('{"userId":"1","timestamp":"2026-03-02T00:00:00.000Z"}', None),
    ('{"userId":"1","timestamp":5,"x":1}', None),
    ('{"UserId":"1","timestamp":5}', None),
    ('{"userId":{"a":1},"timestamp":5}', None),
    ('{"userId":"1","pageId":[1],"timestamp":5}', None),
    ("{'userId':'1','timestamp':5}", None),
    ('{"userId":"1","timestamp":5} junk', ("1", None, None, None, 5)),
    ('{"userId":"1","timestamp":5} \x00', ("1", None, None, None, 5)),
    (' {"userId":"1","timestamp":5}', ("1", None, None, None, 5)),
    ('{"userId":"1",', None),
    ('{"userId":"1","timestamp":5', None),
    ('[{"userId":"1"}]', None),
    ("null", None),
    ("", None),
    ("   ", None),
    ("{}", None),
    (None, None),
    ('{"userId":null,"timestamp":5}', None),
    ('{"userId":true,"timestamp":5}', ("true", None, None, None, 5)),
    ('{"userId":"1","timestamp":true}', None),
    ('{"userId":"1","timestamp":1.9999999999}', ("1", None, None, None, 1)),
    ('{"userId":"1","timestamp":1772412035123.99999999999}', ("1", None, None, None, 1772412035123)),
    ('{"userId":"1","timestamp":-0.5}', ("1", None, None, None, 0)),
    ('{"userId":"1","timestamp":"5\\n"}', None),
    ('{"userId":"1","timestamp":" 5"}', None),
    ('{"userId":"1","timestamp":9223372036854775807}', ("1", None, None, None, 9223372036854775807)),
    ('{"userId":"1","timestamp":9223372036854775808}', None),
    ('{"userId":1.50,"eventId":1e3,"pageId":"\\"eventId\\":2.5","timestamp":5}', ("1.50", "1e3", None, '"eventId":2.5', 5)),
    ('{"userId":"1","timestamp":NaN}', None),
    ('{"userId":-0,"eventId":0,"timestamp":-0}', ("-0", "0", None, None, 0)),
    ('{"userId":"1","userId":"2","timestamp":5} junk', ("2", None, None, None, 5)),
    ('{"userId":"1","userId":null,"timestamp":5}', None),
    ('{"userId":{"a":1},"userId":"1","timestamp":5}', None),
    ('{"userId":"1","x":1,"x":2}', None),
    ('{"userId":"1","eventId":1.50,"eventId":2.50,"timestamp":4.5,"timestamp":7.5}', ("1", "2.50", None, None, 7)),
    ('{"userId":"1","timestamp":"x","timestamp":5}', None),
    ('{"userId":"1","timestamp":5,"timestamp":null}', ("1", None, None, None, 0)),
    ('{"userId":"1","userId":"2"', None),
    ('{"userId":"1","timestamp":99999999999999999999}', None),
    ('{"userId":" 7","eventId":9,"eventType":"Click","pageId":"a\\"b\\\\c\\u00e9","timestamp":1772412035}',
     (" 7", "9", "Click", 'a"b\\cé', 1772412035)),
]


def _records(spark, payloads):
    rows = [(0, i, None if p is None else bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_cases(spark):
    records = _records(spark, [c[0] for c in CASES])
    got = {r.offset: (r.user_id, r.event_id, r.event_type, r.page_id, r.ts_ms)
           for r in accepted_events(records).collect()}
    rejected = {r.offset: r for r in rejected_records(records).collect()}
    for i, (payload, expected) in enumerate(CASES):
        if expected is None:
            assert i not in got, payload
            assert rejected[i].reason, payload
            assert rejected[i].value == payload
        else:
            assert got.get(i) == expected, payload
            assert i not in rejected


def test_type_of_timestamp_is_looked_up_once(spark):
    decoded = accepted_events(_records(spark, ['{"userId":"1","timestamp":5}']))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    # Once for every payload, and twice more for numbers that must be taken as written.
    assert plan.count("[<, ]timestamp: ([A-Z]+)") == 3


def test_plain_payloads_need_no_parse(spark):
    # Payloads made up for this test.
    event = '{"userId":"%s","eventId":"","eventType":"click","pageId":"a/b: {ü}","timestamp":%s}'
    plain = [event % ("7", "0"), event % ("", "-5"), event % ("x,y", "1772409610062")]
    others = [event % ("a\\\\n", "5"), event % ("a\tb", "5"), event % ("7", "05"), event % ("7", "-0"), event % ("7", "5.0"),
              event % ("7", "9223372036854775808"), event % ("7", "5") + " ", event % ('7","x":"8', "5"), None]
    text = F.col("text")
    rows = (spark.createDataFrame([(t,) for t in plain + others], "text string")
            .select("text", plain_parts(text).alias("parts"), field_texts(text).alias("texts"), variant_schema(parse_payload(text)).alias("schema"))
            .withColumn("cut", plain_texts(F.col("parts"))).where("parts is not null").collect())
    assert sorted(row.text for row in rows) == sorted(plain)
    assert all(row.cut == row.texts and row.schema == PLAIN_SCHEMA for row in rows)


def test_decode_compiles_to_short_methods(spark, capsys):
    records = spark.range(1).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(b"{}").alias("value"))
    decode_records(records).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM doesn't optimise methods beyond 8000 bytes, and long ones below that poorly.
    assert sizes and max(sizes) < 4000


def test_event_time_is_utc_instant(spark):
    records = _records(spark, ['{"userId":"1","timestamp":1704067200000}'])
    row = accepted_events(records).select(F.unix_millis("event_time").alias("ms")).first()
    assert row.ms == 1704067200000


def test_windows_over_extreme_times(spark):
    payloads = [f'{{"userId":"1","eventType":"click","timestamp":{t}}}' for t in (2**63 - 1, -2**63, 2**53, 5)]
    events = accepted_events(_records(spark, payloads))
    assert {r.event_time is None for r in events.where("abs(cast(ts_ms as double)) > 1e18").collect()} == {True}
    assert sum(r.event_count for r in tumbling_count(events).collect()) == 4
    assert {r.window_end_ms for r in tumbling_count(events).collect()} >= {60000}
    assert sliding_click_count(events).where("window_start_ms = 0").first().click_count == 1


def test_invalid_utf8_rejected(spark):
    rows = [(0, 0, bytearray(b'{"userId":"\xff","timestamp":5}'))]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    assert accepted_events(records).count() == 0
    assert rejected_records(records).count() == 1


def test_strict_fails_naming_record(spark):
    records = _records(spark, ['{"userId":"1","timestamp":5}', '{"userId":"1",'])
    with pytest.raises(Exception) as err:
        strict_events(records).collect()
    assert "partition 0, offset 1" in str(err.value)


def test_strict_passes_clean_input(spark):
    records = _records(spark, ['{"userId":"1","timestamp":5}', '{"userId":"2","timestamp":6}'])
    assert strict_events(records).count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, scale):
    path = f"{data_dir(scale)}/activity_records.parquet"
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    expected = {}
    for row in table:
        ev = decode(row["value"])
        if ev is not None:
            expected[(row["partition"], row["offset"])] = ev
    records = spark.read.parquet(path)
    got = {(r.partition, r.offset): dict(user_id=r.user_id, event_id=r.event_id, event_type=r.event_type,
                                         page_id=r.page_id, ts_ms=r.ts_ms)
           for r in accepted_events(records).collect()}
    assert len(got) == len(expected)
    for key, ev in expected.items():
        assert got.get(key) == ev, key
    n_rejected = rejected_records(records).count()
    assert n_rejected + accepted_events(records).count() == records.count()


def test_upload_lines_decode(spark):
    path = f"{data_dir('sf0.01')}/upload_lines.parquet"
    table = pq.read_table(path, columns=["file_name", "line_no", "value"]).to_pylist()
    expected = {(r["file_name"], r["line_no"]): decode(r["value"]) for r in table}
    decoded = decode_upload_lines(spark.read.parquet(path))
    for r in decoded.collect():
        ev = expected[(r.file_name, r.line_no)]
        if ev is None:
            assert not r.accepted, r.file_name
        else:
            assert r.accepted and r.user_id == ev["user_id"] and r.ts_ms == ev["ts_ms"], r.file_name

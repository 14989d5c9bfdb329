"""The topic archive: replayed and interrupted batches, quarantine and hours."""

from __future__ import annotations

import datetime as dt

from clickpulse.operators.decode import decode_records
from clickpulse.streaming.archive import KEPT, TopicArchive

SENT = dt.datetime(2026, 3, 2, 23, 59, 59, 500_000, tzinfo=dt.timezone.utc)


def batch(spark, low, high):
    """Records of two partitions, a second apart; every fifth payload is cut off for the test."""
    rows = [(k % 2, k, SENT + dt.timedelta(seconds=k), bytearray(f'{{"userId":"u\\u2028\\n{k}"'.encode().replace(b"\n", b"\\n") + (b"" if k % 5 == 0 else b"}")))
            for k in range(low, high)]
    return decode_records(spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary"), KEPT)


def test_batches_are_archived_once(spark, scratch):
    archive = TopicArchive(spark, scratch)
    assert archive.lines().count() == archive.rejects().count() == 0
    archive.add(batch(spark, 0, 10))
    archive.add(batch(spark, 0, 10))
    # An attempt that failed before its commit is no part of the archive.
    spark.createDataFrame([("2026-03-02", "23", "{}")], "dt string, hr string, value string").write.partitionBy("dt", "hr").text(f"{scratch}/lines/1-lost")
    archive.add(batch(spark, 5, 20))
    found = sorted((r.dt, r.hr, r.line) for r in archive.lines().collect())
    expected = sorted((dt.date(2026, 3, 2 if k == 0 else 3), 23 if k == 0 else 0,
                       f'{{"userId":"u \\n{k}","eventId":null,"eventType":null,"pageId":null,"timestamp":0}}') for k in range(20) if k % 5)
    assert found == expected
    assert sorted(r.offset for r in archive.rejects().collect()) == [0, 5, 10, 15]

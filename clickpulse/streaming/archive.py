"""A JSON-lines archive of the topic by date and hour of sending, kept before the broker deletes records.

A batch is written to ``lines/<attempt>/dt=YYYY-MM-DD/hr=HH`` and becomes part of the archive with a
commit, which holds its attempt and each partition's next offset.  Records below those
offsets are skipped, so a replayed batch, or a new job over archived records, repeats no line;
an attempt without a commit is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.codec import encode_json
from clickpulse.operators.decode import decode_records
from clickpulse.operators.ordered import materialize
from clickpulse.sources import fs
from clickpulse.streaming.batch_table import BatchTable
from clickpulse.streaming.counter import unread_records
from clickpulse.streaming.jobs import EVERY_5_SECONDS

REJECT_SCHEMA = "partition int, offset bigint, value string, reason string"
KEPT = ["partition", "offset", "timestamp"]


class TopicArchive:
    """The archive in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.commits = BatchTable(spark, f"{folder}/commits", "partition int, next_offset bigint, attempt string")

    def add(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Archive the records of a batch (``decode_records`` with ``KEPT``) that are not archived yet.

        Each partition's records must come in order of offset, as a topic gives them.
        """
        last = next((n for n in reversed(self.commits.batches()) if self.commits.attempt(n)), -1)
        positions = self.commits.read([last]).select("partition", "next_offset")
        fresh = materialize(unread_records(batch, positions))
        if fresh.isEmpty():
            return
        attempt = f"{last + 1}-{uuid.uuid4().hex}"
        line = encode_json(*[F.col(c) for c in ("user_id", "event_id", "event_type", "page_id", "ts_ms")])
        # The hour is that of UTC whatever the session's time zone.
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
        utc = F.to_utc_timestamp(hour, F.current_timezone())
        (fresh.where("accepted").select(F.date_format(utc, "yyyy-MM-dd").alias("dt"), F.date_format(utc, "HH").alias("hr"), line.alias("value"))
         .write.partitionBy("dt", "hr").option("lineSep", "\n").text(f"{self.folder}/lines/{attempt}"))
        (fresh.where("not accepted").select("partition", "offset", F.call_function("make_valid_utf8", "_text").alias("value"), "reason")
         .write.parquet(f"{self.folder}/quarantine/{attempt}"))
        reached = fresh.select("partition", (F.col("offset") + 1).alias("next_offset")).unionByName(positions)
        self.commits.write(last + 1, reached.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
                           .withColumn("attempt", F.lit(attempt)))

    def _paths(self, part: str) -> list[str]:
        attempts = sorted(row.attempt for row in self.commits.read().select("attempt").distinct().collect())
        return [path for path in (f"{self.folder}/{part}/{attempt}" for attempt in attempts) if fs.exists(self.spark, path)]

    def lines(self) -> DataFrame:
        """``dt, hr, line`` of every archived event."""
        paths = self._paths("lines")
        if not paths:
            return self.spark.createDataFrame([], "dt date, hr int, line string")
        text = self.spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
        hour = F.regexp_extract("_metadata.file_path", r"/dt=([0-9-]+)/hr=([0-9]+)/[^/]*$", 2)
        day = F.regexp_extract("_metadata.file_path", r"/dt=([0-9-]+)/hr=([0-9]+)/[^/]*$", 1)
        return text.select(day.cast("date").alias("dt"), hour.cast("int").alias("hr"), F.col("value").alias("line"))

    def rejects(self) -> DataFrame:
        """Archived records that don't decode, with a reason."""
        paths = self._paths("quarantine")
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], REJECT_SCHEMA)


def archive_topic(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive a topic stream in ``folder``; one job may write a folder at a time."""
    archive = TopicArchive(records.sparkSession, folder)
    return (decode_records(records, KEPT).writeStream.foreachBatch(archive.add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)).start())

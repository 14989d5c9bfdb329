"""Consumer-group positions on the topic: where each group resumes, and its backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.ordered import CHUNK, materialize, range_chunks, with_running_max, with_running_sum


def current_commits(commits: DataFrame) -> DataFrame:
    """The latest commit of each ``(group_id, topic, partition)``: the row with the
    largest ``commit_time``, ties to the larger offset.  Earlier commits, including
    rewinds, are history."""
    latest = F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def resume_points(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``group_id, partition, start_offset, pending_records`` for every group and
    every partition of the topic.

    A group resumes at its current commit when that is 0 or more, else at the
    partition's earliest offset.  Commits for partitions the topic doesn't have are
    ignored.  ``pending_records`` counts records at or past ``start_offset``; it is a
    prefix sum over the partition's offsets, so no group is paired with every record.
    """
    parts = (records.groupBy("topic", "partition")
             .agg(F.min("offset").alias("_earliest"), F.count(F.lit(1)).alias("_total")))
    groups = commits.select("group_id", "topic").distinct()
    current = current_commits(commits)
    starts = (groups.join(parts, "topic")
              .join(current, ["group_id", "topic", "partition"], "left")
              .select("group_id", "topic", "partition", "_total",
                      F.when(F.col("committed_offset") >= 0, F.col("committed_offset"))
                      .otherwise(F.col("_earliest")).alias("start_offset")))
    # Start points sort before a record at the same offset, so the running count of
    # records at a start point is the number of records before it.
    marks = starts.select("topic", "partition", F.col("start_offset").alias("offset"), F.lit(0).alias("_kind"),
                          "group_id", "_total")
    rows = records.select("topic", "partition", "offset", F.lit(1).alias("_kind"),
                          F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("bigint").alias("_total"))
    order = ["offset", "_kind", "group_id"]
    chunked = range_chunks(rows.unionByName(marks), ["topic", "partition"], order)
    counted = with_running_sum(chunked, ["topic", "partition"], order, F.col("_kind"), "_before")
    return (counted.where(F.col("_kind") == 0)
            .select("group_id", "partition", F.col("offset").alias("start_offset"),
                    (F.col("_total") - F.col("_before")).alias("pending_records"))
            .drop(CHUNK))


def lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``group_id, partition, commit_time, committed_offset, unread_records, oldest_unread_ms``
    per distinct commit on a partition the topic has.

    A record has arrived once a record at or below its offset carries that time, so arrival
    times never fall along a partition.  What a commit left unread is then the difference of
    two running counts: records arrived by its time, less records before its offset.
    """
    part = ["topic", "partition"]
    chunked = range_chunks(records.select(*part, "offset", "timestamp"), part, ["offset"])
    numbered = with_running_sum(chunked, part, ["offset"], None, "number")
    arrived = materialize(with_running_max(numbered, part, ["offset"], "timestamp", "arrival")
                          .select(*part, "offset", "number", "arrival"))
    made = (commits.select("group_id", *part, "commit_time", "committed_offset").distinct()
            .join(arrived.select(*part).distinct(), part, "left_semi"))

    def counted(rows: DataFrame, marks: DataFrame, place: str, out: str) -> DataFrame:
        """Running counts of ``rows`` at ``marks``, whose ``_kind`` sorts them around equal rows."""
        commit = F.struct("group_id", "commit_time", "committed_offset")
        both = (rows.withColumn("commit", F.lit(None).cast(marks.select(commit).schema[0].dataType))
                .unionByName(marks.select(*part, place, "_kind", F.lit(0).cast("bigint").alias("_count"),
                                          commit.alias("commit"))))
        order = [place, "_kind", "commit"]
        return (with_running_sum(range_chunks(both, part, order), part, order, F.col("_count"), out)
                .where("commit is not null").select(*part, "commit", out))

    by_offset = arrived.select(*part, "offset", F.lit(1).alias("_kind"), F.lit(1).cast("bigint").alias("_count"))
    by_time = (arrived.groupBy(*part, "arrival").agg(F.count(F.lit(1)).alias("_count")).withColumn("_kind", F.lit(1)))
    before = counted(by_offset, made.withColumn("offset", F.col("committed_offset")).withColumn("_kind", F.lit(0)),
                     "offset", "_before")
    by_then = counted(by_time, made.withColumn("arrival", F.col("commit_time")).withColumn("_kind", F.lit(2)),
                      "arrival", "_arrived")
    unread = F.greatest(F.col("_arrived") - F.col("_before"), F.lit(0))
    oldest = arrived.select(*part, F.col("number").alias("_next"), F.col("arrival").alias("_oldest"))
    waited = F.unix_micros("commit.commit_time") - F.unix_micros("_oldest")
    return (before.join(by_then, [*part, "commit"]).withColumn("_next", F.col("_before") + 1)
            .join(oldest, [*part, "_next"], "left")
            .select("commit.group_id", "partition", "commit.commit_time", "commit.committed_offset",
                    unread.alias("unread_records"),
                    F.when(unread > 0, F.floor(waited / 1000)).alias("oldest_unread_ms")))


def starting_offsets(points: DataFrame, group_id: str, topic: str) -> str:
    """The Kafka source's ``startingOffsets`` JSON that resumes ``group_id`` at its
    resume points.  One row per topic partition reaches the driver."""
    import json

    rows = points.where(F.col("group_id") == group_id).select("partition", "start_offset").collect()
    return json.dumps({topic: {str(r.partition): int(r.start_offset) for r in rows}})


def counts_before(events: DataFrame, points: DataFrame, group_id: str) -> DataFrame:
    """Per user, the accepted events before ``group_id``'s resume points: the counts
    a counter that stopped there had saved."""
    starts = points.where(F.col("group_id") == group_id).select("partition", "start_offset")
    return (events.join(starts, "partition").where(F.col("offset") < F.col("start_offset"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count")))


# The same resume points in DuckDB SQL, over tables named offset_commits and
# activity_records; a cross-check of the Spark plan above.
RESUME_POINTS_SQL = """
WITH parts AS (
    SELECT topic, "partition", min("offset") AS earliest
    FROM activity_records GROUP BY topic, "partition"),
grps AS (SELECT DISTINCT group_id, topic FROM offset_commits),
ranked AS (
    SELECT group_id, topic, "partition", committed_offset,
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits),
starts AS (
    SELECT g.group_id, p.topic, p."partition",
           CASE WHEN c.committed_offset >= 0 THEN c.committed_offset ELSE p.earliest END AS start_offset
    FROM grps g
    JOIN parts p ON g.topic = p.topic
    LEFT JOIN ranked c ON c.rn = 1 AND c.group_id = g.group_id AND c.topic = p.topic
                      AND c."partition" = p."partition")
SELECT s.group_id, s."partition", s.start_offset,
       (SELECT count(*) FROM activity_records r
        WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start_offset)
           AS pending_records
FROM starts s
"""

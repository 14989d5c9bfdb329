"""The running count of a topic as a kept table, and taking it up again elsewhere.

Every micro-batch is counted as a prefix sum over chunks of its sorted events, which starts
from the users' saved counts; so a user with a large share of a batch is spread over
tasks.  Beside the counts, the table's folder holds each user's latest count and each
partition's next offset.  A new job can start from those instead of the old job's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.arrival import ARRIVAL_ORDER, with_arrival_time
from clickpulse.operators.decode import decode_records
from clickpulse.operators.ordered import CHUNK, with_running_sum
from clickpulse.streaming.batch_table import BatchTable, LatestTable
from clickpulse.streaming.jobs import EVERY_5_SECONDS

COUNT_SCHEMA = "partition int, offset bigint, user_id string, event_count bigint"
LEAST = -(1 << 63)


class RunningCounts:
    """The tables of a counter in one folder."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16):
        self.counts = BatchTable(spark, f"{folder}/counts", COUNT_SCHEMA)
        self.users = LatestTable(spark, f"{folder}/users", "user_id string, event_count bigint",
                                 lambda rows: rows.groupBy("user_id").agg(F.max("event_count").alias("event_count")), compact_every)
        self.positions = LatestTable(spark, f"{folder}/positions", "partition int, next_offset bigint",
                                     lambda rows: rows.groupBy("partition").agg(F.max("next_offset").alias("next_offset")), compact_every)

    def start_from(self, saved: DataFrame) -> None:
        """Take the counts of an earlier job (``user_id, event_count``) as those before the first batch."""
        self.users.whole.write(-1, saved.select("user_id", F.col("event_count").cast("bigint").alias("event_count")))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a micro-batch of decoded records (``partition, offset, timestamp, user_id, accepted``) in order of arrival."""
        batch = with_arrival_time(batch.select("partition", "offset", "timestamp", "user_id", "accepted"))
        if not self.counts.attempt(batch_id):
            self.counts.write(batch_id, self._counted(batch.where("accepted"), batch_id))
        self.users.write(batch_id, self.users.merge(self.counts.read([batch_id]).select("user_id", "event_count")))
        self.positions.write(batch_id, batch.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))

    def _counted(self, events: DataFrame, batch_id: int) -> DataFrame:
        # A saved count stands before the user's first event and weighs as much as the events it counted.
        saved = self.users.before(batch_id).join(events.select("user_id").distinct(), "user_id", "left_semi").select(
            "user_id", F.lit(LEAST).alias("arrival_ms"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"), F.col("event_count").alias("weight"))
        weighed = events.select("user_id", *ARRIVAL_ORDER, F.lit(1).cast("bigint").alias("weight")).unionByName(saved)
        chunked = weighed.repartitionByRange("user_id", *ARRIVAL_ORDER).withColumn(CHUNK, F.spark_partition_id()).checkpoint()
        counted = with_running_sum(chunked, ["user_id"], ARRIVAL_ORDER, F.col("weight"), "event_count")
        return counted.where("partition >= 0").select("partition", "offset", "user_id", "event_count")


def keep_running_counts(records: DataFrame, folder: str, checkpoint: str, saved: DataFrame | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the running count of a topic stream in ``folder``: a row for each accepted event, written once.

    ``saved`` (``user_id, event_count``) are the counts of an earlier job whose work this one continues,
    with ``records`` from that job's positions on.  A folder belongs to one checkpoint.
    """
    tables = RunningCounts(records.sparkSession, folder)
    if saved is not None:
        tables.start_from(saved)
    return (decode_records(records, ["partition", "offset", "timestamp"]).writeStream.foreachBatch(tables.add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)).start())


def read_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, user_id, event_count`` of every event counted so far."""
    return RunningCounts(spark, folder).counts.read()


def unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or beyond ``positions`` (``partition, next_offset``), and those of other partitions.

    For a Kafka source, the ``startingOffsets`` option does the same at the broker.
    """
    known = F.broadcast(positions.select("partition", "next_offset"))  # a row for each partition of the topic
    return records.join(known, "partition", "left").where(F.coalesce(F.col("offset") >= F.col("next_offset"), F.lit(True))).drop("next_offset")


def counts_in_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``user_id, event_count`` saved in the checkpoint of a stopped ``stream_running_count`` query."""
    state = spark.read.format("statestore").option("stateVarName", "count").load(checkpoint)
    return state.select(F.col("key.user_id").alias("user_id"), F.col("value.n").alias("event_count"))

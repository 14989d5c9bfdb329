"""The activity topic as DataFrames of Kafka-shaped records.

A Kafka reader returns ``key, value, topic, partition, offset, timestamp,
timestampType``; a parquet snapshot of the topic has the same columns.  Every
analytic starts from such records, so the same code runs on a snapshot table, a
batch read of Kafka, or a Kafka stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import bound_tasks

KAFKA_RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                       "timestamp timestamp, timestampType int")

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(folder, f"{name}.parquet")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Decoding is CPU-bound, so a snapshot stored as a few large row groups would
    leave most cores idle.  Large inputs already have a split per file block and
    are returned as they are; no shuffle is added for them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_records(spark: SparkSession, folder: str, name: str = "activity_records") -> DataFrame:
    """A parquet snapshot of the topic: one row per Kafka record."""
    bound_tasks(spark)
    return spread_small_input(spark.read.parquet(table_path(folder, name)))


def _kafka_options(servers: str, topic: str, options: dict[str, str] | None) -> dict[str, str]:
    # Reading from the earliest offsets replays the whole retained log, as the
    # analytics are defined over all records of the topic.
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    opts.update(options or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a Kafka topic from the earliest to the latest offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    opts = _kafka_options(servers, topic, options)
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)


def read_topic_stream(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None,
                      max_offsets_per_trigger: int | None = 1_000_000) -> DataFrame:
    """Streaming read of a Kafka topic from the earliest offsets.

    Offsets are tracked in the query's checkpoint, not in a consumer group, so a
    restarted query resumes exactly where its last committed batch ended.  A batch reads
    at most ``max_offsets_per_trigger`` records, so that the first one does not take the
    whole retained log at once; the rest follows in later batches.
    """
    opts = _kafka_options(servers, topic, options)
    if max_offsets_per_trigger:
        opts.setdefault("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return spark.readStream.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)


def records_stream_from_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Kafka-shaped records landed as parquet files, read as a file stream.

    Files are taken oldest first by modification time, so a folder written one
    file per batch replays the topic in its arrival order.
    """
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

"""Sharding by virtual slots.

Records are hashed into a few thousand slots.  The bytes of each slot are summed, and a
stored table maps slots to shards.  Rebalancing edits the map: it moves single slots from
the fullest to the emptiest shard and stores the result as a new version, so only the
records of moved slots change their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def rebalance(shard_of: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """A copy of the map with slots moved until no move makes the fullest and emptiest shard more equal."""
    out = np.array(shard_of) % shards
    loads = np.bincount(out, slot_bytes, minlength=shards)
    while True:
        full, empty = int(loads.argmax()), int(loads.argmin())
        slots = np.flatnonzero((out == full) & (slot_bytes > 0) & (slot_bytes < loads[full] - loads[empty]))
        if not len(slots):
            return out
        moved = slots[np.abs(slot_bytes[slots] - (loads[full] - loads[empty]) / 2).argmin()]
        out[moved] = empty
        loads[full] -= slot_bytes[moved]
        loads[empty] += slot_bytes[moved]


def store_map(spark: SparkSession, path: str, version: int, shard_of: np.ndarray) -> None:
    """Append one version of the slot map to the table at ``path``."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``version, virtual_slot, shard`` of the given or the latest version."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == version)


def into_slots(records: DataFrame, key: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, which depends on the key columns alone."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int"))


def shard_records(records: DataFrame, key: list[str], size: str, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """``records`` with ``virtual_slot, map_version, shard`` and ``slot``, the record's place in its shard from 0.

    Shards get nearly equal sums of the ``size`` column.  The first call stores a map at
    ``map_path``; later calls start from the latest version and store what they change.
    A null size counts as 0.  Rows with equal keys share a virtual slot.  Other columns
    that have the name of an added one are replaced.
    """
    spark = records.sparkSession
    added = ("virtual_slot", "map_version", "shard", "slot")
    records = records.drop(*[c for c in added if c not in (*key, size)])
    placed = into_slots(records, key, slots)
    measured = placed.groupBy("virtual_slot").agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("bytes"),
                                                  F.count("*").alias("n")).collect()  # one row per slot
    slot_bytes, counts = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    for row in measured:
        slot_bytes[row.virtual_slot], counts[row.virtual_slot] = row.bytes, row.n
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(map_path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        latest = sorted(read_map(spark, map_path).collect(), key=lambda r: r.virtual_slot)
        version, current = latest[0].version, np.array([r.shard for r in latest])
        if len(current) != slots:
            raise ValueError(f"the map at {map_path} has {len(current)} slots, not {slots}")
    else:
        version, current = 1, np.arange(slots) % shards
        store_map(spark, map_path, version, current)
    balanced = rebalance(current, slot_bytes, shards)
    if (balanced != current).any():
        version += 1
        store_map(spark, map_path, version, balanced)
    first = np.zeros(slots, np.int64)  # places of the shard that earlier slots take
    for shard in range(shards):
        own = np.flatnonzero(balanced == shard)
        first[own] = np.cumsum(counts[own]) - counts[own]
    offsets = spark.createDataFrame([(k, int(n)) for k, n in enumerate(first)], "virtual_slot int, _first bigint")
    table = read_map(spark, map_path, version).withColumnRenamed("version", "map_version").join(offsets, "virtual_slot")
    within = Window.partitionBy("virtual_slot").orderBy(*key)
    return (placed.withColumn("_place", F.row_number().over(within) - 1).join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("_first") + F.col("_place")).drop("_first", "_place"))

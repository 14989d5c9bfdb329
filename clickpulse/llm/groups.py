"""Comparing the members of groups of any size, and joining the links found.

``comparison_tasks`` deals each group into blocks and names a task for each pair
of blocks, so no task holds more than two blocks however large a group is.
``sorted_groups`` walks the rows of such tasks inside a partition.
``connected_components`` joins links with aggregations and joins alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ordered import materialize

BLOCK = 128
#: A key with more than this part of all rows is joined by broadcast; there are fewer such keys than its inverse.
HOT_SHARE = 1 / 1000


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python in the jobs run inside: whole texts can be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def comparison_tasks(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Rows of ``members`` once for each ``task`` they take part in.

    Any two members of a group meet in at least one task; a task holds about two
    blocks of ``block`` members at most.  Groups of one member are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block)
    dealt = (members.join(sizes, group)
             .withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64(member, F.lit(1)), F.col("_blocks")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))))
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("task", task).drop("_size", "_blocks", "_own", "_other")


def by_task(rows: DataFrame, *order: str) -> DataFrame:
    """Rows of a task next to each other in one partition, as ``sorted_groups`` needs them."""
    return rows.repartition("task").sortWithinPartitions("task", *order)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for low, high in zip(cuts, cuts[1:]):
            if held and values[low] != value:
                yield pa.Table.from_batches(held)
                held = []
            value = values[low]
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join the same members as the symmetric matrix ``linked``: fewer pairs than members."""
    waiting = np.ones(len(linked), bool)
    left, right = [], []
    for root in range(len(linked)):
        if not waiting[root]:
            continue
        waiting[root] = False
        frontier = [root]
        while frontier:
            i = frontier.pop()
            found = np.flatnonzero(linked[i] & waiting)
            if len(found):
                waiting[found] = False
                left.append(np.full(len(found), i))
                right.append(found)
                frontier.extend(found.tolist())
    if not left:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(left), np.concatenate(right)


def join_spread(rows: DataFrame, values: DataFrame, key: str, total: int, count: str) -> DataFrame:
    """Inner join with ``values``, which has one row for each ``key`` and the ``count`` of its rows.

    ``total`` is the number of ``rows``.  The few keys that hold many of them are joined
    where the rows lie, so none of these keys is gathered in one task.
    """
    hot = F.col(count) > total * HOT_SHARE
    few = F.broadcast(values.where(hot).drop(count))
    others = rows.join(F.broadcast(values.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(values.where(~hot).drop(count), key))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b`` of one ordered type): the smallest node reachable.

    Alternates two steps until nothing changes: each node's larger neighbours are
    tied to its smallest neighbour, then each node's smaller neighbours are.  The
    number of links never grows and the depth shrinks geometrically.  A node's
    neighbours are reduced with partial aggregation and joined back by a shuffle, which
    brings a node's links, two numbers each, together in one task.
    """
    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = signature(edges)
    while before[0]:
        # Each link names its larger node first, so only its smaller node's smallest neighbour is needed.
        smallest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        large = edges.join(smallest, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        edges = materialize(small)
        after = signature(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def meeting_tasks(members: DataFrame, visitors: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Rows of both tables, which have the same columns, once for each ``task`` they take part in.

    Every visitor of a group meets every member of it in exactly one task, which holds
    about ``block`` of each at most.  ``visits`` tells visitors from members.
    """
    sizes = (members.groupBy(group).agg(F.ceil(F.count("*") / block).alias("_members"))
             .join(visitors.groupBy(group).agg(F.ceil(F.count("*") / block).alias("_visitors")), group))

    def dealt(rows: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        out = (rows.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64(key, F.lit(1)), F.col(own)))
               .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))))
        pair = ("_other", "_own") if visits else ("_own", "_other")
        return out.withColumn("task", F.xxhash64(group, *pair)).withColumn("visits", F.lit(visits)).drop(
            "_members", "_visitors", "_own", "_other", group)

    return dealt(members, "_members", "_visitors", False).unionByName(dealt(visitors, "_visitors", "_members", True))

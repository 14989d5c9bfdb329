"""Trie of conversation prefixes: who shares which opening, and what a prefix cache saves.

1. Every prefix of a conversation gets a digest: the exclusive or of its turns' digests, each
   bound to the turn's place.  That makes it a prefix scan over chunks of sorted turns, so
   a conversation of any length is spread over many tasks.
2. Equal digests are one node.  What each node adds to its ancestors is sent to the shard
   that holds the node's first conversation, together with all nodes on that path.
3. A shard gives its distinct digests slots through a minimal perfect hash, scatters the
   values into flat arrays and adds them up through the parents' slots, deepest first.
   A node's total is the sum over the shards that know it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.groups import by_task, join_spread, sorted_groups
from clickpulse.operators.ordered import CHUNK, materialize, range_chunks, with_running_sum

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that a shard has on average, and depths of a conversation that stay in one shard.
SHARD_ROWS, SHARD_DEPTHS = 1 << 18, 1 << 16

_FACTOR = 0xD6E8FEB86659FD93


def _mixed(digests: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each digest that differs from level to level."""
    x = digests[:, 0] ^ (digests[:, 1] * np.uint64(_FACTOR) + np.uint64((level + 1) * _FACTOR % (1 << 64)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_FACTOR)
    return x ^ (x >> np.uint64(32))


class SlotTable:
    """Minimal perfect hash of distinct digests (rows of two 64-bit words) to slots from 0 without gaps.

    On each level, digests that are alone on their bit stay there; the others go on to the
    next level.  A digest's slot is the number of set bits before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, before = np.unique(digests, axis=0), 0
        self.digests = np.empty_like(waiting)
        while len(waiting):
            place = (_mixed(waiting, len(self.levels)) % np.uint64(2 * len(waiting))).astype(np.int64)
            alone = np.bincount(place, minlength=2 * len(waiting)) == 1
            slots = before + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            stays = alone[place]
            self.digests[slots[place[stays]]] = waiting[stays]
            waiting, before = waiting[~stays], before + int(alone.sum())

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, verified on the stored digest; -1 for those not in the table."""
        out, waiting = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            place = (_mixed(digests[waiting], level) % np.uint64(len(alone))).astype(np.int64)
            found = alone[place]
            out[waiting[found]] = slots[place[found]]
            waiting = waiting[~found]
        known = out >= 0
        out[known] = np.where((self.digests[out[known]] == digests[known]).all(axis=1), out[known], -1)
        return out


def _digests(rows: pa.Table, high: str, low: str) -> np.ndarray:
    return np.stack([rows.column(c).to_numpy() for c in (high, low)], axis=1).view(np.uint64)


def _subtree_sums(batches: Iterable[pa.RecordBatch], shard_depths: int) -> Iterator[pa.RecordBatch]:
    """Sums of ``leaves`` and ``saved`` over the part of each node's subtree that a shard holds."""
    for shard in sorted_groups(batches, "task"):
        nodes, parents = _digests(shard, "high", "low"), _digests(shard, "parent_high", "parent_low")
        table = SlotTable(nodes)
        slot = table.slots(nodes)
        depth, parent = np.zeros(len(table), np.int64), np.full(len(table), -1)
        depth[slot] = shard.column("depth").to_numpy()
        parent[slot] = table.slots(parents)
        parent[depth % shard_depths == 0] = -1
        totals = np.zeros((len(table), 2), np.int64)
        np.add.at(totals, slot, np.stack([shard.column(c).to_numpy() for c in ("leaves", "saved")], axis=1))
        order = np.argsort(depth, kind="stable")
        edges = np.searchsorted(depth[order], np.arange(depth[order[0]], depth[order[-1]] + 2))
        for start, end in zip(edges[-2::-1], edges[:0:-1]):
            level = order[start:end]
            level = level[parent[level] >= 0]
            np.add.at(totals, parent[level], totals[level])
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(table.digests.view(np.int64)[:, k]) for k in (0, 1)), *(pa.array(totals[:, k]) for k in (0, 1))],
            ["high", "low", "leaves", "saved"])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of a batch whose node is the same."""
    high, low = (batch.column(c).to_numpy() for c in ("high", "low"))
    cuts = np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(high)])


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            runs, ids = list(_runs(batch)), batch.column("conv_id").to_pylist()
            first = pa.array([start for start, _ in runs])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(first) for c in ("high", "low", "conv_id")),
                 pa.array([",".join(map(str, ids[start:end])) for start, end in runs])], ["high", "low", "conv_id", "ids"])


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, None

    def ended() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([running.hexdigest()])],
                                          ["high", "low", "ends_sha256"])

    for batch in batches:
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                running.update(b",")
            else:
                if node:
                    yield ended()
                node, running = (high, low), hashlib.sha256()
            running.update(ids.encode())
    if node:
        yield ended()


def _prefixes(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each conversation's prefixes: ``conv_id, depth, words``, the prefix's digest and its parent's."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    order = ["turn", "said"]
    placed = with_running_sum(range_chunks(own, ["conv_id"], order), ["conv_id"], order, None, "depth")
    bound = materialize(placed.select(CHUNK, "conv_id", "depth", "words", *[F.xxhash64(F.lit(k), "depth", "said").alias(f"turn_{k}") for k in (0, 1)]))
    before = Window.partitionBy("conv_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(CHUNK, "conv_id").orderBy("depth")
    carried = (bound.groupBy(CHUNK, "conv_id").agg(*[F.bit_xor(f"turn_{k}").alias(f"sum_{k}") for k in (0, 1)])
               .select(CHUNK, "conv_id", *[F.coalesce(F.bit_xor(f"sum_{k}").over(before), F.lit(0)).alias(f"carry_{k}") for k in (0, 1)]))
    digests = [F.col(f"carry_{k}").bitwiseXOR(F.bit_xor(f"turn_{k}").over(within)) for k in (0, 1)]
    below = (bound.join(carried, [CHUNK, "conv_id"]).select("*", digests[0].alias("high"), digests[1].alias("low"))
             .select("conv_id", "depth", "words", "high", "low", F.col("high").bitwiseXOR(F.col("turn_0")).alias("parent_high"),
                     F.col("low").bitwiseXOR(F.col("turn_1")).alias("parent_low")))
    ids = own.select("conv_id")
    if members is not None:
        ids = ids.unionByName(members.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    zero = F.lit(0).cast("bigint")
    root = ids.distinct().select("conv_id", *[zero.alias(c) for c in below.columns[1:]])
    return materialize(below.unionByName(root))


def _carried_up(paths: DataFrame, values: DataFrame, shard_depths: int) -> DataFrame:
    """What the later shards of very long conversations add to the deepest node of each earlier one."""
    block = F.floor(F.col("depth") / shard_depths)
    later = (values.where(F.col("depth") >= shard_depths).groupBy("conv_id", (block - 1).alias("block"))
             .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    ends = paths.where(F.col("depth") % shard_depths == shard_depths - 1).withColumn("block", block).drop("leaves", "saved")
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, 0)
    return ends.join(later, ["conv_id", "block"], "left").select(
        *[c for c in paths.columns if c not in ("leaves", "saved")],
        *[F.coalesce(F.sum(c).over(onwards), F.lit(0)).alias(c) for c in ("leaves", "saved")])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_depths: int = SHARD_DEPTHS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A conversation's turns are taken by ``turn``, null first; equal ones by a digest of what was
    said.  Null roles and texts are empty.  ``members`` (``conv_id``) adds conversations that may have no
    turns.  Rows without a ``conv_id`` are left out; without any conversation there is no row.

    ``conv_id`` is the smallest conversation with the opening, ``depth`` its number of turns,
    ``parent_conv_id`` that of the opening without its last turn (null at depth 0); ``n_convs``
    counts conversations, ``n_children`` openings one turn longer, ``n_leaves`` those in the
    subtree that nothing continues.  ``saved_tokens`` are the words that a cache of prefixes
    saves in the subtree: those of a last turn for every conversation but one.
    ``ends_sha256`` digests the ids, ascending and with commas, of conversations that end here.
    """
    paths = _prefixes(turns, members)
    node = ["high", "low"]
    nodes = materialize(paths.groupBy(*node, "depth", "parent_high", "parent_low").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")))
    children = nodes.where("depth > 0").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count("*").alias("n_children"))
    known = materialize(nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # What a node adds to its ancestors goes with its first conversation, which passes through all of them.
    values = known.select("conv_id", "depth", *node, "parent_high", "parent_low", (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("leaves", "saved")]
    passed = paths.select("conv_id", "depth", *node, "parent_high", "parent_low", *nothing)
    shards = F.lit(paths.count() // SHARD_ROWS + 1)
    dealt = passed.unionByName(values).unionByName(_carried_up(passed, values, shard_depths)).withColumn(
        "task", F.pmod(F.xxhash64("conv_id", F.floor(F.col("depth") / shard_depths)), shards)).drop("conv_id")
    sums = (by_task(dealt).mapInArrow(partial(_subtree_sums, shard_depths=shard_depths), "high bigint, low bigint, leaves bigint, saved bigint")
            .groupBy(*node).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = F.max(F.struct("depth", *node)).alias("last")
    ends = paths.groupBy("conv_id").agg(last).select("last.high", "last.low", "conv_id")
    joined = (ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
              .mapInArrow(_joined_ids, "high bigint, low bigint, conv_id bigint, ids string"))
    digests = (joined.repartition(*node).sortWithinPartitions(*node, "conv_id")
               .mapInArrow(_id_digests, "high bigint, low bigint, ends_sha256 string"))

    parent = F.struct("parent_high", "parent_low")
    owners = known.where("n_children > 0").select(F.struct(*node).alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = known.where("depth > 0").select(*node, parent.alias("parent"))
    named = join_spread(below, owners, "parent", known.count(), "n_children").drop("parent")
    return (known.join(sums, node).join(digests, node, "left").join(named, node, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))

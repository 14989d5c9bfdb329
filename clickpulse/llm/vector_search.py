"""Approximate nearest neighbours with a tree of k-means centres.

The tree is fitted on a bounded sample and every vector is filed under one leaf.  A query
walks the tree best bin first: a priority queue holds the nodes seen, nearest centre first,
and yields leaves.  How many leaves queries visit is calibrated: it grows until the true
neighbours of a few test queries, found by comparing them with every vector, lie in the
visited leaves often enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.groups import by_task, meeting_tasks, sorted_groups
from clickpulse.llm.vectors import has_direction, k_means, lengths, matrix, sample_vectors, squared_distances, units
from clickpulse.operators.ordered import materialize

#: Vectors that the tree is fitted on, children of a node, and vectors that a leaf aims at.
SAMPLE, BRANCHES, PER_LEAF = 20_000, 16, 256
#: Queries that the number of visits is calibrated with, and the share of their neighbours to reach.
TEST_QUERIES, TARGET_RECALL = 200, 0.97
BLOCK = 1024


class CentreTree:
    """Nodes are numbered; ``children[n]`` lists a node's children with their centres, leaves have none."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.children: list[tuple[np.ndarray, np.ndarray] | None] = []
        self._grow(sample, leaves)

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        node = len(self.children)
        self.children.append(None)
        if leaves > 1 and len(points) > 1:
            centres = k_means(points, min(BRANCHES, leaves), seed=node)
            if len(centres) > 1:
                nearest = squared_distances(points, centres).argmin(axis=1)
                share = [round(leaves * (nearest == c).mean()) for c in range(len(centres))]
                self.children[node] = np.array([self._grow(points[nearest == c], n) for c, n in enumerate(share)]), centres
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point is filed under: at every node, the child with the nearest centre."""
        at = np.zeros(len(points), np.int64)
        moving = np.ones(len(points), bool)
        while moving.any():
            for node in np.unique(at[moving]):
                here = np.flatnonzero(moving & (at == node))
                if self.children[node] is None:
                    moving[here] = False
                else:
                    below, centres = self.children[node]
                    at[here] = below[squared_distances(points[here], centres).argmin(axis=1)]
        return at

    def leaves(self, point: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            if self.children[node] is None:
                yield node
            else:
                below, centres = self.children[node]
                for distance, child in zip(squared_distances(point[None, :], centres)[0].tolist(), below.tolist()):
                    heapq.heappush(waiting, (distance, child))


def best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``k`` vectors nearest to the query, without the query's own row; ties to smaller ids.

    Equal vectors get equal cosines whatever their place: products are summed row by row
    for all vectors that a quick matrix product leaves in question.
    """
    sizes, own = lengths(vectors), lengths(query[None, :])[0]
    quick = vectors @ query / sizes
    quick[ids == query_id] = -np.inf
    if len(ids) > k:
        asked = np.flatnonzero(quick >= np.partition(quick, -k)[-k] - 1e-9 * own)
    else:
        asked = np.arange(len(ids))
    asked = asked[ids[asked] != query_id]
    cosines = (vectors[asked] * query).sum(axis=1) / (sizes[asked] * own)
    order = np.lexsort((ids[asked], -cosines))[:k]
    return ids[asked][order], cosines[order]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, target_recall: float = TARGET_RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found nearest to each query by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds are looked up
    among all rows but those with their own id.  Rank 1 is nearest and ties go to the smaller
    id.  Vectors that are null, zero or hold null or non-finite components take no part.
    Vectors of different lengths can't be compared: each length has a tree of its own and
    is searched alone.  Rows of one length that repeat an id count once.
    """
    usable = vectors.where(has_direction("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", is_query.alias("asks"), F.size("embedding").alias("length"))
    found = [_nearest_of_one_length(usable.where(F.col("length") == row["length"]).drop("length").dropDuplicates(["vec_id"]), row["count"], k, target_recall)
             for row in usable.groupBy("length").agg(F.count(F.lit(1)).alias("count"), F.max("asks").alias("asked")).where("asked").orderBy("length").collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest_of_one_length(rows: DataFrame, count: int, k: int, target_recall: float) -> DataFrame:
    tree = CentreTree(sample_vectors(rows, "vec_id", "embedding", SAMPLE), max(1, count // PER_LEAF))

    def filed(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(units(matrix(batch.column("embedding"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    kind = dict(rows.dtypes)["embedding"]
    stored = materialize(rows.mapInArrow(filed, f"vec_id bigint, embedding {kind}, asks boolean, leaf bigint"))
    visits = _calibrated_visits(stored, tree, k, target_recall)
    sizes = {row["leaf"]: row["count"] for row in stored.groupBy("leaf").count().collect()}  # no more leaves than sampled vectors

    def visited(point: np.ndarray) -> Iterator[int]:
        """As many leaves as calibrated, and further ones while they hold too few vectors."""
        held = 0
        for number, leaf in enumerate(tree.leaves(point)):
            if number >= visits and held > k:
                return
            held += sizes.get(leaf, 0)
            yield leaf

    def visiting(batches):
        for batch in batches:
            if batch.num_rows:
                found = [list(visited(p)) for p in units(matrix(batch.column("embedding")))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(found, pa.list_(pa.int64()))],
                                                 ["vec_id", "embedding", "leaves"])

    queries = (stored.where("asks").select("vec_id", "embedding").mapInArrow(visiting, f"vec_id bigint, embedding {kind}, leaves array<bigint>")
               .select("vec_id", "embedding", F.explode("leaves").alias("leaf")))

    def searched(batches):
        for group in sorted_groups(batches, "task"):
            asks = group.column("visits").to_numpy()
            ids, points = group.column("vec_id").to_numpy(), matrix(group.column("embedding"))
            for query_id, query in zip(ids[asks], points[asks]):
                found, cosines = best(ids[~asks], points[~asks], query_id, query, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(cosines)],
                                                 ["query_id", "vec_id", "score"])

    found = by_task(meeting_tasks(stored.select("vec_id", "embedding", "leaf"), queries, "leaf", "vec_id", BLOCK)).mapInArrow(
        searched, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_neighbours(stored: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> dict[int, list]:
    """``(vec_id, leaf)`` of each query's true neighbours, from comparing it with every stored vector."""
    def compared(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, points, leaves = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), batch.column("leaf").to_numpy()
            for query_id, query in queries:
                found, cosines = best(ids, points, query_id, query, k)
                leaf = leaves[[int(np.flatnonzero(ids == v)[0]) for v in found]] if len(found) else leaves[:0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(cosines), pa.array(leaf)],
                                                 ["query_id", "vec_id", "score", "leaf"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = (stored.select("vec_id", "embedding", "leaf").mapInArrow(compared, "query_id bigint, vec_id bigint, score double, leaf bigint")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    out: dict[int, list] = {}
    for row in found:
        out.setdefault(row.query_id, []).append((row.vec_id, row.leaf))
    return out


def _calibrated_visits(stored: DataFrame, tree: CentreTree, k: int, target_recall: float) -> int:
    """How many leaves queries must visit for the test queries' neighbours to be found often enough."""
    chosen = stored.where("asks").orderBy(F.xxhash64("vec_id", F.lit(5)), "vec_id").limit(TEST_QUERIES).select("vec_id", "embedding").toArrow()
    if not chosen.num_rows:
        return 1
    queries = list(zip(chosen.column(0).to_pylist(), matrix(chosen.column(1))))
    truth = exact_neighbours(stored, queries, k)
    needed = []
    for query_id, query in queries:
        place = {leaf: n for n, leaf in enumerate(tree.leaves(units(query[None, :])[0]), 1)}
        needed += [place[leaf] for _, leaf in truth.get(query_id, [])]
    return int(np.quantile(needed, target_recall, method="higher")) if needed else 1

"""Groups of nearly equal embeddings, found with an inverted multi-index.

Each half of the unit vectors has its own codebook; a pair of codes is a cell of a grid,
and each vector lives in one cell.  A vector then visits cells in order of how far it is
from them at least, always taking the next best pair of codes, until a cell is so far that
no vector in it can reach the threshold: the target recall is 1.  Cosines are computed in
the visited cells, in blocks, so a crowded cell is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.groups import by_task, connected_components, meeting_tasks, sorted_groups, spanning_links
from clickpulse.llm.vectors import has_direction, k_means, matrix, sample_vectors, squared_distances, units
from clickpulse.operators.ordered import materialize

MIN_COSINE = 0.98
#: Vectors that the codebooks are fitted on, and the most codes of a half.
SAMPLE, MOST_CODES = 10_000, 256
#: Vectors of one label for each cell of the grid that the codebook size aims at.
PER_CELL = 256
BLOCK = 1024


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Pairs of codes by increasing sum of their squared distances, up to ``limit``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    waiting = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while waiting:
        distance, i, j = heapq.heappop(waiting)
        if distance > limit:
            return
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(waiting, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(waiting, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def least_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Square of how far each point is from each centre's region at least: from the border to the nearest one's."""
    squared = squared_distances(points, centres)
    own = squared.argmin(axis=1)
    apart = np.sqrt(squared_distances(centres, centres))[own]
    gap = squared - squared[np.arange(len(points)), own][:, None]
    return np.where(apart > 0, gap / (2 * np.where(apart > 0, apart, 1)), 0) ** 2


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Rows are linked when their labels are equal and not null, their vectors have the same
    length and a cosine of at least ``min_cosine``.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable and ``kept`` marks the row with it.
    Vectors that are null, zero or hold a null or non-finite component are linked with nothing.
    Equal vectors of a label are compared once.  Rows that repeat an id count as separate rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding")
    usable = rows.where(has_direction("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    nodes = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    sizes = nodes.groupBy("label").agg(F.count("*").cast("double").alias("n"), F.max(F.size("embedding")).alias("width"))
    # A vector only meets its own label, so what counts is how many share a vector's label on average.
    size = sizes.agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("n"), F.max("width").alias("width")).first()
    width = size.width or 0
    # Shorter vectors are filled up with zeros, and only equal lengths share a cell.
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    padded = nodes.select("node", "copies", "label", F.size("embedding").alias("length"), filled.cast("array<double>").alias("vector"))
    sample = sample_vectors(padded, "node", "vector", SAMPLE)
    codes = int(np.clip(round(((size.n or 0) / PER_CELL) ** 0.5), 1, MOST_CODES))
    half = width // 2
    books = [k_means(part, codes, seed=k) if len(part) else np.zeros((1, part.shape[1])) for k, part in
             enumerate((sample[:, :half], sample[:, half:]))]
    limit = 2 - 2 * min_cosine + 1e-9

    def placed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = units(matrix(batch.column("vector")))
            first, second = (least_distances(p, b) for p, b in zip((points[:, :half], points[:, half:]), books))
            cells = [[i << 16 | j for i, j in nearest_cells(a, b, limit)] for a, b in zip(first, second)]
            home = squared_distances(points[:, :half], books[0]).argmin(axis=1) << 16 | squared_distances(points[:, half:], books[1]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "copies", "label", "length", "vector")), pa.array(home, pa.int64()),
                 pa.array(cells, pa.list_(pa.int64()))], ["node", "copies", "label", "length", "vector", "home", "cells"])

    kind = dict(nodes.dtypes)["label"]
    grid = materialize(padded.mapInArrow(placed, f"node bigint, copies bigint, label {kind}, length int, vector array<double>, "
                                                 "home bigint, cells array<bigint>"))
    columns = ["node", "copies", "vector", F.xxhash64("label", "length", "cell").alias("cell")]
    members = grid.withColumn("cell", F.col("home")).select(*columns)
    visitors = grid.withColumn("cell", F.explode("cells")).select(*columns)

    def compared(batches):
        for group in sorted_groups(batches, "task"):
            visits = group.column("visits").to_numpy()
            points = units(matrix(group.column("vector")))
            node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            linked = points[visits] @ points[~visits].T >= min_cosine
            linked |= node[visits][:, None] == node[~visits][None, :]
            counts = linked @ copies[~visits]
            found = counts > 0
            visitor, member = node[visits], node[~visits]
            both = np.zeros((len(node), len(node)), bool)
            both[:len(visitor), len(visitor):] = linked
            both[len(visitor):, :len(visitor)] = linked.T
            left, right = spanning_links(both)
            joined = np.concatenate([visitor, member])
            a, b = joined[left], joined[right]
            other = a != b
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([visitor[found], a[other]])), pa.array(np.concatenate([visitor[found], b[other]])),
                 pa.array(np.concatenate([counts[found], np.zeros(other.sum(), np.int64)]))], ["a", "b", "n"])

    # Rows with n > 0 count the links of ``a``; the others are links that join components.
    found = materialize(by_task(meeting_tasks(members, visitors, "cell", "node", BLOCK), "visits", "node")
                        .mapInArrow(compared, "a bigint, b bigint, n bigint"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg((F.sum("n") - 1).alias("n_links"))
    components = connected_components(found.where("n = 0").select("a", "b"))
    known = (nodes.select("node", "label", "embedding").join(counts, "node").join(components, "node", "left")
             .select("label", "embedding", "n_links", F.coalesce("component", "node").alias("component")))
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))

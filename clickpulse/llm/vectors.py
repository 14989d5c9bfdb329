"""Embedding vectors in tasks: which ones have a direction, as matrices, and k-means centres."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / lengths(vectors)[:, None]


def sample_vectors(df: DataFrame, key: str, vector: str, most: int) -> np.ndarray:
    """At most ``most`` unit vectors, those whose keys have the smallest hashes."""
    rows = df.orderBy(F.xxhash64(key, F.lit(3)), key).select(vector).limit(most).toArrow()
    return units(matrix(rows.column(0))) if rows.num_rows else np.empty((0, 0))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)[None, :])


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """At most ``k`` distinct centres of the points."""
    different = np.unique(points, axis=0)
    centres = different[np.random.default_rng(seed).permutation(len(different))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == c].mean(axis=0) for c in used])
    return np.unique(centres, axis=0)

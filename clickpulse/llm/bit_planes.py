"""k-means over 64-component integer vectors kept as bit planes.

Plane ``b`` of a vector holds bit ``b`` of all its 64 components in one 64-bit word.  The
dot product of two vectors is the sum, over all pairs of planes, of the number of bits that
both words have, weighted by the planes' values; the highest plane counts negative.  So
distances, sums and centroids are exact integers, and results do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.ordered import materialize

WIDTH = 64
#: Steps of an integer component in one unit of the original one.
SCALE = 1024
#: Beyond this a squared distance would not fit in 64 bits.
LARGEST = 1 << 27
#: Vectors whose counts are held at once.
ROWS = 4096


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth, in two's complement."""
    return np.array([*(1 << b for b in range(planes - 1)), -(1 << planes - 1)], np.int64)


def pack(components: np.ndarray, planes: int) -> np.ndarray:
    """Words of each plane (rows, planes) of integer vectors (rows, 64)."""
    bits = (components[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(words: np.ndarray) -> np.ndarray:
    """The integer vectors of packed planes."""
    octets = np.ascontiguousarray(words, "<u8").view(np.uint8).reshape(*words.shape, 8)
    return np.einsum("rpc,p->rc", np.unpackbits(octets, axis=2, bitorder="little").astype(np.int64), plane_weights(words.shape[1]))


def dot_products(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors (rows, planes) with one packed vector."""
    weights = plane_weights(words.shape[1])
    out = np.zeros(len(words), np.int64)
    for weight, word in zip(weights.tolist(), other):
        if word:
            out += weight * (np.bitwise_count(words & word).astype(np.int64) @ weights)
    return out


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each packed vector, the smaller of equally near ones, and the squared distance."""
    weights = plane_weights(words.shape[1])
    own = np.zeros(len(words), np.int64)
    for k, weight in enumerate(weights.tolist()):
        own += weight * (np.bitwise_count(words & words[:, k:k + 1]).astype(np.int64) @ weights)
    packed = pack(centroids, words.shape[1])
    distances = np.stack([own - 2 * dot_products(words, c) + int(row @ row) for c, row in zip(packed, centroids)], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(words)), found]


def _words(batches: Iterable[pa.RecordBatch], planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            part = batch.slice(low, ROWS)
            yield part, part.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _integers(vector: str) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of ``vectors`` (``vec_id, embedding``).

    Components become ``floor(1024 * x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``; every round moves each one that has vectors to the
    floor of their mean.  Distances are squared; inertia is their sum over the cluster and over all.
    ``centroid_sha256`` digests the last centroid's components, written with commas.

    Vectors that are null, have another length than 64 or hold a null or non-finite component
    are left out, as are those with a component beyond 131072, whose distances exceed 64 bits.
    Rows that repeat an id count as separate vectors.  With fewer than ``k`` vectors there
    are as many clusters; a sum beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    kept = vectors.where((F.size("embedding") == WIDTH) & sound).select("vec_id", _integers("embedding").alias("components"))
    size = kept.agg(F.max(F.greatest(F.array_max("components"), -F.array_min("components")))).first()[0]
    planes = int(size or 0).bit_length() + 1

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                words = pack(part.column("components").flatten().to_numpy().reshape(-1, WIDTH), planes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.FixedSizeListArray.from_arrays(pa.array(words.ravel()), planes).cast(pa.list_(pa.int64()))],
                    ["vec_id", "planes"])

    id_type = dict(vectors.dtypes)["vec_id"]
    stored = materialize(kept.mapInArrow(packed, f"vec_id {id_type}, planes array<bigint>"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(draw.asc_nulls_last(), "planes").limit(k).collect()
    centroids = unpack(np.array([row.planes for row in first], np.int64).view(np.uint64).reshape(-1, planes))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for _, words in _words(batches, planes):
            found, _ = nearest(words, centroids)
            components = unpack(words)
            for c in np.unique(found):
                total[c] += components[found == c].sum(axis=0)
            count += np.bincount(found, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, WIDTH)), pa.array(np.tile(np.arange(WIDTH), len(used))), pa.array(total[used].ravel()),
             pa.array(np.repeat(count[used], WIDTH))], ["cluster", "place", "total", "n"])

    for _ in range(rounds if len(centroids) else 0):
        moved = (stored.mapInArrow(sums, "cluster bigint, place bigint, total bigint, n bigint").groupBy("cluster", "place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        centroids = centroids.copy()  # tasks of the last round may still hold the old ones
        for row in moved:
            centroids[row.cluster, row.place] = int(row.total) // row.n

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _words(batches, planes):
            found, distance = nearest(words, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = stored.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance bigint")
    inertia = {row.cluster: int(row.total) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    fits = {c: n if n < 1 << 63 else None for c, n in inertia.items()}
    about = spark.createDataFrame([(c, n, whole if whole < 1 << 63 else None, digests[c]) for c, n in fits.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

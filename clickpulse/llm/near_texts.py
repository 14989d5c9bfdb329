"""Groups of nearly equal texts, found with fast similarity sketches.

1. Each text becomes its set of distinct five-word shingles and a sketch of it
   (``shingles.py``).  Texts with equal sets are represented by their smallest id.
2. The sketch is cut into bands.  Representatives that agree in a band are compared
   by their whole sketches, in blocks, and those that may be similar enough are
   joined into clusters of candidates.
3. Inside each cluster the shingle sets of the whole texts are compared exactly, in
   blocks, and connected components of the confirmed links are the result.

Steps 2 and 3 emit fewer links than a block has members, never all pairs.  At the
threshold itself, a pair shares no band with probability 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.groups import (by_task, comparison_tasks, connected_components, rows_per_batch, sorted_groups,
                                   spanning_links)
from clickpulse.llm.shingles import SKETCH_SIZE, mix, shingle_hashes, sketch
from clickpulse.operators.ordered import materialize

BAND_ROWS = 4
#: Links need 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: Agreeing coordinates of a candidate: 4.5 standard deviations below what a pair at the threshold has.
MIN_AGREEING = 74
#: Sketches are small, so a block holds more of them than of whole texts, and large groups are repeated less.
SKETCH_BLOCK = 1024
#: Whole texts that a worker gets at once.
TEXTS_PER_BATCH = 1000

_BAND_FACTORS = np.arange(1, 2 * BAND_ROWS, 2, dtype=np.uint64)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, coordinates, bands = [], [], [], []
        for text in batch.column("text"):
            elements = shingle_hashes(text.as_py())
            sizes.append(len(elements))
            prints.append(np.array([elements.sum(), mix(elements ^ np.uint64(1)).sum()], np.uint64).tobytes())
            if not len(elements):
                coordinates.append(None)
                bands.append(None)
                continue
            drawn = sketch(elements)
            coordinates.append((mix(drawn) & np.uint64(255)).astype(np.uint8).tobytes())
            bands.append(mix(mix(drawn.reshape(-1, BAND_ROWS) * _BAND_FACTORS).sum(axis=1)
                             + np.arange(SKETCH_SIZE // BAND_ROWS, dtype=np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(coordinates, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_print", "coordinates", "bands"])


def _links(a: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a[left]), pa.array(a[right])], ["a", "b"])


def _similar_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "task"):
        drawn = np.frombuffer(b"".join(group.column("coordinates").to_pylist()), np.uint8).reshape(-1, SKETCH_SIZE)
        agreeing = np.stack([(drawn == row).sum(axis=1) for row in drawn])
        left, right = spanning_links(agreeing >= MIN_AGREEING)
        if len(left):
            yield _links(group.column("node").to_numpy(), left, right)


def shared_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sets of distinct values."""
    n = len(sets)
    if n == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values)
    starts = np.concatenate([[True], values[order][1:] != values[order][:-1]]) if len(values) else np.empty(0, bool)
    column, owner = np.cumsum(starts) - 1, owners[order]
    out = np.zeros((n, n))
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        present = np.zeros((n, width), np.float32)
        present[owner[low:high], column[low:high] - k * width] = 1
        out += present @ present.T
    return out.astype(np.int64)


def _equal_enough(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "task"):
        sets = [shingle_hashes(text.as_py()) for text in group.column("text")]
        shared = shared_elements(sets)
        sizes = np.array([len(s) for s in sets])
        union = sizes[:, None] + sizes[None, :] - shared
        left, right = spanning_links(100 * shared >= MIN_PERCENT * union)
        if len(left):
            yield _links(group.column("node").to_numpy(), left, right)


def near_text_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id`` bigint, ``text``).

    Two texts are linked when their shingle sets have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the row with that id.  Null texts and texts without words have no shingles and are
    linked with nothing.  Rows that repeat an id and text get equal results.  A row
    without an id is never a group's smallest; alone, it is kept with a null component.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        drawn = materialize(texts.mapInArrow(
            _sketches, "doc_id bigint, n_shingles bigint, set_print binary, coordinates binary, bands array<bigint>"))
    sets = (drawn.where("n_shingles > 0").groupBy("set_print", "n_shingles").agg(F.min("doc_id").alias("node"))
            .where("node is not null"))
    nodes = materialize(drawn.join(sets.select("node", F.col("set_print").alias("_print")),
                                   (F.col("doc_id") == F.col("node")) & (F.col("set_print") == F.col("_print")))
                        .select("node", "coordinates", "bands").dropDuplicates(["node"]))

    keys = nodes.select("node", F.explode("bands").alias("band"))
    # Bands with the same members would repeat the same comparisons: one of them is enough.
    shared = (keys.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .where("n > 1").groupBy("n", "members").agg(F.min("band").alias("band")).select("band"))
    meeting = comparison_tasks(keys.join(shared, "band"), "band", "node", SKETCH_BLOCK).select("task", "node")
    similar = by_task(meeting.join(nodes.select("node", "coordinates"), "node")).mapInArrow(
        _similar_sketches, "a bigint, b bigint")
    clusters = connected_components(similar)

    verified = by_task(comparison_tasks(clusters, "component", "node").select("task", "node")
                       .join(texts.select(F.col("doc_id").alias("node"), "text"), "node")).mapInArrow(
        _equal_enough, "a bigint, b bigint")
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        components = connected_components(verified)

    found = sets.join(components, "node", "left").select(
        "set_print", "n_shingles", F.coalesce("component", "node").alias("component"))
    return (drawn.select("doc_id", "n_shingles", "set_print").join(found, ["set_print", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

"""Ordered scans over keyed sequences, without putting a key in one task.

A running count per user, a running maximum over the whole topic in arrival
order, or "the next event of the same user" all look like window functions over
``partitionBy(key).orderBy(...)``.  Written that way, one hot key (a scripted
client can hold a large share of all events) or an unkeyed scan lands in a
single task.  These helpers compute the same values as a distributed prefix
scan:

1. ``range_chunks`` range-partitions rows by ``(keys, order)`` into contiguous,
   evenly sized chunks (Spark samples the key space, so a hot key is split over
   many chunks) and checkpoints them, so every later branch sees the same chunks
   even after an executor is lost.
2. A per-(chunk, key) summary is aggregated; it has at most
   ``chunks + distinct keys`` rows.  A window over that small table carries each
   chunk's prefix (count, maximum, first or last value) to the next chunk.
3. The summary joins back on ``(chunk, key)`` and a window within each chunk
   finishes the scan; each window group is bounded by one chunk.

``order`` columns must make rows unique within a key, and keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import checkpoint_dir

CHUNK = "_chunk"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it back.

    For a result several branches of a plan read (decoded events feeding counts,
    sessions and alerts), so the upstream work runs once and lineage is cut.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def range_chunks(df: DataFrame, keys: list[str], order: list[str], num_chunks: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``keys + order``, with their chunk number, checkpointed.

    Without ``num_chunks`` the range exchange has as many ranges as the session's shuffles
    (see ``session.bound_tasks``) and adaptive execution merges neighbouring ones up to its
    advisory partition size; merged ranges stay contiguous and ordered, so chunks keep
    their meaning while their size follows the data.

    The range exchange samples its input in a job of its own before shuffling
    it, which would run the upstream work (decoding) twice; the input, already
    narrowed to the scan's columns, is written once first and both passes read it.
    """
    cols = [F.col(c) for c in keys + order]
    narrow = materialize(df)
    ranged = narrow.repartitionByRange(num_chunks, *cols) if num_chunks else narrow.repartitionByRange(*cols)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)


def _key_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def with_running_sum(chunked: DataFrame, keys: list[str], order: list[str], weight: Column | None, out: str,
                     inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 when None) over rows of the same key
    up to this row (``inclusive``) or before it."""
    weight = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    rows = chunked.withColumn("_w", weight)
    summary = rows.groupBy(CHUNK, *keys).agg(F.sum("_w").alias("_chunk_sum"))
    before = F.sum("_chunk_sum")
    w_prev = _key_window(keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(CHUNK, *keys, F.coalesce(before.over(w_prev), F.lit(0)).alias("_carry"))
    joined = rows.join(carried, [CHUNK, *keys], "left")
    end = 0 if inclusive else -1
    within = Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return (joined.withColumn(out, F.col("_carry") + F.coalesce(F.sum("_w").over(within), F.lit(0)))
            .drop("_carry", "_w"))


def with_running_max(chunked: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                     inclusive: bool = True) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows of the same key up to this row
    (``inclusive``) or strictly before it; null when there are none."""
    summary = chunked.groupBy(CHUNK, *keys).agg(F.max(value).alias("_chunk_max"))
    w_prev = _key_window(keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(CHUNK, *keys, F.max("_chunk_max").over(w_prev).alias("_carry"))
    joined = chunked.join(carried, [CHUNK, *keys], "left")
    end = 0 if inclusive else -1
    within = Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(within))).drop("_carry")


def with_neighbor(chunked: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  direction: str = "next") -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row of the same key in
    ``order``, crossing chunk boundaries; null at the end of the key's rows."""
    ordering = F.struct(*[F.col(c) for c in order])
    leading = value == order[0]
    if direction == "next":
        # When the value leads the order, the first row's value is the smallest, and a
        # plain min aggregates by hash instead of sorting for min_by.
        edge = (F.min(value) if leading else F.min_by(F.col(value), ordering)).alias("_edge")
        pick = F.lead
    else:
        edge = (F.max(value) if leading else F.max_by(F.col(value), ordering)).alias("_edge")
        pick = F.lag
    summary = chunked.groupBy(CHUNK, *keys).agg(edge)
    w_chunks = _key_window(keys).orderBy(CHUNK)
    carried = summary.select(CHUNK, *keys, pick("_edge").over(w_chunks).alias("_carry"))
    joined = chunked.join(carried, [CHUNK, *keys], "left")
    within = Window.partitionBy(CHUNK, *keys).orderBy(*order)
    inside = pick(F.lit(True)).over(within)
    return (joined.withColumn(out, F.when(inside.isNotNull(), pick(F.col(value)).over(within))
                              .otherwise(F.col("_carry")))
            .drop("_carry"))

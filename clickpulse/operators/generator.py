"""Synthetic activity events from producer profiles, generated on the cluster.

A profile gives an event-time rate, a start time, a number of events and a
topic; weighted choices give the values of ``userId``, ``eventType`` and
``pageId``.  Event ``seq`` of a profile:

* has ``timestamp = start_ms + floor(seq * 1000 / events_per_second)``;
* draws each field independently, a choice with probability
  ``weight / sum of the field's weights`` (a choice listed twice adds its weights;
  weight 0 is never drawn; choices are used verbatim);
* has a random ``eventId`` in ``[0, 2147483647)`` as decimal text.

Draws come from a seeded 64-bit hash of ``(seed, profile, seq, field)``, so the
output is the same under any partitioning and on every retry.  Rows are made in
blocks: the profile table is expanded to one row per block of sequence
numbers, the blocks are spread over tasks, and each task expands its blocks; no
task holds a whole profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.codec import encode_json

DRAWN_FIELDS = ["userId", "eventType", "pageId"]
EVENT_ID_RANGE = 2147483647


# A field whose weights sum to at most this many slots is drawn by indexing a
# flat array with one slot per unit of weight; larger weights are searched.
LOOKUP_SLOTS = 4096


def choice_tables(weights: DataFrame) -> DataFrame:
    """Per ``(profile, field)``: ``_steps``, the choices with their cumulative
    weights in ascending order; ``_slots``, one array entry per unit of weight
    when the total is small; and ``total``, the field's total weight."""
    summed = (weights.where(F.col("weight") > 0)
              .groupBy("profile", "field", "choice").agg(F.sum("weight").cast("bigint").alias("w")))
    w = Window.partitionBy("profile", "field").orderBy("choice")
    cumulative = summed.withColumn("upper", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tables = (cumulative.groupBy("profile", "field")
              .agg(F.array_sort(F.collect_list(F.struct("upper", "w", "choice"))).alias("_steps"),
                   F.sum("w").alias("total")))
    slots = F.flatten(F.transform(F.col("_steps"), lambda s: F.array_repeat(s["choice"], s["w"].cast("int"))))
    return tables.withColumn("_slots", F.when(F.col("total") <= LOOKUP_SLOTS, slots))


def _uniform(seed: int, field: str, modulus: F.Column) -> F.Column:
    """A seeded draw in ``[0, modulus)`` per (profile, seq, field)."""
    h = F.xxhash64(F.lit(seed), F.col("profile"), F.col("seq"), F.lit(field))
    return F.pmod(h, modulus)


def sequence_rows(profiles: DataFrame, block: int = 10000) -> DataFrame:
    """``profile, seq`` for seq in ``[0, total_events)`` of each profile, made in blocks.

    A profile is cut into groups of ``block`` blocks and those into blocks of ``block``
    events, so no array grows with the total; blocks are spread over tasks before they
    are expanded.  A profile without events gives no rows.
    """
    def cut(rows: DataFrame, size: int, out: str) -> DataFrame:
        last = F.least(F.col("_end"), F.col("total_events")) - 1
        starts = F.sequence(F.col("_start"), last, F.lit(size).cast("bigint"))
        return (rows.select("profile", "total_events", F.explode(starts).alias(out))
                .select("profile", "total_events", F.col(out).alias("_start"), (F.col(out) + size).alias("_end")))

    whole = profiles.where("total_events > 0").select(
        "profile", F.col("total_events").cast("bigint").alias("total_events"), F.lit(0).cast("bigint").alias("_start"),
        F.col("total_events").cast("bigint").alias("_end"))
    blocks = cut(cut(whole, block * block, "_group"), block, "_block")
    # An explicit count: adaptive execution would merge this tiny exchange into one
    # partition and expand every block in a single task.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(blocks.repartition(tasks, "profile", "_start"), 1, "seq").select("profile", F.col("_start").alias("seq"))


def draw_events(seq_rows: DataFrame, profiles: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Events for rows of ``profile, seq`` (a table or a stream):
    ``profile, seq, topic, user_id, event_id, event_type, page_id, ts_ms``."""
    meta = profiles.select("profile", "topic", "events_per_second",
                           F.unix_millis(F.col("start_time")).alias("_start_ms"))
    # The profile and choice tables hold one row per profile (and field): they are
    # configuration, bounded by the number of profiles, and are broadcast.
    out = seq_rows.join(F.broadcast(meta), "profile")
    tables = choice_tables(weights)
    for field in DRAWN_FIELDS:
        t = tables.where(F.col("field") == field).select(
            "profile", F.col("_steps").alias(f"_steps_{field}"), F.col("_slots").alias(f"_slots_{field}"),
            F.col("total").alias(f"_total_{field}"))
        out = out.join(F.broadcast(t), "profile", "left")
        draw = _uniform(seed, field, F.col(f"_total_{field}"))
        searched = F.element_at(F.filter(F.col(f"_steps_{field}"), lambda s: s["upper"] > draw), 1)["choice"]
        indexed = F.element_at(F.col(f"_slots_{field}"), (draw + 1).cast("int"))
        out = (out.withColumn(field, F.when(F.col(f"_slots_{field}").isNotNull(), indexed).otherwise(searched))
               .drop(f"_steps_{field}", f"_slots_{field}", f"_total_{field}"))
    ts_ms = F.col("_start_ms") + F.floor(F.col("seq") * 1000 / F.col("events_per_second")).cast("bigint")
    event_id = _uniform(seed, "eventId", F.lit(EVENT_ID_RANGE)).cast("string")
    return out.select("profile", "seq", "topic", F.col("userId").alias("user_id"), event_id.alias("event_id"),
                      F.col("eventType").alias("event_type"), F.col("pageId").alias("page_id"),
                      ts_ms.alias("ts_ms"))


def generate_events(profiles: DataFrame, weights: DataFrame, seed: int = 0, min_block: int = 10000) -> DataFrame:
    """All events of every profile: ``total_events`` rows each, seq 0 upwards."""
    return draw_events(sequence_rows(profiles, min_block), profiles, weights, seed)


def producer_records(events: DataFrame) -> DataFrame:
    """Generated events as keyed topic records: ``profile, seq, topic, key, value``."""
    value = encode_json(F.col("user_id"), F.col("event_id"), F.col("event_type"), F.col("page_id"), F.col("ts_ms"))
    return events.select("profile", "seq", "topic", F.encode(F.col("user_id"), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"))


def mix_check(events: DataFrame, profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """``profile, field, choice, probability, observed_count, observed_share, within_limit``:
    how often a run drew each choice, next to its probability.

    A share is within the limit when it is at most four standard deviations and 0.001 off.
    Share and limit are null for a profile without events.
    """
    drawn = events.groupBy("profile", "user_id", "event_type", "page_id").agg(F.count(F.lit(1)).alias("_events"))
    columns = dict(zip(DRAWN_FIELDS, ["user_id", "event_type", "page_id"], strict=True))
    fields = F.array(*[F.struct(F.lit(field).alias("field"), F.col(c).alias("choice")) for field, c in columns.items()])
    observed = (drawn.select("profile", "_events", F.inline(fields))
                .groupBy("profile", "field", "choice").agg(F.sum("_events").alias("observed_count")))
    listed = (weights.where(F.col("field").isin(DRAWN_FIELDS)).join(profiles.select("profile"), "profile", "left_semi")
              .groupBy("profile", "field", "choice").agg(F.sum("weight").alias("_weight")))
    totals = listed.groupBy("profile", "field").agg(F.sum("_weight").alias("_total"))
    both = (listed.select("profile", "field", "choice", "_weight", F.lit(0).cast("bigint").alias("observed_count"))
            .unionByName(observed.withColumn("_weight", F.lit(0).cast("bigint")))
            .groupBy("profile", "field", "choice").agg(F.sum("_weight").alias("_weight"), F.sum("observed_count").alias("observed_count")))
    p, n = F.col("probability"), F.col("total_events")
    return (both.join(totals, ["profile", "field"], "left").join(profiles.select("profile", "total_events"), "profile")
            .withColumn("probability", F.when(F.col("_total") > 0, F.col("_weight") / F.col("_total")).otherwise(F.lit(0.0)))
            .withColumn("observed_share", F.when(n > 0, F.col("observed_count") / n))
            .select("profile", "field", "choice", "probability", "observed_count", "observed_share",
                    (F.abs(F.col("observed_share") - p) <= 4 * F.sqrt(p * (1 - p) / n) + 0.001).alias("within_limit")))

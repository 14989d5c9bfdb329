"""Decode Kafka-shaped records and uploaded lines into typed activity events.

``decode_records`` is the shared step: one projection that parses each payload
once and adds the event columns, ``accepted`` and ``reason``.  The other
functions select from it:

* ``accepted_events``: the lenient decode, which drops records that don't bind;
* ``rejected_records``: the quarantine of dropped records with a reason;
* ``strict_events``: fails the job, naming the record, on the first one that
  doesn't bind;
* ``decode_upload_lines`` / ``rejected_upload_lines``: the same rules on lines of
  uploaded JSON-lines files.

All of it is narrow (no shuffle) and runs in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.codec import event_time, parsed_event, payload_text, plain_event, plain_parts

EVENT_FIELDS = ["user_id", "event_id", "event_type", "page_id", "ts_ms", "event_time"]
TOPIC_EVENT_COLUMNS = ["partition", "offset", *EVENT_FIELDS]
UPLOAD_EVENT_COLUMNS = ["file_name", "line_no", *EVENT_FIELDS]


def _computed_once(df: DataFrame, keep: list[str], columns: dict) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    Spark pushes a filter through a projection by copying the projected
    expressions into the condition, so a filter on ``accepted`` would re-run the
    JSON parse for every reference to it.  A generator's output columns can't be
    copied that way: producing the columns from a one-row ``inline`` keeps them
    computed once, and filters stay above it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))


def decode_text(df: DataFrame, text_col: str, keep: list[str], unknown_fields: bool = False) -> DataFrame:
    """Decode payload text column ``text_col``, keeping columns ``keep``.

    Output: ``keep``, ``_text``, the event fields, ``reason`` and ``accepted``.
    ``unknown_fields`` ignores fields of other names, whatever they hold.
    """
    texted = df.select(*keep, F.col(text_col).alias("_text"))
    cut = _computed_once(texted, [*keep, "_text"], {"_parts": plain_parts(F.col("_text"))})
    event = (F.when(F.col("_parts").isNotNull(), plain_event(F.col("_parts")))
             .otherwise(parsed_event(F.col("_text"), unknown_fields)))
    decoded = cut.select(*keep, "_text", F.inline(F.array(event)))
    return (decoded
            .withColumn("event_time", event_time(F.col("ts_ms")))
            .withColumn("accepted", F.col("reason").isNull()))


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode Kafka-shaped records; ``keep`` defaults to partition and offset."""
    keep = list(keep or ["partition", "offset"])
    return decode_text(records.withColumn("_value_text", payload_text(F.col("value"))), "_value_text", keep)


def accepted_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The lenient decode: one typed event per record whose payload binds."""
    keep = list(keep or ["partition", "offset"])
    return decode_records(records, keep).where("accepted").select(*keep, *EVENT_FIELDS)


def rejected_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records the lenient decode drops: their value as text and the reason."""
    keep = list(keep or ["partition", "offset"])
    return (decode_records(records, keep).where(~F.col("accepted"))
            .select(*keep, F.call_function("make_valid_utf8", F.col("_text")).alias("value"), "reason"))


def redriven_records(rejects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected records (``keep``, ``value`` as text) decoded again with unknown fields ignored.

    ``accepted`` marks those that newer clients' extra fields alone had kept out; the
    others keep a ``reason``.
    """
    return decode_text(rejects, "value", list(keep or ["partition", "offset"]), unknown_fields=True)


def _fail_unless_accepted(decoded: DataFrame, where: list[str]) -> DataFrame:
    """Keep accepted rows; a rejected row raises an error naming it.

    The check sits in a filter rather than a column, so column pruning cannot
    remove it.
    """
    located = F.concat_ws(", ", *[F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in where])
    message = F.concat(F.lit("undecodable record ("), located, F.lit("): "), F.col("reason"))
    return decoded.where(F.when(F.col("accepted"), F.lit(True)).otherwise(F.raise_error(message)))


def strict_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The strict decode: like ``accepted_events``, but any rejected record fails the job."""
    keep = list(keep or ["partition", "offset"])
    return _fail_unless_accepted(decode_records(records, keep), ["partition", "offset"]).select(*keep, *EVENT_FIELDS)


def decode_upload_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode uploaded lines (``file_name, line_no, value``) with the topic's rules.

    Empty and blank lines don't parse and are rejected; a file uploaded twice
    gives rows for both copies.
    """
    keep = list(keep or ["file_name", "line_no"])
    return decode_text(lines, "value", keep)


def upload_events(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted events of uploaded lines."""
    keep = list(keep or ["file_name", "line_no"])
    return decode_upload_lines(lines, keep).where("accepted").select(*keep, *EVENT_FIELDS)


def rejected_upload_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Uploaded lines that don't decode, with the line text and a reason."""
    keep = list(keep or ["file_name", "line_no"])
    return (decode_upload_lines(lines, keep).where(~F.col("accepted"))
            .select(*keep, F.col("_text").alias("value"), "reason"))

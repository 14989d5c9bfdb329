"""One summary row per user, kept current from the topic stream.

Three queries feed it, each with its own checkpoint: every event counts towards the totals,
late ones too; sessions and alert windows count once the watermark has closed them.  Each
batch is written once as the difference it makes, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.counts import CLICK
from clickpulse.operators.decode import accepted_events
from clickpulse.streaming import analytics
from clickpulse.streaming.batch_table import LatestTable
from clickpulse.streaming.jobs import EVERY_5_SECONDS

PARTS = {
    "totals": {"event_count": F.sum, "click_count": F.sum, "first_ts_ms": F.min, "last_ts_ms": F.max},
    "sessions": {"session_count": F.sum},
    "alerts": {"alert_count": F.sum},
}


def _part(spark: SparkSession, folder: str, name: str) -> LatestTable:
    merges = PARTS[name]
    schema = ", ".join(["user_id string", *(f"{column} bigint" for column in merges)])
    return LatestTable(spark, f"{folder}/{name}", schema,
                       lambda rows: rows.groupBy("user_id").agg(*[merge(c).alias(c) for c, merge in merges.items()]))


def keep_user_profiles(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, gap_ms: int = 30000,
                       delay_ms: int = 5000) -> dict[str, StreamingQuery]:
    """Keep each user's profile in ``folder``; ``read_user_profiles`` reads it after any batch."""
    events = accepted_events(records)
    one = F.lit(1).cast("bigint")
    counted = {
        "totals": events.select("user_id", one.alias("event_count"), F.coalesce((F.col("event_type") == CLICK).cast("bigint"), F.lit(0)).alias("click_count"),
                                F.col("ts_ms").alias("first_ts_ms"), F.col("ts_ms").alias("last_ts_ms")),
        "sessions": analytics.stream_session_timeouts(events, gap_ms, delay_ms).select("user_id", one.alias("session_count")),
        "alerts": analytics.stream_burst_alerts(events, delay_ms=delay_ms).select("user_id", one.alias("alert_count")),
    }

    def start(name: str, rows: DataFrame) -> StreamingQuery:
        part = _part(records.sparkSession, folder, name)
        return (rows.writeStream.foreachBatch(lambda batch, batch_id: part.write(batch_id, part.merge(batch)))
                .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or EVERY_5_SECONDS)).start())

    return {name: start(name, rows) for name, rows in counted.items()}


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, event_count, click_count, first_ts_ms, last_ts_ms, session_count, alert_count`` as of now."""
    totals, sessions, alerts = (_part(spark, folder, name).read() for name in PARTS)
    return (totals.join(sessions, "user_id", "left").join(alerts, "user_id", "left")
            .select("user_id", *PARTS["totals"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("session_count", "alert_count")]))

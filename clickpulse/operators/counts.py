"""Per-user counts: totals, tumbling windows, sliding windows and burst alerts.

All are grouped aggregations, so Spark aggregates partially before the shuffle:
a user with a large share of the events costs one partial counter per task and
window, not one task holding all of the user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.windows import sliding_starts, tumbling_start, window_end

CLICK = "click"


def user_totals(events: DataFrame) -> DataFrame:
    """``user_id, event_count``: all accepted events of each user, any type."""
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))


def click_events(events: DataFrame, event_type: str = CLICK) -> DataFrame:
    """Events whose type is exactly ``event_type`` (case and spaces matter)."""
    return events.where(F.col("event_type") == F.lit(event_type))


def tumbling_count(events: DataFrame, size_ms: int = 60000) -> DataFrame:
    """``user_id, window_start_ms, window_end_ms, event_count`` per non-empty window."""
    return (events
            .select("user_id", tumbling_start(F.col("ts_ms"), size_ms).alias("window_start_ms"))
            .groupBy("user_id", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("user_id", "window_start_ms", window_end(F.col("window_start_ms"), size_ms).alias("window_end_ms"),
                    "event_count"))


def sliding_windows(events: DataFrame, size_ms: int = 30000, slide_ms: int = 5000,
                    extra: list[str] | None = None) -> DataFrame:
    """Each event once per sliding window holding it: ``user_id, window_start_ms``
    plus the ``extra`` columns."""
    extra = list(extra or [])
    return events.select("user_id", *extra,
                         F.explode(sliding_starts(F.col("ts_ms"), size_ms, slide_ms)).alias("window_start_ms"))


def sliding_click_count(events: DataFrame, size_ms: int = 30000, slide_ms: int = 5000,
                        event_type: str = CLICK) -> DataFrame:
    """``user_id, window_start_ms, window_end_ms, click_count`` per window with a click."""
    return (sliding_windows(click_events(events, event_type), size_ms, slide_ms)
            .groupBy("user_id", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select("user_id", "window_start_ms", window_end(F.col("window_start_ms"), size_ms).alias("window_end_ms"),
                    "click_count"))


def burst_alerts(events: DataFrame, size_ms: int = 30000, slide_ms: int = 5000, threshold: int = 10,
                 event_type: str = CLICK) -> DataFrame:
    """Sliding windows with more than ``threshold`` clicks; overlapping windows are
    separate alerts."""
    return sliding_click_count(events, size_ms, slide_ms, event_type).where(F.col("click_count") > threshold)

"""Event-time window arithmetic on epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch; starts
round down, also for times before 1970 (``pmod`` keeps the remainder
non-negative).  A start or end that 64 bits cannot hold is null, and so are other
times that ``later`` gives; ``further_apart`` compares times of any distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def later(ts_ms: Column, by_ms: int) -> Column:
    """The time ``by_ms`` after ``ts_ms`` (before it when negative)."""
    return F.try_add(ts_ms, F.lit(by_ms).cast("bigint"))


def further_apart(ts_ms: Column, earlier_ms: Column, gap_ms: int) -> Column:
    """Whether a time is more than ``gap_ms`` after an earlier one, also where 64 bits cannot hold the difference."""
    return F.coalesce(F.try_subtract(ts_ms, earlier_ms) > gap_ms, earlier_ms < ts_ms)


def tumbling_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the ``size_ms`` window holding ``ts_ms``."""
    return F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(size_ms)).cast("bigint"))


def window_end(start_ms: Column, size_ms: int) -> Column:
    """End of the ``size_ms`` window that starts at ``start_ms``."""
    return later(start_ms, size_ms)


def sliding_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``size_ms`` window, sliding by ``slide_ms``,
    that holds ``ts_ms``: ``ceil(size / slide)`` candidates, kept when they reach
    past ``ts_ms``."""
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    count = -(-size_ms // slide_ms)
    base = tumbling_start(ts_ms, slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.try_subtract(base, k.cast("bigint") * slide_ms))
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda s: ts_ms - s < size_ms)

"""Event-time helpers. Times are whole epoch milliseconds (BIGINT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as whole milliseconds since the epoch, truncated; null stays null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ms``.

    Windows are ``[start, start + size)`` with ``start`` a multiple of the size
    counted from zero, also for negative times.
    """
    col = F.col(ms) if isinstance(ms, str) else ms
    return col - F.pmod(col, F.lit(size_ms).cast("bigint"))

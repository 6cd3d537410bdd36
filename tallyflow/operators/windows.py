"""Event-time windows: the zero-delay watermark, late rows, tumbling and session windows.

The window job's clock is per row: a row's watermark is the largest event
time among rows strictly earlier in arrival order, over all keys, and a row
whose window the watermark has already closed (``watermark >= end - 1``) is
late and not counted. That rule is computed exactly here, for any split of
the input, with the block-wise prefix maximum of ``operators.blocks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.timecols import epoch_millis, window_start
from tallyflow.operators.blocks import gap_sessions, prefix_max_before

ARRIVAL_ORDER = ("arrival_ts", "seq")
EVENT_MS = "event_ms"


def with_event_ms(events: DataFrame, ts: str = "ts", origin_ms: Column | None = None,
                  out: str = EVENT_MS) -> DataFrame:
    """Add the event time in whole milliseconds, optionally counted from ``origin_ms``."""
    ms = epoch_millis(ts)
    if origin_ms is not None:
        ms = ms - origin_ms
    return events.withColumn(out, ms)


def source_start_ms(events: DataFrame, arrival: str = "arrival_ts") -> Column:
    """The moment the source started: the earliest arrival, in whole ms (a scalar)."""
    return events.select(F.min(epoch_millis(arrival))).scalar()


def mark_late(events: DataFrame, size_ms: int, time: str = EVENT_MS,
              order: Sequence[str] = ARRIVAL_ORDER, blocks: int | None = None) -> DataFrame:
    """Add ``watermark``, ``window_start``, ``window_end`` and ``is_late``.

    Only rows with a time move the watermark. ``is_late`` is null for rows
    without a time, and false for a row behind the watermark whose window is
    still open.
    """
    marked = prefix_max_before(events, time, list(order), "watermark", blocks)
    start = window_start(time, size_ms)
    end = start + F.lit(size_ms)
    late = F.when(F.col(time).isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.coalesce(F.col("watermark") >= end - 1, F.lit(False)))
    return marked.select("*", start.alias("window_start"), end.alias("window_end"),
                         late.alias("is_late"))


def counted_rows(events: DataFrame, size_ms: int, time: str = EVENT_MS,
                 order: Sequence[str] = ARRIVAL_ORDER, blocks: int | None = None) -> DataFrame:
    """Rows the window job counts: a time, and a window still open on arrival."""
    return mark_late(events, size_ms, time, order, blocks).where(~F.col("is_late"))


def window_sums(rows: DataFrame, keys: Sequence[str], value: str = "qty",
                out: str = "total") -> DataFrame:
    """One row per (window, keys) present: the 64-bit sum of non-null ``value``."""
    return (rows.groupBy("window_start", "window_end", *keys)
            .agg(F.sum(F.col(value).cast("bigint")).alias(out))
            .select("window_start", "window_end", *keys, out))


def tumbling_totals(events: DataFrame, keys: Sequence[str], size_ms: int,
                    time: str = EVENT_MS, value: str = "qty", drop_late: bool = True,
                    order: Sequence[str] = ARRIVAL_ORDER, blocks: int | None = None) -> DataFrame:
    """Tumbling-window totals per key over ``time`` (whole ms).

    With ``drop_late`` the zero-delay watermark rule removes late rows first
    (event time); without it every row with a time counts (processing or
    ingestion time, where nothing is late).
    """
    if drop_late:
        rows = counted_rows(events, size_ms, time, order, blocks)
    else:
        start = window_start(time, size_ms)
        rows = (events.where(F.col(time).isNotNull())
                .select("*", start.alias("window_start"),
                        (start + F.lit(size_ms)).alias("window_end")))
    return window_sums(rows, keys, value)


def window_keep_last(rows: DataFrame, keys: Sequence[str], keep: int = 2, value: str = "qty",
                     order: Sequence[str] = ARRIVAL_ORDER, out: str = "total") -> DataFrame:
    """Per (window, keys), the sum over only the last ``keep`` rows in ``order``.

    The older rows are evicted before summing; copies count as separate rows.
    The rank filter lets Spark keep only the top ``keep`` rows per group in
    each task before the exchange, so a hot group never reaches one task whole.
    """
    w = Window.partitionBy("window_start", *keys).orderBy(*[F.col(c).desc() for c in order])
    kept = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= keep)
    return window_sums(kept, keys, value, out)


def window_carry_first(rows: DataFrame, keys: Sequence[str], carried: str = "product_id",
                       value: str = "qty", order: Sequence[str] = ARRIVAL_ORDER,
                       out: str = "total") -> DataFrame:
    """Window totals that also carry ``carried`` from the window's first counted row."""
    first = F.min_by(F.col(carried), F.struct(*[F.col(c) for c in order]))
    return (rows.groupBy("window_start", "window_end", *keys)
            .agg(first.alias(f"first_{carried}"), F.sum(F.col(value).cast("bigint")).alias(out))
            .select("window_start", "window_end", *keys, f"first_{carried}", out))


def session_totals(events: DataFrame, key: str, gap_ms: int, time: str = EVENT_MS,
                   value: str = "qty", blocks: int | None = None) -> DataFrame:
    """Sessions per key: runs of rows at most ``gap_ms`` apart in ``time``.

    A session spans ``[first time, last time + gap)``; rows exactly one gap
    apart share it. Rows without a time are dropped.
    """
    rows = events.where(F.col(time).isNotNull())
    started = gap_sessions(rows, key, time, gap_ms, "session_start", blocks)
    return (started.groupBy(key, "session_start")
            .agg((F.max(time) + F.lit(gap_ms)).alias("session_end"),
                 F.sum(F.col(value).cast("bigint")).alias("total"))
            .select("session_start", "session_end", key, "total"))


def late_totals(marked: DataFrame, keys: Sequence[str], value: str = "qty") -> DataFrame:
    """Per key, how many rows were late and how much ``value`` they carried."""
    return (marked.where(F.col("is_late"))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.sum(F.col(value).cast("bigint")).alias("late_qty")))


def window_report_lines(totals: DataFrame, *keys: str) -> DataFrame:
    """The window job's report line per emitted window; several keys are separated by slashes."""
    keys = keys or ("line_id",)

    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    line = F.concat(F.lit("[Result]Line: "), F.concat_ws("/", *map(text, keys)), F.lit(", Count: "), text("total"))
    return totals.select("window_start", *keys, line.alias("text"))

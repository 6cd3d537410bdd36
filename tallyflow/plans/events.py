"""Jobs over production events: totals, running totals, windows, lateness.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. Where a job's result can be stated in SQL, the statement sits
beside it as a constant (DuckDB dialect, over views named like the tables);
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import running, totals, windows
from tallyflow.session import fresh_path
from tallyflow.sinks.files import write_report, write_table
from tallyflow.sources.events import read_events
from tallyflow.sources.tables import table_path

WINDOW_MS = 5_000
HOUR_MS = 3_600_000
SESSION_GAP_MS = 5


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Production events under the declared schema, checked before any row is read."""
    return read_events(spark, table_path(folder, "production_events"))


def source_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every production event, unchanged, as the totals and window jobs consume it."""
    return events(spark, folder)


# ---------------------------------------------------------------- current totals

TOTALS_CUBE_SQL = """
SELECT product_id, line_id,
       CAST(grouping(product_id, line_id) AS INTEGER) AS grouping_id,
       CAST(sum(qty) AS BIGINT) AS total
FROM production_events
GROUP BY CUBE (product_id, line_id)
"""


def totals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """How much each pair, product, line and the whole plant produced."""
    return totals.totals_cube(events(spark, folder))


TOTALS_CARRY_FIRST_SQL = """
SELECT line_id,
       arg_min_null(product_id, (arrival_ts, seq)) AS first_product_id,
       CAST(sum(qty) AS BIGINT) AS total
FROM production_events
GROUP BY line_id
"""


def totals_carry_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line totals carrying the product of the line's first event."""
    return totals.totals_carry_first(events(spark, folder))


# ---------------------------------------------------------------- running totals

def _running_sql(keys: str, cols: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
SELECT seq, {cols}
       CAST(sum(qty) OVER ({part} ORDER BY arrival_ts, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM production_events
"""


RUNNING_BY_LINE_SQL = _running_sql("line_id", "line_id,")
RUNNING_BY_PRODUCT_SQL = _running_sql("product_id", "product_id,")
RUNNING_BY_PAIR_SQL = _running_sql("product_id, line_id", "product_id, line_id,")
RUNNING_OVERALL_SQL = _running_sql("", "")

# Copies of a replayed event are collapsed and expanded again in a fixed order:
# copy k gets the totals before the event plus k times its qty, in every column.
RUNNING_TOTALS_ALL_SQL = """
WITH d AS (
  SELECT seq, arrival_ts, product_id, line_id, qty, count(*) AS copies
  FROM production_events GROUP BY ALL),
w AS (
  SELECT *,
    sum(qty * copies) OVER (PARTITION BY line_id ORDER BY arrival_ts, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_before,
    sum(qty * copies) OVER (PARTITION BY product_id ORDER BY arrival_ts, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS product_before,
    sum(qty * copies) OVER (PARTITION BY product_id, line_id ORDER BY arrival_ts, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pair_before,
    sum(qty * copies) OVER (ORDER BY arrival_ts, seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall_before
  FROM d),
x AS (SELECT w.*, k FROM w, range(1, copies + 1) AS r(k))
SELECT seq, product_id, line_id, qty,
  CAST(CASE WHEN qty IS NULL THEN line_before ELSE coalesce(line_before, 0) + k * qty END AS BIGINT) AS line_total,
  CAST(CASE WHEN qty IS NULL THEN product_before ELSE coalesce(product_before, 0) + k * qty END AS BIGINT) AS product_total,
  CAST(CASE WHEN qty IS NULL THEN pair_before ELSE coalesce(pair_before, 0) + k * qty END AS BIGINT) AS pair_total,
  CAST(CASE WHEN qty IS NULL THEN overall_before ELSE coalesce(overall_before, 0) + k * qty END AS BIGINT) AS overall_total
FROM x
"""


def running_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per production line, one row per event."""
    return running.running_total(events(spark, folder), ["line_id"])


def running_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per product across lines, one row per event."""
    return running.running_total(events(spark, folder), ["product_id"])


def running_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per (product, line) pair, pairs compared as two values."""
    return running.running_total(events(spark, folder), ["product_id", "line_id"])


def running_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Running grand total over all events."""
    return running.running_total(events(spark, folder), [])


def running_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """All four running totals of each event from one read of the source."""
    res = running.running_totals(events(spark, folder), running.PLANT_KEYINGS)
    return res.select("seq", "product_id", "line_id", "qty", "line_total",
                      "product_total", "pair_total", "overall_total")


# ---------------------------------------------------------------- lateness

def late_cte(origin: str = "0") -> str:
    return f"""
WITH e AS (SELECT *, (epoch_us(ts) // 1000) - ({origin}) AS ev FROM production_events),
d AS (SELECT DISTINCT arrival_ts, seq, ev FROM e),
w AS (SELECT arrival_ts, seq,
             max(ev) OVER (ORDER BY arrival_ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM d),
m AS (SELECT e.*, w.watermark,
             e.ev - (((e.ev % {{size}}) + {{size}}) % {{size}}) AS window_start
      FROM e JOIN w USING (arrival_ts, seq)),
c AS (SELECT *, window_start + {{size}} AS window_end,
             CASE WHEN ev IS NULL THEN NULL
                  ELSE coalesce(watermark >= window_start + {{size}} - 1, false) END AS is_late
      FROM m)
"""


LATE_EVENTS_SQL = late_cte().format(size=WINDOW_MS) + """
SELECT seq, watermark, is_late FROM c
"""


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: the zero-delay watermark it met and whether its window had closed."""
    ev = windows.with_event_ms(events(spark, folder))
    return windows.mark_late(ev, WINDOW_MS).select("seq", "watermark", "is_late")


LATE_ROWS_BY_LINE_SQL = late_cte().format(size=WINDOW_MS) + """
SELECT line_id, count(*) AS late_rows, CAST(sum(qty) AS BIGINT) AS late_qty
FROM c WHERE is_late GROUP BY line_id
"""


def late_rows_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, how many events and how much output the window job dropped as late."""
    ev = windows.with_event_ms(events(spark, folder))
    return windows.late_totals(windows.mark_late(ev, WINDOW_MS), ["line_id"])


# ---------------------------------------------------------------- tumbling windows

def _window_sql(size: int, keys: str, origin: str = "0") -> str:
    return late_cte(origin).format(size=size) + f"""
SELECT window_start, window_end, {keys}, CAST(sum(qty) AS BIGINT) AS total
FROM c WHERE NOT is_late
GROUP BY window_start, window_end, {keys}
"""


WINDOW_EVENT_TIME_SQL = _window_sql(WINDOW_MS, "line_id")
PRODUCT_WINDOWS_SQL = _window_sql(WINDOW_MS, "product_id")
PAIR_WINDOWS_SQL = _window_sql(WINDOW_MS, "product_id, line_id")
LINE_WINDOWS_HOURLY_SQL = _window_sql(HOUR_MS, "line_id")
WINDOW_FROM_SOURCE_START_SQL = _window_sql(
    WINDOW_MS, "line_id", "(SELECT min((epoch_us(arrival_ts) // 1000)) FROM production_events)")


def _event_windows(spark, folder, keys, size=WINDOW_MS):
    ev = windows.with_event_ms(events(spark, folder))
    return windows.tumbling_totals(ev, keys, size)


def window_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5-second event-time window totals; rows whose window had closed are dropped."""
    return _event_windows(spark, folder, ["line_id"])


def product_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, 5-second event-time window totals across lines."""
    return _event_windows(spark, folder, ["product_id"])


def pair_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, line) pair, 5-second event-time window totals."""
    return _event_windows(spark, folder, ["product_id", "line_id"])


def line_windows_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, one-hour event-time window totals under the same late rule."""
    return _event_windows(spark, folder, ["line_id"], HOUR_MS)


WINDOW_REPORT_LINES_SQL = late_cte().format(size=WINDOW_MS) + """
SELECT window_start, line_id,
       '[Result]Line: ' || coalesce(line_id, 'null') || ', Count: '
         || coalesce(CAST(CAST(sum(qty) AS BIGINT) AS VARCHAR), 'null') AS text
FROM c WHERE NOT is_late
GROUP BY window_start, line_id
"""


def window_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The report line of every emitted 5-second line window."""
    return windows.window_report_lines(window_event_time(spark, folder))


WINDOW_CARRY_FIRST_SQL = late_cte().format(size=WINDOW_MS) + """
SELECT window_start, window_end, line_id,
       arg_min_null(product_id, (arrival_ts, seq)) AS first_product_id,
       CAST(sum(qty) AS BIGINT) AS total
FROM c WHERE NOT is_late
GROUP BY window_start, window_end, line_id
"""


def window_carry_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per line window: the total and the product of the window's first counted row."""
    ev = windows.with_event_ms(events(spark, folder))
    return windows.window_carry_first(windows.counted_rows(ev, WINDOW_MS), ["line_id"])


WINDOW_KEEP_LAST_SQL = late_cte().format(size=WINDOW_MS) + """,
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, line_id
                                   ORDER BY arrival_ts DESC, seq DESC) AS rk
      FROM c WHERE NOT is_late)
SELECT window_start, window_end, line_id, CAST(sum(qty) AS BIGINT) AS total
FROM r WHERE rk <= 2
GROUP BY window_start, window_end, line_id
"""


def window_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per line window, the total of only its last two counted rows."""
    ev = windows.with_event_ms(events(spark, folder))
    return windows.window_keep_last(windows.counted_rows(ev, WINDOW_MS), ["line_id"])


ASSIGN_EVENT_TIME_SQL = """
SELECT seq, (epoch_us(ts) // 1000) - (SELECT min((epoch_us(arrival_ts) // 1000)) FROM production_events) AS event_ms
FROM production_events
"""


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's time in ms since the source started (its earliest arrival)."""
    src = events(spark, folder)
    origin = windows.source_start_ms(src)
    return windows.with_event_ms(src, origin_ms=origin).select("seq", "event_ms")


def window_from_source_start(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5-second windows counted from the moment the source started."""
    src = events(spark, folder)
    ev = windows.with_event_ms(src, origin_ms=windows.source_start_ms(src))
    return windows.tumbling_totals(ev, ["line_id"], WINDOW_MS)


WINDOW_PROCESSING_TIME_SQL = """
WITH e AS (SELECT *, (epoch_us(arrival_ts) // 1000) AS pt FROM production_events)
SELECT pt - (pt % 5000) AS window_start, pt - (pt % 5000) + 5000 AS window_end, line_id,
       CAST(sum(qty) AS BIGINT) AS total
FROM e GROUP BY 1, 2, line_id
"""


def window_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5-second windows of the recorded arrival clock; nothing is late."""
    ev = windows.with_event_ms(events(spark, folder), ts="arrival_ts", out="proc_ms")
    return windows.tumbling_totals(ev, ["line_id"], WINDOW_MS, time="proc_ms", drop_late=False)


WINDOW_SESSION_SQL = """
WITH e AS (SELECT *, (epoch_us(ts) // 1000) AS ev FROM production_events WHERE ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ev) OVER (PARTITION BY line_id ORDER BY ev) IS NULL
                       OR ev - lag(ev) OVER (PARTITION BY line_id ORDER BY ev) > 5
                     THEN 1 ELSE 0 END AS flag FROM e),
s AS (SELECT *, sum(flag) OVER (PARTITION BY line_id ORDER BY ev, flag DESC
                                ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT min(ev) AS session_start, max(ev) + 5 AS session_end, line_id,
       CAST(sum(qty) AS BIGINT) AS total
FROM s GROUP BY line_id, sid
"""


def window_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, event-time sessions closed by a 5 ms gap."""
    ev = windows.with_event_ms(events(spark, folder))
    return windows.session_totals(ev, "line_id", SESSION_GAP_MS)


REPORT_LINES_SQL = """
WITH t AS (
  SELECT seq, product_id, line_id,
    CAST(sum(qty) OVER (PARTITION BY product_id, line_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS pair_total,
    CAST(sum(qty) OVER (ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS overall_total
  FROM production_events)
SELECT seq, 'pair' AS kind,
       '[Line&Product] Product : ' || coalesce(product_id, 'null') || ', Line :' || coalesce(line_id, 'null')
       || ', Count :' || coalesce(CAST(pair_total AS VARCHAR), 'null') AS text FROM t
UNION ALL
SELECT seq, 'total', '[Total] Count :' || coalesce(CAST(overall_total AS VARCHAR), 'null') FROM t
"""


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The plant job's per-event report lines (pair and overall running totals)."""
    return running.report_lines(_reported_totals(spark, folder))


def _reported_totals(spark: SparkSession, folder: str) -> DataFrame:
    keyings = {"pair_total": ("product_id", "line_id"), "overall_total": ()}
    return running.running_totals(events(spark, folder), keyings).select("seq", "product_id", "line_id", *keyings)


def _reported(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """``lines`` once their text stands in a report of text files.

    The lines are computed once, into a table that also keeps the columns telling what each is about.
    """
    root = fresh_path(spark, name)
    write_table(lines, f"{root}/lines")
    kept = spark.read.schema(lines.schema).parquet(f"{root}/lines")
    write_report(kept, f"{root}/report")
    return kept


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """The window report written as text files; returns its lines with their windows."""
    return _reported(spark, window_report_lines(spark, folder), "window-report")


def sink_report(spark: SparkSession, folder: str) -> DataFrame:
    """The plant job's per-event report written as text files; returns its lines with their events."""
    root = fresh_path(spark, "totals-report")
    # The totals are kept, not the lines: these repeat them in words, twice per event.
    totals_so_far = _reported_totals(spark, folder)
    write_table(totals_so_far, f"{root}/totals")
    lines = running.report_lines(spark.read.schema(totals_so_far.schema).parquet(f"{root}/totals"))
    write_report(lines, f"{root}/report")
    return lines


WINDOW_REPORT_SQL = WINDOW_REPORT_LINES_SQL
SINK_REPORT_SQL = REPORT_LINES_SQL


PAIR_KEY_COLLISIONS_SQL = """
WITH p AS (SELECT product_id, line_id, product_id || line_id AS joined_key, CAST(sum(qty) AS BIGINT) AS total
           FROM production_events GROUP BY product_id, line_id)
SELECT joined_key, product_id, line_id, total FROM p
WHERE joined_key IN (SELECT joined_key FROM p GROUP BY joined_key HAVING count(*) > 1)
"""


def pair_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product/line pairs that a concatenated key would wrongly merge, with their totals."""
    return totals.concatenation_collisions(events(spark, folder))

"""Jobs that check the production log before its totals are trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import audits
from tallyflow.plans.events import WINDOW_MS, events, late_cte
from tallyflow.session import fresh_path

LINE_STOPPAGES_SQL = """
WITH made AS (SELECT DISTINCT line_id, ts FROM production_events WHERE qty > 0 AND ts IS NOT NULL AND line_id IS NOT NULL),
gaps AS (SELECT line_id, ts AS stopped_at, lead(ts) OVER (PARTITION BY line_id ORDER BY ts) AS resumed_at FROM made)
SELECT * FROM gaps
WHERE epoch_us(coalesce(resumed_at, (SELECT max(arrival_ts) FROM production_events))) - epoch_us(stopped_at) > 600000000
"""


def line_stoppages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The downtime report: when each line stood still for over ten minutes, and which lines still do."""
    return audits.line_stoppages(events(spark, folder))


UNIQUE_EVENTS = "(SELECT DISTINCT ON (seq) * FROM production_events ORDER BY seq, arrival_ts)"

QTY_QUARANTINE_SQL = f"""
WITH u AS {UNIQUE_EVENTS},
q AS (SELECT product_id, quantile_disc(qty, 0.25)::BIGINT AS low, quantile_disc(qty, 0.75)::BIGINT AS high
      FROM u WHERE qty IS NOT NULL GROUP BY product_id),
b AS (SELECT product_id, low - 3 * (high - low) AS lowest, high + 3 * (high - low) AS highest FROM q)
SELECT seq, ts, line_id, u.product_id, qty, lowest, highest
FROM u JOIN b ON u.product_id IS NOT DISTINCT FROM b.product_id WHERE qty < lowest OR qty > highest
"""


def qty_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose quantity is implausible for their product, set aside from the clean ones."""
    _, odd = audits.quarantine_quantities(events(spark, folder), fresh_path(spark, "quantities"))
    return odd.select("seq", "ts", "line_id", "product_id", "qty", "lowest", "highest")


ID_SPELLINGS_SQL = rf"""
WITH u AS {UNIQUE_EVENTS},
ids AS (SELECT 'line' AS kind, line_id AS id, qty FROM u UNION ALL SELECT 'product', product_id, qty FROM u),
w AS (SELECT kind, id, count(*) AS events, CAST(sum(qty) AS BIGINT) AS total,
             lower(regexp_replace(id, '^[\s\p{{Z}}\x0B\x{{85}}]+|[\s\p{{Z}}\x0B\x{{85}}]+$', '', 'g')) AS same
      FROM ids WHERE id IS NOT NULL GROUP BY kind, id)
SELECT kind, id, first_value(id) OVER (PARTITION BY kind, same ORDER BY events DESC, id) AS main_id, events, total FROM w
"""


def id_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a line or product id with its main one, so that split totals can be merged."""
    return audits.id_spellings(events(spark, folder))


WATERMARK_DELAY_SQL = late_cte().format(size=WINDOW_MS) + """,
n AS (SELECT greatest(coalesce(watermark - window_end + 2, 0), 0) AS delay, qty FROM c WHERE ev IS NOT NULL),
h AS (SELECT delay, sum(count(*)) OVER (ORDER BY delay) AS so_far FROM n GROUP BY delay),
k AS (SELECT p, coalesce((SELECT min(delay) FROM h WHERE so_far * 1000 >= p * (SELECT count(*) FROM n)), 0) AS delay_ms
      FROM (VALUES (900), (990), (999), (1000)) AS shares(p))
SELECT p AS keep_permille, delay_ms, (SELECT count(*) FROM n WHERE delay > delay_ms) AS late_rows,
       CAST((SELECT sum(qty) FROM n WHERE delay > delay_ms) AS BIGINT) AS late_qty
FROM k
"""


def watermark_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delay the window job needs so that 90, 99, 99.9 or 100 % of its events are counted."""
    return audits.watermark_delays(events(spark, folder), WINDOW_MS)

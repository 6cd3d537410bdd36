"""Jobs over the keyed statistics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import documents, keyed, totals
from tallyflow.plans.events import events
from tallyflow.schemas import STORE, STORE_CHANGES, STORE_REQUESTS
from tallyflow.sources.tables import read_table


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statistic_data", STORE)


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statistic_changes", STORE_CHANGES)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_requests", STORE_REQUESTS)


_LATEST_CTE = """
WITH latest AS (
  SELECT line_id, product_id, change_seq, total FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, product_id ORDER BY change_seq DESC) AS rn
    FROM statistic_changes) WHERE rn = 1),
firsts AS (SELECT line_id, product_id, min(doc_id) AS doc_id FROM statistic_data GROUP BY ALL),
matched AS (
  SELECT f.doc_id, l.total FROM firsts f JOIN latest l
    ON f.line_id IS NOT DISTINCT FROM l.line_id AND f.product_id IS NOT DISTINCT FROM l.product_id),
updated AS (
  SELECT s.doc_id, s.line_id, s.product_id,
         CASE WHEN m.doc_id IS NOT NULL THEN m.total ELSE s.total END AS total
  FROM statistic_data s LEFT JOIN matched m USING (doc_id))
"""

KEYED_UPSERT_SQL = _LATEST_CTE + """,
fresh AS (
  SELECT l.* FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM firsts f
    WHERE f.line_id IS NOT DISTINCT FROM l.line_id AND f.product_id IS NOT DISTINCT FROM l.product_id))
SELECT * FROM updated
UNION ALL
SELECT CAST((SELECT max(doc_id) FROM statistic_data) + row_number() OVER (ORDER BY change_seq) AS BIGINT),
       line_id, product_id, total
FROM fresh
"""


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting each key's newest change (replace whole, or add)."""
    return keyed.upsert(store(spark, folder), changes(spark, folder))


KEYED_REPLACE_SQL = _LATEST_CTE + """
SELECT * FROM updated
"""


def keyed_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The store after replacing stored keys with their newest change; nothing added."""
    return keyed.replace(store(spark, folder), changes(spark, folder))


KEYED_INSERT_SQL = """
SELECT * FROM statistic_data
UNION ALL
SELECT CAST((SELECT max(doc_id) FROM statistic_data) + row_number() OVER (ORDER BY change_seq) AS BIGINT),
       line_id, product_id, total
FROM statistic_changes
"""


def keyed_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The store with every change appended as a new record."""
    return keyed.insert(store(spark, folder), changes(spark, folder))


KEYED_LOOKUP_SQL = """
WITH m AS (
  SELECT 'lineId' AS field, line_id AS value, doc_id FROM statistic_data
  UNION ALL SELECT 'productId', product_id, doc_id FROM statistic_data),
firsts AS (SELECT field, value, min(doc_id) AS doc_id FROM m GROUP BY ALL)
SELECT r.request_id, s.doc_id, s.line_id, s.product_id, s.total
FROM store_requests r
JOIN firsts f ON r.field = f.field AND r.value IS NOT DISTINCT FROM f.value
JOIN statistic_data s ON s.doc_id = f.doc_id
WHERE r.action = 'find'
"""


def keyed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to find requests against the store as it stands."""
    return keyed.lookup(store(spark, folder), requests(spark, folder))


# Deletes replayed one at a time in request order: each step removes the
# lowest-doc_id record still present whose field matches the request's value.
_DELETE_STEPS_CTE = """
WITH RECURSIVE dels AS (
  SELECT row_number() OVER (ORDER BY request_id) AS i, request_id, field, value
  FROM store_requests WHERE action = 'delete'),
steps(i, removed, removed_by) AS (
  SELECT 0, CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
  UNION ALL
  SELECT s.i + 1,
         CASE WHEN m.doc_id IS NULL THEN s.removed ELSE list_append(s.removed, m.doc_id) END,
         CASE WHEN m.doc_id IS NULL THEN s.removed_by ELSE list_append(s.removed_by, d.request_id) END
  FROM steps s
  JOIN dels d ON d.i = s.i + 1
  LEFT JOIN LATERAL (
    SELECT min(r.doc_id) AS doc_id FROM statistic_data r
    WHERE (CASE d.field WHEN 'lineId' THEN r.line_id ELSE r.product_id END) IS NOT DISTINCT FROM d.value
      AND NOT list_contains(s.removed, r.doc_id)) m ON true),
final AS (SELECT removed, removed_by FROM steps ORDER BY i DESC LIMIT 1)
"""

KEYED_DELETE_SQL = _DELETE_STEPS_CTE + """
SELECT doc_id, line_id, product_id, total FROM statistic_data
WHERE NOT list_contains((SELECT removed FROM final), doc_id)
"""

SERVE_STORE_REQUESTS_SQL = _DELETE_STEPS_CTE + """,
gone AS (SELECT unnest(removed) AS doc_id, unnest(removed_by) AS removed_by FROM final),
answers AS (
  SELECT f.request_id, m.doc_id
  FROM store_requests f,
  LATERAL (
    SELECT min(r.doc_id) AS doc_id FROM statistic_data r LEFT JOIN gone g ON g.doc_id = r.doc_id
    WHERE (CASE f.field WHEN 'lineId' THEN r.line_id ELSE r.product_id END) IS NOT DISTINCT FROM f.value
      AND (g.removed_by IS NULL OR g.removed_by > f.request_id)) m
  WHERE f.action = 'find' AND m.doc_id IS NOT NULL)
SELECT a.request_id, s.doc_id, s.line_id, s.product_id, s.total
FROM answers a JOIN statistic_data s ON s.doc_id = a.doc_id
"""


def keyed_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The store after delete requests, each removing one matching record."""
    return keyed.delete(store(spark, folder), requests(spark, folder))


def serve_store_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to find requests, each seeing the store after all earlier deletes."""
    return keyed.serve(store(spark, folder), requests(spark, folder))


ROWS_TO_DOCUMENTS_SQL = """
SELECT doc_id, CAST(json_object('lineId', line_id, 'productId', product_id, 'count', total) AS VARCHAR)
       AS document
FROM statistic_data
"""


def rows_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each store record as a JSON document with every field, nulls included."""
    return documents.to_documents(store(spark, folder))


DOCUMENTS_TO_ROWS_SQL = """
SELECT doc_id, line_id, product_id, total FROM statistic_data
"""


def documents_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store records read back from their documents, an unknown field ignored."""
    docs = documents.to_documents(store(spark, folder), extra={"source": "export"})
    return documents.from_documents(docs)


def _event_totals_sql(key: str, line: str, product: str) -> str:
    return f"""
WITH latest AS (
  SELECT {line} AS line_id, {product} AS product_id, CAST(sum(qty) AS BIGINT) AS total
  FROM production_events GROUP BY {key}),
firsts AS (SELECT line_id, product_id, min(doc_id) AS doc_id FROM statistic_data GROUP BY ALL),
matched AS (
  SELECT f.doc_id, l.total FROM firsts f JOIN latest l
    ON f.line_id IS NOT DISTINCT FROM l.line_id AND f.product_id IS NOT DISTINCT FROM l.product_id),
updated AS (
  SELECT s.doc_id, s.line_id, s.product_id,
         CASE WHEN m.doc_id IS NOT NULL THEN m.total ELSE s.total END AS total
  FROM statistic_data s LEFT JOIN matched m USING (doc_id)),
fresh AS (
  SELECT l.* FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM firsts f
    WHERE f.line_id IS NOT DISTINCT FROM l.line_id AND f.product_id IS NOT DISTINCT FROM l.product_id))
SELECT * FROM updated
UNION ALL
SELECT CAST((SELECT max(doc_id) FROM statistic_data)
            + row_number() OVER (ORDER BY line_id NULLS FIRST, product_id NULLS FIRST) AS BIGINT),
       line_id, product_id, total
FROM fresh
"""


SINK_LINE_TOTALS_SQL = _event_totals_sql("line_id", "line_id", "CAST(NULL AS VARCHAR)")
SINK_PRODUCT_TOTALS_SQL = _event_totals_sql("product_id", "CAST(NULL AS VARCHAR)", "product_id")


def line_totals_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting every line's absolute total (product null)."""
    line_totals = totals.totals_by(events(spark, folder), ["line_id"])
    return keyed.upsert_totals(store(spark, folder), line_totals, F.col("line_id"), None)


def product_totals_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting every product's absolute total (line null)."""
    product_totals = totals.totals_by(events(spark, folder), ["product_id"])
    return keyed.upsert_totals(store(spark, folder), product_totals, None, F.col("product_id"))


STORE_DUPLICATE_KEYS_SQL = """
SELECT line_id, product_id, count(*) AS records, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM statistic_data GROUP BY line_id, product_id HAVING count(*) > 1
"""


def store_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store keys held by more than one record; only the first one is ever updated."""
    return keyed.duplicate_keys(store(spark, folder))


STORE_HISTORY_SQL = _DELETE_STEPS_CTE + """,
gone AS (SELECT unnest(removed) AS doc_id, unnest(removed_by) AS removed_by FROM final)
SELECT s.doc_id, s.line_id, s.product_id, s.total, g.removed_by AS deleted_by, r.requested_ts AS deleted_ts
FROM statistic_data s LEFT JOIN gone g USING (doc_id) LEFT JOIN store_requests r ON r.request_id = g.removed_by
"""


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every store record with the delete request that removed it: the store as of any request."""
    return keyed.history(store(spark, folder), requests(spark, folder))


STORE_RECONCILE_SQL = """
WITH made AS (
  SELECT 'line' AS kind, line_id AS id, count(*) AS events, CAST(sum(qty) AS BIGINT) AS event_total
  FROM production_events GROUP BY line_id
  UNION ALL SELECT 'product', product_id, count(*), CAST(sum(qty) AS BIGINT)
  FROM production_events GROUP BY product_id),
kept AS (
  SELECT 'line' AS kind, line_id AS id, count(*) AS records, first(total ORDER BY doc_id) AS stored_total
  FROM statistic_data WHERE product_id IS NULL GROUP BY line_id
  UNION ALL SELECT 'product', product_id, count(*), first(total ORDER BY doc_id)
  FROM statistic_data WHERE line_id IS NULL GROUP BY product_id)
SELECT coalesce(m.kind, k.kind) AS kind, coalesce(m.id, k.id) AS id, coalesce(events, 0) AS events, event_total,
       coalesce(records, 0) AS records, stored_total,
       coalesce(events, 0) > 0 AND coalesce(records, 0) = 1
         AND event_total IS NOT DISTINCT FROM stored_total AS agrees
FROM made m FULL JOIN kept k ON m.kind = k.kind AND m.id IS NOT DISTINCT FROM k.id
"""


def store_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored line and product totals are missing, stale, stored twice or without events."""
    return keyed.reconcile(store(spark, folder), events(spark, folder))

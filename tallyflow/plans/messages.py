"""Jobs over the output topic: parsing, rejects, feed health, product totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.timecols import epoch_millis, window_start
from tallyflow.operators import keyed, messages
from tallyflow.plans.store import store
from tallyflow.session import fresh_path
from tallyflow.sinks.topics import message_json, publish
from tallyflow.sources.tables import table_path
from tallyflow.sources.topics import read_topic, topic_values

OUTPUT_TOPIC = "plant.output"
CONSUMER_GROUP = "tallyflow-ingest"      # matters for brokers only; captured topics have no groups
WINDOW_MS = 5_000


def output_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the output topic, from the earliest offset."""
    return read_topic(spark, OUTPUT_TOPIC, path=table_path(folder, "output_messages"), group_id=CONSUMER_GROUP)


# The parse rule in SQL; ``t`` holds partition, offset, raw text, fields and is_valid.
PARSE_CTE = """
WITH r AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM output_messages),
p AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v::JSON) = 'OBJECT' ELSE false END
         AS is_obj FROM r),
q AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract(v, '$.count') END AS cj,
    CASE WHEN is_obj THEN json_type(json_extract(v, '$.count')) END AS ct,
    CASE WHEN is_obj THEN json_extract(v, '$.productId') END AS pj,
    CASE WHEN is_obj THEN json_type(json_extract(v, '$.productId')) END AS pt
  FROM p),
s AS (
  SELECT *,
    (cj IS NULL OR ct = 'NULL' OR (ct = 'VARCHAR' AND json_extract_string(cj, '$') = '')) AS c_empty,
    CASE WHEN ct = 'BOOLEAN' THEN CASE WHEN json_extract_string(cj, '$') = 'true' THEN 1 ELSE 0 END
         WHEN ct IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
           THEN trunc(TRY_CAST(json_extract_string(cj, '$') AS DECIMAL(38, 10)))
    END AS cn
  FROM q),
t AS (
  SELECT *,
    is_obj AND (c_empty OR (cn IS NOT NULL AND cn BETWEEN -2147483648 AND 2147483647)) AS is_valid
  FROM s),
parsed AS (
  SELECT partition, "offset", topic, "timestamp", v AS raw_value, is_valid,
    CASE WHEN is_valid THEN
      CASE WHEN pj IS NULL OR pt = 'NULL' THEN NULL
           WHEN pt = 'VARCHAR' THEN json_extract_string(pj, '$')
           ELSE CAST(pj AS VARCHAR) END END AS productId,
    CASE WHEN is_valid AND NOT c_empty THEN CAST(cn AS INTEGER) END AS count
  FROM t)
"""

PARSE_MESSAGES_SQL = PARSE_CTE + """
SELECT partition, "offset", productId, count, is_valid FROM parsed
"""


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every output record as typed (productId, count) with is_valid; never fails."""
    return messages.parse_messages(output_records(spark, folder))


SPLIT_DIRTY_SQL = PARSE_CTE + """
SELECT partition, "offset", raw_value FROM parsed WHERE NOT is_valid
"""


def split_dirty(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects: dirty records with their raw text as sent."""
    return messages.rejected_messages(messages.classify(output_records(spark, folder)))


TOPIC_INGEST_SQL = PARSE_CTE + """
SELECT partition, "offset", productId, count FROM parsed WHERE is_valid
"""


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The valid messages the consumer reports: partition, offset, productId, count."""
    return messages.valid_messages(messages.classify(output_records(spark, folder)))


DIRTY_MESSAGES_BY_PARTITION_SQL = PARSE_CTE + """
SELECT partition, count(*) AS records, count(*) FILTER (WHERE NOT is_valid) AS dirty,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM parsed GROUP BY partition
"""


def dirty_messages_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, dirty records and the offset range read."""
    return messages.feed_health(messages.classify(output_records(spark, folder)))


MESSAGE_TOTALS_BY_PRODUCT_SQL = PARSE_CTE + """
SELECT productId, count(*) AS messages, CAST(sum(count) AS BIGINT) AS total
FROM parsed WHERE is_valid GROUP BY productId
"""


def message_totals_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the number of valid messages and their total count."""
    return messages.product_totals(messages.classify(output_records(spark, folder)))


MESSAGE_TOTALS_TO_STORE_SQL = PARSE_CTE + """,
latest AS (
  SELECT CAST(NULL AS VARCHAR) AS line_id, productId AS product_id, CAST(sum(count) AS BIGINT) AS total
  FROM parsed WHERE is_valid GROUP BY productId),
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


def message_totals_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting each product's message total as a product record."""
    product_totals = messages.product_totals(messages.classify(output_records(spark, folder)))
    return keyed.upsert_totals(store(spark, folder), product_totals, None, F.col("productId"))


WINDOW_INGESTION_TIME_SQL = PARSE_CTE + """,
w AS (SELECT *, epoch_us("timestamp") // 1000 AS it FROM parsed WHERE is_valid)
SELECT it - (it % 5000) AS window_start, it - (it % 5000) + 5000 AS window_end, productId,
       CAST(sum(count) AS BIGINT) AS total
FROM w GROUP BY 1, 2, productId
"""


def window_ingestion_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, 5-second windows of the time each message entered the system."""
    classified = messages.classify(output_records(spark, folder))
    ingest_ms = epoch_millis("timestamp")
    start = window_start(ingest_ms, WINDOW_MS)
    stamped = classified.select("*", start.alias("window_start"),
                                (start + F.lit(WINDOW_MS)).alias("window_end"))
    sums = messages.valid_totals(stamped, ["window_start", "window_end", "productId"])
    return sums.select("window_start", "window_end", "productId", "total")


SOURCE_TOPIC_SQL = """
SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value
FROM output_messages
"""


def source_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic's values as text, exactly as sent, from the earliest offset."""
    return topic_values(output_records(spark, folder))


SOURCE_TOPIC_ENVELOPE_SQL = PARSE_CTE + """
SELECT CASE WHEN is_valid THEN {'productId': productId, 'count': count} END AS value,
       {'offset': "offset", 'topic': topic, 'partition': partition} AS metadata
FROM parsed
"""


def source_topic_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each record as (parsed value or null, metadata: offset, topic, partition)."""
    return messages.envelope(output_records(spark, folder))


def split_dirty_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty records set aside in a quarantine table (written, then read back).

    The valid records go on to the consumer's output in the same pass.
    """
    classified = messages.classify(output_records(spark, folder))
    _, rejects, _ = messages.split_messages(classified, fresh_path(spark, "output-split"))
    return rejects


SINK_TOPIC_SQL = PARSE_CTE + """
SELECT CAST(NULL AS BLOB) AS key,
       json_object('productId', productId, 'count', count)::VARCHAR AS value
FROM parsed WHERE is_valid
"""


def sink_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages published unkeyed as JSON to a new topic, read back."""
    classified = messages.counted(messages.classify(output_records(spark, folder))).where(F.col("is_valid"))
    topic_path = fresh_path(spark, "topic-plant.output.valid")
    publish(classified, "plant.output.valid", value=message_json(), timestamp="timestamp",
            path=topic_path)
    back = read_topic(spark, "plant.output.valid", path=topic_path)
    return back.select("key", F.col("value").cast("string").alias("value"))


TOPIC_PUBLISH_JOB_SQL = """
SELECT CAST(NULL AS BLOB) AS key, decode(value) AS value, "timestamp" AS time
FROM output_messages WHERE value IS NOT NULL
"""


def topic_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded set of strings published unkeyed with their time, as a reader sees them."""
    values = output_records(spark, folder).where(F.col("value").isNotNull())
    topic_path = fresh_path(spark, "topic-plant.published")
    publish(values, "plant.published", value=F.col("value"), timestamp="timestamp", path=topic_path)
    back = read_topic(spark, "plant.published", path=topic_path)
    return back.select("key", F.col("value").cast("string").alias("value"),
                       F.col("timestamp").alias("time"))

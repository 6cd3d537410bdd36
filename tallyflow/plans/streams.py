"""Stream jobs over a folder of tables, run until the input is used up.

Each function reads its table as a stream (one micro-batch per file, in file
order), runs the job with an ``availableNow`` trigger into a fresh folder
under the session's work folder, and returns the job's final output. The same
job classes run continuously with a 5-second processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.totals import totals_cube
from tallyflow.plans.catalog import CATALOG_TOPIC, EMBEDDED_DB, EMBEDDED_DRIVER
from tallyflow.plans.events import late_cte
from tallyflow.plans.store import store
from tallyflow.schemas import CATALOG, EVENTS, MESSAGE, STORE, STORE_CHANGES, TOPIC_RECORD
from tallyflow.session import fresh_path
from tallyflow.sinks.files import read_csv
from tallyflow.sinks.jdbc import read_jdbc
from tallyflow.sources.tables import stream_table
from tallyflow.sources.topics import read_topic
from tallyflow.streaming import windows as sw
from tallyflow.streaming.ingest import CatalogToDatabaseJob, CatalogToFilesJob, EventPublishJob, TopicIngestJob
from tallyflow.streaming.state import BatchTables, latest_rows
from tallyflow.streaming.totals import RunningTotalsJob, StoreUpsertJob

UNTIL_DONE = {"availableNow": True}
WINDOW_MS = 5_000


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "production_events", EVENTS, max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def totals_cube_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship totals kept current on a stream; each trigger emits changed groups."""
    root = fresh_path(spark, "totals-cube-stream")
    tables = BatchTables(spark, root)
    cube = totals_cube(event_stream(spark, folder))
    _run(sw.run_changelog(cube, tables, "updates", f"{root}/_checkpoint", UNTIL_DONE))
    schema = cube.schema
    return latest_rows(tables.all_versions("updates", schema),
                       ["product_id", "line_id", "grouping_id"]).select(*schema.fieldNames())


WINDOW_GLOBAL_SQL = """
SELECT line_id, CAST(sum(qty) AS BIGINT) AS total FROM production_events GROUP BY line_id
"""


def window_global(spark: SparkSession, folder: str) -> DataFrame:
    """One endless window per line; the complete result after every trigger, here the last."""
    root = fresh_path(spark, "window-global")
    tables = BatchTables(spark, root)
    totals = (event_stream(spark, folder).groupBy("line_id")
              .agg(F.sum(F.col("qty").cast("bigint")).alias("total")))
    _run(sw.run_changelog(totals, tables, "complete", f"{root}/_checkpoint", UNTIL_DONE,
                          mode="complete"))
    return tables.latest("complete", totals.schema)


def _event_time_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    root = fresh_path(spark, name)
    stream = event_stream(spark, folder)
    job = sw.EventTimeWindowJob(spark, root, ["line_id"], WINDOW_MS)
    _run(job.start(stream, f"{root}/_checkpoint", UNTIL_DONE))
    job.close_all(stream)
    return job.emitted(stream)


def event_time_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window job on a stream: exact per-row watermark, late rows dropped, all windows flushed."""
    return _event_time_job(spark, folder, "event-time-window-job")


def window_drain(spark: SparkSession, folder: str) -> DataFrame:
    """The window job's output once the source has ended and every open window is flushed."""
    return _event_time_job(spark, folder, "window-drain")


WINDOW_REPAIR_SQL = late_cte().format(size=WINDOW_MS) + """
SELECT window_start, window_end, line_id, CAST(sum(qty) AS BIGINT) AS total,
       CAST(sum(qty) FILTER (is_late) AS BIGINT) AS late_qty
FROM c WHERE is_late IS NOT NULL
GROUP BY window_start, window_end, line_id
"""


def window_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window job's totals with late rows added to their windows instead of lost."""
    root = fresh_path(spark, "window-repair-job")
    stream = event_stream(spark, folder)
    job = sw.EventTimeWindowJob(spark, root, ["line_id"], WINDOW_MS, keep_late=True)
    _run(job.start(stream, f"{root}/_checkpoint", UNTIL_DONE))
    job.close_all(stream)
    whole = F.coalesce(F.col("total") + F.col("late_qty"), "total", "late_qty")
    return job.repaired(stream).select("window_start", "window_end", "line_id", whole.alias("total"), "late_qty")


def processing_time_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5-second windows of the recorded arrival clock, on a stream.

    Rows are read in the order they arrived, so none is late, and a window
    leaves Spark's state a minute after its end.
    """
    root = fresh_path(spark, "processing-time-window-job")
    tables = BatchTables(spark, root)
    totals = sw.native_window_totals(event_stream(spark, folder), "arrival_ts", ["line_id"], "5 seconds",
                                     watermark="1 minute")
    _run(sw.run_changelog(totals, tables, "updates", f"{root}/_checkpoint", UNTIL_DONE,
                          report_key="line_id"))
    return latest_rows(tables.all_versions("updates", totals.schema),
                       ["window_start", "line_id"]).select(*totals.schema.fieldNames())


def window_processing_time_wallclock(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5-second windows of the wall clock at which the stream job sees each row."""
    root = fresh_path(spark, "wallclock-window-job")
    tables = BatchTables(spark, root)
    clocked = event_stream(spark, folder).withColumn("processed_at", F.current_timestamp())
    totals = sw.native_window_totals(clocked, "processed_at", ["line_id"], "5 seconds")
    _run(sw.run_changelog(totals, tables, "updates", f"{root}/_checkpoint", UNTIL_DONE))
    return latest_rows(tables.all_versions("updates", totals.schema),
                       ["window_start", "line_id"]).select(*totals.schema.fieldNames())


def window_session_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, 5 ms event-time sessions on a stream under a zero-delay watermark."""
    root = fresh_path(spark, "session-stream")
    stream = event_stream(spark, folder)
    job = sw.SessionJob(spark, root, "line_id", 5)
    _run(job.start(stream, f"{root}/_checkpoint", UNTIL_DONE))
    return job.emitted(stream)


def running_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The plant job: running totals logged per event, line and product totals upserted."""
    root = fresh_path(spark, "running-totals-job")
    job = RunningTotalsJob(spark, root, store(spark, folder))
    _run(job.start(event_stream(spark, folder), f"{root}/_checkpoint", UNTIL_DONE))
    return job.store()


def line_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Line totals upserted into the store as each batch of events arrives."""
    root = fresh_path(spark, "line-totals-stream")
    job = RunningTotalsJob(spark, root, store(spark, folder), write_products=False)
    _run(job.start(event_stream(spark, folder), f"{root}/_checkpoint", UNTIL_DONE))
    return job.store()


def product_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Product totals upserted into the store as each batch of events arrives."""
    root = fresh_path(spark, "product-totals-stream")
    job = RunningTotalsJob(spark, root, store(spark, folder), write_lines=False)
    _run(job.start(event_stream(spark, folder), f"{root}/_checkpoint", UNTIL_DONE))
    return job.store()


def keyed_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Store changes applied as they arrive; ends equal to the batch upsert."""
    root = fresh_path(spark, "keyed-upsert-stream")
    job = StoreUpsertJob(spark, root, store(spark, folder))
    changes = stream_table(spark, folder, "statistic_changes", STORE_CHANGES)
    _run(job.start(changes, f"{root}/_checkpoint", UNTIL_DONE))
    return job.store().select(*STORE.fieldNames())


def output_stream(spark: SparkSession, folder: str) -> DataFrame:
    records = stream_table(spark, folder, "output_messages", TOPIC_RECORD)
    return records.where(F.col("topic") == "plant.output")


def topic_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer job: valid (productId, count) rows; dirty records quarantined, never fatal."""
    root = fresh_path(spark, "topic-ingest-job")
    job = TopicIngestJob(spark, root)
    _run(job.start(output_stream(spark, folder), f"{root}/_checkpoint", UNTIL_DONE))
    return job.valid()


EVENTS_TO_TOPIC_SQL = """
SELECT CAST(NULL AS BLOB) AS key, product_id AS productId, qty AS count, ts AS time FROM production_events
"""


def events_to_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every production event published as a JSON message, as a reader of the topic sees them."""
    root = fresh_path(spark, "events-to-topic-job")
    job = EventPublishJob(spark, root, "plant.events")
    _run(job.start(event_stream(spark, folder), f"{root}/_checkpoint", UNTIL_DONE))
    sent = read_topic(spark, "plant.events", path=f"{root}/topic")
    message = F.from_json(F.col("value").cast("string"), MESSAGE, {"mode": "FAILFAST"})
    return (sent.select("key", message.alias("_m"), F.col("timestamp").alias("time"))
            .select("key", "_m.productId", "_m.count", "time"))


def sql_to_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL job on the catalog stream, appended to a folder of CSV files and read back."""
    root = fresh_path(spark, "sql-to-files-stream")
    records = stream_table(spark, folder, "catalog_messages", TOPIC_RECORD).where(F.col("topic") == CATALOG_TOPIC)
    _run(CatalogToFilesJob(spark, f"{root}/csv").start(records, f"{root}/_checkpoint", UNTIL_DONE))
    return read_csv(spark, f"{root}/csv", CATALOG)


def sql_to_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL job on the catalog stream, appended into a new database table."""
    return _sql_to_database(spark, folder, "sql-to-database-job", EMBEDDED_DRIVER)


def sql_to_database_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL job as a service that logs in to its database; here until the input is used up."""
    login = {"user": "catalog", "password": uuid.uuid4().hex}
    return _sql_to_database(spark, folder, "sql-to-database-stream", EMBEDDED_DRIVER | login)


def _sql_to_database(spark: SparkSession, folder: str, name: str, properties: dict[str, str]) -> DataFrame:
    root = fresh_path(spark, name)
    url = EMBEDDED_DB.format(name=f"tallyflow_{uuid.uuid4().hex[:12]}")
    records = stream_table(spark, folder, "catalog_messages", TOPIC_RECORD).where(F.col("topic") == CATALOG_TOPIC)
    job = CatalogToDatabaseJob(spark, url, "OUTPUTS", properties=properties)
    _run(job.start(records, f"{root}/_checkpoint", UNTIL_DONE))
    back = read_jdbc(spark, url, "OUTPUTS", properties)
    return back.select(F.col("PRODUCTID").cast("bigint").alias("productId"),
                       F.col("PRODUCTNAME").cast("string").alias("productName"),
                       F.col("COUNT").cast("int").alias("count"))

"""Command-line runner: ``python -m tallyflow ...`` or ``spark-submit tallyflow/cli.py ...``.

Batch jobs read a folder of Parquet tables and write their result::

    python -m tallyflow run totals_cube --tables /data/plant --out /data/out/totals

Stream jobs run until stopped, with a 5-second trigger and their state and
checkpoint under ``--state``::

    python -m tallyflow stream window_job --tables /data/plant --state /shared/window-job
    python -m tallyflow stream ingest --brokers host:9092 --state /shared/ingest

``--until-done`` processes what is there and stops (an ``availableNow`` run);
restarting with the same ``--state`` resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyflow.plans import catalog, daily, events, messages, store, streams
from tallyflow.session import remove_work_folders

BATCH_JOBS = {
    "totals_cube": events.totals_cube,
    "totals_carry_first": events.totals_carry_first,
    "running_totals_all": events.running_totals_all,
    "late_events": events.late_events,
    "late_rows_by_line": events.late_rows_by_line,
    "window_event_time": events.window_event_time,
    "product_windows": events.product_windows,
    "pair_windows": events.pair_windows,
    "line_windows_hourly": events.line_windows_hourly,
    "window_processing_time": events.window_processing_time,
    "window_session": events.window_session,
    "window_keep_last": events.window_keep_last,
    "window_carry_first": events.window_carry_first,
    "pair_key_collisions": events.pair_key_collisions,
    "keyed_upsert": store.keyed_upsert,
    "keyed_replace": store.keyed_replace,
    "keyed_insert": store.keyed_insert,
    "keyed_lookup": store.keyed_lookup,
    "keyed_delete": store.keyed_delete,
    "serve_store_requests": store.serve_store_requests,
    "store_duplicate_keys": store.store_duplicate_keys,
    "store_history": store.store_history,
    "store_reconcile_job": store.store_reconcile_job,
    "daily_output_job": daily.daily_output_job,
    "catalog_history_job": catalog.catalog_history_job,
    "rows_to_documents": store.rows_to_documents,
    "parse_messages": messages.parse_messages,
    "dirty_messages_by_partition": messages.dirty_messages_by_partition,
    "message_totals_by_product": messages.message_totals_by_product,
    "message_totals_to_store": messages.message_totals_to_store,
    "window_ingestion_time": messages.window_ingestion_time,
    "catalog_upsert": catalog.catalog_upsert,
    "sql_insert_select": catalog.sql_insert_select,
}


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tallyflow-{name}").getOrCreate()


def run_batch(args) -> None:
    spark = _session(args.job)
    df = BATCH_JOBS[args.job](spark, args.tables)
    df.write.mode("overwrite").format(args.format).save(args.out)
    remove_work_folders(spark)


def login(args) -> dict[str, str]:
    """The database user and the password, read from a file so that it isn't seen in the process list."""
    options = {"user": args.user} if args.user else {}
    if args.password_file:
        with open(args.password_file, encoding="utf-8") as file:
            options["password"] = file.read().rstrip("\r\n")
    return options


def run_stream(args) -> None:
    from tallyflow.schemas import EVENTS, STORE, TOPIC_RECORD
    from tallyflow.sources.tables import read_table, stream_table
    from tallyflow.sources.topics import read_topic
    from tallyflow.streaming.ingest import CatalogToDatabaseJob, CatalogToFilesJob, EventPublishJob, TopicIngestJob
    from tallyflow.streaming.state import BatchTables
    from tallyflow.streaming.totals import RunningTotalsJob
    from tallyflow.streaming.windows import EventTimeWindowJob, native_window_totals, run_changelog

    spark = _session(args.job)
    trigger = {"availableNow": True} if args.until_done else {"processingTime": "5 seconds"}
    checkpoint = f"{args.state.rstrip('/')}/_checkpoint"
    if args.job == "ingest":
        records = (read_topic(spark, "plant.output", stream=True, brokers=args.brokers,
                              group_id=args.group) if args.brokers
                   else stream_table(spark, args.tables, "output_messages", TOPIC_RECORD))
        query = TopicIngestJob(spark, args.state).start(records, checkpoint, trigger)
        query.awaitTermination()
        return
    if args.job == "sql_job":
        if bool(args.url) == bool(args.out):
            raise SystemExit("sql_job needs either --url or --out")
        records = (read_topic(spark, catalog.CATALOG_TOPIC, stream=True, brokers=args.brokers,
                              group_id=args.group) if args.brokers
                   else stream_table(spark, args.tables, "catalog_messages", TOPIC_RECORD))
        job = (CatalogToDatabaseJob(spark, args.url, args.table, properties=login(args)) if args.url
               else CatalogToFilesJob(spark, args.out))
        job.start(records, checkpoint, trigger).awaitTermination()
        return
    if args.job == "publish" and args.lines:
        job = EventPublishJob(spark, args.state, args.topic, args.brokers, value="value", timestamp=None)
        job.start(spark.readStream.text(args.lines), checkpoint, trigger).awaitTermination()
        return
    source = stream_table(spark, args.tables, "production_events", EVENTS, args.files_per_batch)
    if args.job == "window_job":
        job = EventTimeWindowJob(spark, args.state, ["line_id"], streams.WINDOW_MS)
        if args.from_start:
            job.count_from_start()
        job.start(source, checkpoint, trigger).awaitTermination()
        if args.until_done:
            job.close_all(source)
    elif args.job == "totals_job":
        initial = read_table(spark, args.tables, "statistic_data", STORE)
        RunningTotalsJob(spark, args.state, initial).start(source, checkpoint, trigger).awaitTermination()
    elif args.job == "arrival_window_job":
        # Rows come in arrival order, so windows can leave the state a minute after their end.
        totals = native_window_totals(source, "arrival_ts", ["line_id"], "5 seconds", watermark="1 minute")
        run_changelog(totals, BatchTables(spark, args.state), "updates", checkpoint, trigger,
                      report_key="line_id").awaitTermination()
    elif args.job == "publish":
        EventPublishJob(spark, args.state, args.topic, args.brokers).start(
            source, checkpoint, trigger).awaitTermination()
    else:
        raise SystemExit(f"unknown stream job {args.job}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("run", help="run a batch job and write its result")
    batch.add_argument("job", choices=sorted(BATCH_JOBS))
    batch.add_argument("--tables", required=True, help="folder of Parquet tables")
    batch.add_argument("--out", required=True, help="output folder")
    batch.add_argument("--format", default="parquet")
    stream = sub.add_parser("stream", help="run a stream job")
    stream.add_argument("job", choices=["totals_job", "window_job", "arrival_window_job", "ingest", "sql_job", "publish"])
    stream.add_argument("--tables", help="folder of tables (streamed tables may be folders of files)")
    stream.add_argument("--brokers", help="Kafka bootstrap servers to read from or publish to")
    stream.add_argument("--group", default="tallyflow-ingest", help="consumer group")
    stream.add_argument("--topic", default="plant.events", help="topic that publish writes to")
    stream.add_argument("--lines", help="folder of text files whose lines publish sends, instead of events")
    stream.add_argument("--from-start", action="store_true",
                        help="count the windows of window_job from the moment the job first started")
    stream.add_argument("--url", help="JDBC URL of the database that sql_job appends to")
    stream.add_argument("--table", default="OUTPUTS", help="table that sql_job appends to")
    stream.add_argument("--user", help="database user of sql_job")
    stream.add_argument("--password-file", help="file that holds the database password of sql_job")
    stream.add_argument("--out", help="folder that sql_job appends CSV files to, instead of a database")
    stream.add_argument("--state", required=True, help="shared folder for checkpoint and state")
    stream.add_argument("--files-per-batch", type=int,
                        help="most files a micro-batch reads, for tables whose files follow arrival order")
    stream.add_argument("--until-done", action="store_true", help="stop once the input is read")
    args = parser.parse_args(argv)
    if args.command == "run":
        run_batch(args)
    else:
        run_stream(args)


if __name__ == "__main__":
    main(sys.argv[1:])

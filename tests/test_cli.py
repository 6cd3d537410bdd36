"""The command-line runner writes a batch job's result and runs a stream job to the end."""

import os

from pyspark.sql import functions as F

from tallyflow.cli import main
from tallyflow.operators.windows import tumbling_totals, with_event_ms
from tallyflow.plans import events as E
from tallyflow.session import fresh_path, path_exists, remove_work_folders
from tallyflow.sources.topics import read_topic
from tests.oracle import canonical
from tests.streams_input import arrival_files


def test_batch_job_writes_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "totals")
    main(["run", "running_totals_all", "--tables", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == E.events(spark, small_dir).count()
    main(["run", "totals_cube", "--tables", small_dir, "--out", out])
    assert canonical(spark.read.parquet(out).collect()) == canonical(E.totals_cube(spark, small_dir).collect())


def test_work_folders_removed(spark):
    made = fresh_path(spark, "removal-check")
    spark.range(3).write.parquet(made)
    assert path_exists(spark, made)
    assert remove_work_folders(spark) >= 1
    assert not path_exists(spark, made)


def test_stream_window_job_until_done(spark, small_dir, scratch):
    tables = os.path.join(scratch, "tables")
    arrival_files(small_dir, tables, pieces=3)
    state = os.path.join(scratch, "state")
    main(["stream", "window_job", "--tables", tables, "--state", state, "--until-done"])
    emitted = spark.read.parquet(*[os.path.join(state, "emitted", d)
                                   for d in os.listdir(os.path.join(state, "emitted"))])
    assert canonical(emitted.collect()) == canonical(E.window_event_time(spark, small_dir).collect())


def test_windows_counted_from_the_first_start(spark, small_dir, scratch):
    tables, state = os.path.join(scratch, "tables"), os.path.join(scratch, "state")
    arrival_files(small_dir, tables, pieces=2)
    for _ in range(2):      # the second start finds nothing new and keeps the first one's origin
        main(["stream", "window_job", "--tables", tables, "--state", state, "--until-done", "--from-start"])
    origin = [r.origin_ms for r in spark.read.parquet(os.path.join(state, "origin")).collect()]
    assert len(origin) == 1
    events = with_event_ms(E.events(spark, small_dir), origin_ms=F.lit(origin[0]))
    emitted = spark.read.parquet(os.path.join(state, "emitted")).drop("batch").distinct()
    assert canonical(emitted.collect()) == canonical(tumbling_totals(events, ["line_id"], 5_000).collect())
    lines = spark.read.text(os.path.join(state, "report")).select("value").distinct().collect()
    assert lines and all(r.value.startswith("[Result]Line: ") for r in lines)


def test_lines_published(spark, scratch):
    folder, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    texts = ["plain words", " padded ", "产品", "plain words", '{"a": 1}']
    spark.createDataFrame([(t,) for t in texts], "value string").write.text(folder)
    main(["stream", "publish", "--lines", folder, "--topic", "notes", "--state", state, "--until-done"])
    sent = read_topic(spark, "notes", path=os.path.join(state, "topic")).collect()
    assert sorted(bytes(r.value).decode() for r in sent) == sorted(texts)
    assert all(r.key is None and r.timestamp for r in sent)

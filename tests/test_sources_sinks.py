"""Readers check schemas first; writers round-trip awkward values exactly."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tallyflow.schemas import EVENTS
from tallyflow.sinks.files import read_csv, write_csv, write_report
from tallyflow.sinks.topics import message_json, publish
from tallyflow.sources.events import SchemaMismatch, read_events
from tallyflow.sources.topics import read_topic
from tests.oracle import canonical

UTC = dt.timezone.utc
AWKWARD = [
    (1, dt.datetime(2026, 2, 1, 0, 0, 14, 439042, tzinfo=UTC), None, None, "", 2147483647),
    (2, None, dt.datetime(2026, 2, 1, 0, 0, 15, 1, tzinfo=UTC), " padded ", 'q"uo,te', -3),
    (3, dt.datetime(2026, 2, 1, 0, 0, 16, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC),
     "产品\n二", "x" * 3000, None),
    (3, dt.datetime(2026, 2, 1, 0, 0, 16, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC),
     "产品\n二", "x" * 3000, None),
]


def test_schema_is_checked_before_rows(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "ten")], "seq long, qty string").write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_events(spark, path)
    assert "qty" in str(err.value) and "ts: missing" in str(err.value)


def test_events_read_unchanged(spark, scratch):
    path = os.path.join(scratch, "events")
    src = spark.createDataFrame(AWKWARD, EVENTS)
    src.write.parquet(path)
    assert canonical(read_events(spark, path).collect()) == canonical(src.collect())


def test_csv_round_trip(spark, scratch):
    src = spark.createDataFrame(AWKWARD, EVENTS)
    out = os.path.join(scratch, "csv")
    write_csv(src, out)
    assert canonical(read_csv(spark, out, EVENTS).collect()) == canonical(src.collect())


def test_topic_round_trip(spark, scratch):
    rows = spark.createDataFrame([("P1", 3), (None, None), ("产品1", -1)], "productId string, count int")
    path = os.path.join(scratch, "topic")
    publish(rows, "t.out", value=message_json(), path=path)
    back = read_topic(spark, "t.out", path=path).select(F.col("value").cast("string").alias("v"), "key")
    got = sorted(r.v for r in back.collect())
    assert got == sorted(['{"productId":"P1","count":3}', '{"productId":null,"count":null}',
                          '{"productId":"产品1","count":-1}'])
    assert all(r.key is None for r in back.collect())


def test_report_is_plain_text(spark, scratch):
    out = os.path.join(scratch, "report")
    lines = ['[Total] Count :3', '[Result]Line: "a", b, Count: 1', " padded "]
    write_report(spark.createDataFrame(list(enumerate(lines)), "seq int, text string"), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(lines)


def test_large_csv_output_is_cut_into_files(spark, scratch):
    write_csv(spark.range(1_000_001).coalesce(1), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", spark.range(1).schema)
    assert back.count() == 1_000_001 and len(back.inputFiles()) == 2

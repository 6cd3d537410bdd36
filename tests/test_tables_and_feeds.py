"""Tables kept by day or by version, and jobs that feed files and topics while records arrive."""

from datetime import datetime, timezone

import pytest

from tallyflow import cli
from tallyflow.plans import daily
from tallyflow.schemas import EVENTS
from tests.oracle import  duck


def _at(day, second=0):
    return datetime(2026, 2, day, 23, 59, second, tzinfo=timezone.utc)


def test_building_the_daily_table_again_replaces_days(spark, scratch):
    rows = [(1, _at(1), _at(1), "P1", "L1", 5), (1, _at(1), _at(2), "P1", "L1", 5),  # a replay
            (2, _at(1, 59), _at(3), "P1", "L1", None), (3, _at(2), _at(2), None, "L1", -2),
            (4, None, _at(2), "P1", "L1", 7)]
    table, undated = f"{scratch}/daily", f"{scratch}/undated"
    for _ in range(2):
        daily.write_daily_output(spark.createDataFrame(rows, EVENTS), table, undated)
        got = spark.read.schema(daily.DAILY_DDL).parquet(table).collect()
        assert sorted((r.day.day, r.product_id, r.events, r.total) for r in got) == [(1, "P1", 2, 5), (2, None, 1, -2)]
        assert [r.seq for r in spark.read.parquet(undated).collect()] == [4]


def test_publish_and_arrival_windows_run_from_the_command_line(spark, small_dir, scratch):
    cli.main(["stream", "publish", "--tables", small_dir, "--state", f"{scratch}/publish", "--until-done"])
    events = spark.read.parquet(f"{small_dir}/production_events.parquet").count()
    assert spark.read.parquet(f"{scratch}/publish/topic").count() == events
    cli.main(["stream", "arrival_window_job", "--tables", small_dir, "--state", f"{scratch}/windows", "--until-done"])
    assert spark.read.parquet(f"{scratch}/windows/updates").groupBy().sum("total").first()[0] == duck(
        small_dir).execute("SELECT sum(qty) FROM production_events").fetchone()[0]

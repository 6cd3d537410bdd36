"""A keyed table kept as changes equals one changed in place, and old versions go."""

from __future__ import annotations

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyflow.session import fresh_path
from tallyflow.streaming.state import BatchTables, KeyedLog

SCHEMA = StructType([StructField("a", StringType()), StructField("b", LongType()), StructField("total", LongType())])


def log_at(spark, root):
    initial = spark.createDataFrame([("old", 0, 5), (None, None, 6)], SCHEMA)
    return KeyedLog(BatchTables(spark, root), "totals", SCHEMA, ["a", "b"], initial, merge_every=3)


def contents(df):
    rows = df.collect()
    result = {(r.a, r.b): r.total for r in rows}
    assert len(result) == len(rows)
    return result


def test_equals_a_table_changed_in_place(spark):
    rng, root = random.Random(2), fresh_path(spark, "keyed-log")
    log, want = log_at(spark, root), {("old", 0): 5, (None, None): 6}
    for batch in range(11):
        before = dict(want)
        changes = {(rng.choice(("x", "X", None, "old")), rng.choice((0, 1, None))): rng.randrange(100) for _ in range(3)}
        if batch == 4:
            changes = {}
        if batch == 7:      # a new start of the job
            log = log_at(spark, root)
        df = spark.createDataFrame([(*k, v) for k, v in changes.items()], SCHEMA)
        assert contents(log.write(df, batch)) == changes
        if batch % 3 == 2:  # the batch runs again, as after a failure
            assert contents(log.before(batch)) == before
            log.write(df, batch)
        want |= changes
        assert contents(log.now()) == want
        assert contents(log.before(batch)) == before


def test_old_versions_go(spark):
    log = log_at(spark, fresh_path(spark, "keyed-log"))
    for batch in range(14):
        log.write(spark.createDataFrame([("x", batch, 1)], SCHEMA), batch)
    # One row a batch is written, and merged versions replace what they hold.
    assert all(log.tables.read("totals", i, SCHEMA).count() == 1 for i in log.tables.batch_ids("totals"))
    assert log.tables.batch_ids("totals-whole") == [8, 11]
    assert log.tables.batch_ids("totals") == [9, 10, 11, 12, 13]
    assert log.now().count() == 16

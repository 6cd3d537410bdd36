"""Awkward message values: each value is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.messages import message_fields
from tallyflow.operators.messages import classify, split_messages, valid_messages

DIRTY = (None, None, False)


@pytest.mark.parametrize("value, want", [
    ('{"productId":"P1","count":1}garbage', DIRTY),
    ('{"productId":"P1","count":1}{"a":2}', DIRTY),
    ('{"productId":"P1","count":1}, {"a":2}', DIRTY),
    ('{"productId":"P1","count":1}, "end of value"', DIRTY),
    ('{"productId":"P1","count":1}]', DIRTY),
    ('{"productId":"P1","count":0.99999999999}', ("P1", 0, True)),
    ('{"productId":"P1","count":-0.99999999999}', ("P1", 0, True)),
    ('{"productId":"P1","count":2147483647.99999999999}', ("P1", 2147483647, True)),
    ('{"productId":"P1","count":"12.75"}', ("P1", 12, True)),
    ('{"productId":"P1","count":"."}', DIRTY),
    ('{"productId":1.50,"count":1}', ("1.50", 1, True)),
    ('{"productId":1e2,"count":1}', ("1e2", 1, True)),
    ('{"productId":12345678901234567890123456789012345678901234567890}',
     ("12345678901234567890123456789012345678901234567890", None, True)),
    (' {"count": 3} ', (None, 3, True)),
    ('{"m":{"productId":9.5},"productId":1.50,"count":1}', ("1.50", 1, True)),
    ('{"m":[{"productId":9.5},"}"],"n":"\\"productId\\":7.5{","productId" : -0.10 }', ("-0.10", None, True)),
    ('{"productId":2.0,"m":{"productId":9.5}}', ("2.0", None, True)),
    ('{"m":{"productId":9.5}}', (None, None, True)),
])
def test_message_values(spark, value, want):
    fields = message_fields(F.col("value"))
    row = spark.createDataFrame([(value,)], "value string").select(
        *[fields[c].alias(c) for c in ("productId", "count", "is_valid")]).first()
    assert tuple(row) == want


def test_messages_are_split_in_one_pass(spark, scratch):
    values = ['{"productId":"P1","count":1}', "x", None, '{"productId":"P2","count":"no"}', "{}"]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    valid, rejects, counts = split_messages(classify(records), f"{scratch}/split")
    assert sorted(valid.collect()) == [(0, 0, "P1", 1), (0, 4, None, None)]
    assert sorted(rejects.collect()) == [(0, 1, "x"), (0, 2, None), (0, 3, values[3])]
    assert counts == {"valid": 2, "dirty": 3}


def test_no_messages_are_split(spark, scratch):
    records = spark.createDataFrame([], "partition int, offset bigint, value string")
    valid, rejects, counts = split_messages(classify(records), f"{scratch}/split")
    assert valid.collect() == rejects.collect() == []
    assert counts == {"valid": 0, "dirty": 0}


def test_keeping_valid_rows_parses_each_value_once(spark):
    records = spark.createDataFrame([(0, 0, "{}")], "partition int, offset bigint, value string")
    plan = valid_messages(classify(records))._jdf.queryExecution().executedPlan().toString()
    assert "CollectMetrics" in plan and plan.count("try_parse_json") <= classify(records)._jdf.queryExecution() \
        .executedPlan().toString().count("try_parse_json")

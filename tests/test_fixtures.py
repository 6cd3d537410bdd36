"""Hand-made rows with known answers: events, late rows, messages, SQL job, store."""

import datetime as dt

import pytest

from tallyflow.functions.messages import message_fields
from tallyflow.operators import  totals, windows
from tallyflow.schemas import EVENTS, STORE, STORE_CHANGES
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


# (seq, ts ms, product, line, qty) and the expected running totals by line, product, pair, overall.
EVENT_ROWS = [
    (1, 1000, "P1", "L1", 3, 3, 3, 3, 3),
    (2, 2000, "P2", "L1", 5, 8, 5, 5, 8),
    (3, 3000, "P1", "L2", 2, 2, 5, 2, 10),
    (4, 4999, "P3", "L1", 7, 15, 7, 7, 17),
    (5, 5000, "P2", "L1", 1, 16, 6, 6, 18),
    (6, 7000, "P2", "L2", 10, 12, 16, 10, 28),
    (7, 16000, "P1", "L1", 4, 20, 9, 7, 32),
    (8, 17000, "P3", "L2", 6, 18, 13, 6, 38),
]


def events(spark, rows):
    data = [(s, ts(t), ts(t + 100), p, line, q) for (s, t, p, line, q, *_rest) in rows]
    return spark.createDataFrame(data, EVENTS)


def test_cube(spark):
    got = {(r.product_id, r.line_id, r.grouping_id): r.total
           for r in totals.totals_cube(events(spark, EVENT_ROWS)).collect()}
    assert got[(None, None, 3)] == 38
    assert got[(None, "L1", 2)] == 20 and got[(None, "L2", 2)] == 18
    assert got[("P1", None, 1)] == 9 and got[("P2", None, 1)] == 16 and got[("P3", None, 1)] == 13
    assert got[("P2", "L2", 0)] == 10 and len(got) == 12


def test_null_key_is_not_a_subtotal(spark):
    rows = [(1, 1000, None, "L1", 2), (2, 2000, "P1", "L1", 3)]
    got = {(r.product_id, r.line_id, r.grouping_id): r.total
           for r in totals.totals_cube(events(spark, rows)).collect()}
    assert got[(None, "L1", 0)] == 2 and got[(None, "L1", 2)] == 5


def test_pairs_never_concatenate_and_sums_are_64_bit(spark):
    rows = [(1, 1000, "1", "23", 2147483647), (2, 2000, "12", "3", 1), (3, 3000, "1", "23", 1)]
    got = {(r.product_id, r.line_id): r.total
           for r in totals.totals_cube(events(spark, rows)).where("grouping_id = 0").collect()}
    assert got == {("1", "23"): 2147483648, ("12", "3"): 1}


def _window_rows(spark, rows):
    ev = windows.with_event_ms(events(spark, rows))
    return windows.counted_rows(ev, 5000, blocks=2)


def test_tumbling_windows(spark):
    got = {(r.window_start, r.line_id): r.total
           for r in windows.window_sums(_window_rows(spark, EVENT_ROWS), ["line_id"]).collect()}
    assert got == {(0, "L1"): 15, (0, "L2"): 2, (5000, "L1"): 1, (5000, "L2"): 10,
                   (15000, "L1"): 4, (15000, "L2"): 6}


def test_keep_last_and_carry_first(spark):
    rows = _window_rows(spark, EVENT_ROWS)
    last = {(r.window_start, r.line_id): r.total
            for r in windows.window_keep_last(rows, ["line_id"]).collect()}
    assert last[(0, "L1")] == 12
    first = {(r.window_start, r.line_id): r.first_product_id
             for r in windows.window_carry_first(rows, ["line_id"]).collect()}
    assert first == {(0, "L1"): "P1", (0, "L2"): "P1", (5000, "L1"): "P2", (5000, "L2"): "P2",
                     (15000, "L1"): "P1", (15000, "L2"): "P3"}


def test_sessions_four_second_gap(spark):
    ev = windows.with_event_ms(events(spark, EVENT_ROWS))
    got = {(r.line_id, r.session_start, r.session_end, r.total)
           for r in windows.session_totals(ev, "line_id", 4000, blocks=3).collect()}
    assert got == {("L1", 1000, 9000, 16), ("L1", 16000, 20000, 4),
                   ("L2", 3000, 11000, 12), ("L2", 17000, 21000, 6)}


def test_late_rows(spark):
    rows = EVENT_ROWS + [(9, 4000, "P1", "L1", 100), (10, 15500, "P1", "L1", 20)]
    data = [(s, ts(t), ts(20000 + s), p, line, q) for (s, t, p, line, q, *_r) in rows]
    ev = windows.with_event_ms(spark.createDataFrame(data, EVENTS))
    marked = {r.seq: (r.watermark, r.is_late) for r in windows.mark_late(ev, 5000, blocks=4).collect()}
    assert marked[9] == (17000, True) and marked[10] == (17000, False)
    assert marked[1] == (None, False)


def test_late_rule_with_null_time_and_copies(spark):
    # The copy of row 2 is not earlier than row 2; row 3 has no time.
    data = [(1, ts(9000), ts(1), "P", "L", 1), (2, ts(2000), ts(2), "P", "L", 1),
            (2, ts(2000), ts(2), "P", "L", 1), (3, None, ts(3), "P", "L", 1),
            (4, ts(12000), ts(4), "P", "L", 1)]
    ev = windows.with_event_ms(spark.createDataFrame(data, EVENTS))
    marked = sorted((r.seq, r.watermark, r.is_late) for r in windows.mark_late(ev, 5000, blocks=2).collect())
    assert marked == [(1, None, False), (2, 9000, True), (2, 9000, True), (3, 9000, None), (4, 9000, False)]


# Made-up message values for the parse rule; None is a record without a value.
MESSAGE_CASES = [
    ('{"productId":"P1","count":12}', "P1", 12, True),
    ('{"productId":7,"count":"12"}', "7", 12, True),
    ('{"productId":"P1"}', "P1", None, True),
    ("{}", None, None, True),
    ('{"productId":"P1","count":1.9}', "P1", 1, True),
    ('{"productId":"P1","count":""}', "P1", None, True),
    ('{"productId":"P1","count":true}', "P1", 1, True),
    ('{"productId":"产品1","count":3,"extra":[1]}', "产品1", 3, True),
    ('{"productId":"P1","count":-1.9}', "P1", -1, True),
    ('{"productId":"P1","count":"x"}', None, None, False),
    ('{"productId":"P1","count":3000000000}', None, None, False),
    ("{bad", None, None, False),
    ("", None, None, False),
    ("null", None, None, False),
    ("[1]", None, None, False),
    (None, None, None, False),
]


def test_message_parse_rule(spark):
    df = spark.createDataFrame([(v,) for v, *_ in MESSAGE_CASES], "value string")
    f = message_fields(F.col("value"))
    got = [tuple(r) for r in df.select(f["productId"], f["count"], f["is_valid"]).collect()]
    assert got == [tuple(x[1:]) for x in MESSAGE_CASES]


def _store(spark):
    return spark.createDataFrame([(1, "L1", None, 8), (2, None, "P1", 3)], STORE)


def _changes(spark):
    return spark.createDataFrame([(1, "L1", None, 15, None), (2, "L2", None, 2, None),
                                  (3, "L1", None, 16, None), (4, None, "P2", 5, None)], STORE_CHANGES)

"""The ordered-block operators against plain-Python versions on generated rows."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyflow.operators.blocks import BLOCK, gap_sessions, ordered_blocks, prefix_max_before, prefix_sums, sequential_ids

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from([None, "a", "b", "A", " a"])
values = st.one_of(st.none(), st.integers(-5, 2**31 - 1))
rows_strategy = st.lists(st.tuples(st.integers(0, 6), keys, keys, values), min_size=0, max_size=40)


def _with_copies(rows):
    """Rows keyed by a unique seq; every third row is delivered twice."""
    out = []
    for i, (t, k1, k2, v) in enumerate(rows):
        out.append((t, i, k1, k2, v))
        if i % 3 == 2:
            out.append((t, i, k1, k2, v))
    return out


def _running(rows, key_idx):
    totals, seen, result = defaultdict(int), defaultdict(bool), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        k = tuple(r[i] for i in key_idx)
        if r[4] is not None:
            totals[k] += r[4]
            seen[k] = True
        result[r[1]].append(totals[k] if seen[k] else None)
    return {s: sorted(v, key=str) for s, v in result.items()}


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 2, 5]))
def test_prefix_sums(spark, rows, blocks):
    data = _with_copies(rows)
    df = spark.createDataFrame(data, "t int, seq long, k1 string, k2 string, v long")
    keyings = {"by1": ("k1",), "by12": ("k1", "k2"), "all": ()}
    got = prefix_sums(df, keyings, "v", ["t", "seq"], blocks).collect()
    for name, idx in (("by1", (2,)), ("by12", (2, 3)), ("all", ())):
        per_seq = defaultdict(list)
        for r in got:
            per_seq[r.seq].append(r[name])
        assert {s: sorted(v, key=str) for s, v in per_seq.items()} == _running(data, idx)


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 3]))
def test_prefix_max_before(spark, rows, blocks):
    data = _with_copies(rows)
    df = spark.createDataFrame(data, "t int, seq long, k1 string, k2 string, v long")
    got = sorted((r.seq, r.wm) for r in prefix_max_before(df, "v", ["t", "seq"], "wm", blocks).collect())
    want = []
    for r in data:
        earlier = [x[4] for x in data if (x[0], x[1]) < (r[0], r[1]) and x[4] is not None]
        want.append((r[1], max(earlier) if earlier else None))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 60)), max_size=40), st.sampled_from([1, 4]),
       st.sampled_from([0, 3]))
def test_gap_sessions(spark, rows, blocks, gap):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, t long, id long")
    got = {r.id: r.start for r in gap_sessions(df, "k", "t", gap, "start", blocks).collect()}
    by_key = defaultdict(list)
    for i, (k, t) in enumerate(rows):
        by_key[k].append((t, i))
    want = {}
    for items in by_key.values():
        items.sort()
        start, prev = None, None
        for t, i in items:
            if prev is None or t - prev > gap:
                start = t
            want[i], prev = start, t
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 5), max_size=30), st.sampled_from([1, 3]))
def test_sequential_ids(spark, order_values, blocks):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(order_values)], "v long, i long")
    got = sequential_ids(df, ["v"], "n", start=10, blocks=blocks).collect()
    assert sorted(r.n for r in got) == list(range(10, 10 + len(order_values)))
    ranked = sorted(got, key=lambda r: r.n)
    assert [r.v for r in ranked] == sorted(order_values)


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 3, 6]), st.sampled_from([("k1",), ("k1", "k2"), ()]))
def test_prefix_sums_one_keying(spark, rows, blocks, key_cols):
    data = _with_copies(rows)
    df = spark.createDataFrame(data, "t int, seq long, k1 string, k2 string, v long")
    got = prefix_sums(df, {"r": key_cols}, "v", ["t", "seq"], blocks).collect()
    idx = tuple({"k1": 2, "k2": 3}[k] for k in key_cols)
    per_seq = defaultdict(list)
    for r in got:
        per_seq[r.seq].append(r.r)
    assert {s: sorted(v, key=str) for s, v in per_seq.items()} == _running(data, idx)


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 4]))
def test_prefix_min(spark, rows, blocks):
    data = _with_copies(rows)
    df = spark.createDataFrame(data, "t int, seq long, k1 string, k2 string, v long")
    got = prefix_sums(df, {"m": ("k1",)}, "v", ["t", "seq"], blocks, how="min").collect()
    want = defaultdict(list)
    best = {}
    for r in sorted(data, key=lambda r: (r[0], r[1])):
        if r[4] is not None:
            best[r[2]] = r[4] if best.get(r[2]) is None else min(best[r[2]], r[4])
        want[r[1]].append(best.get(r[2]))
    per_seq = defaultdict(list)
    for r in got:
        per_seq[r.seq].append(r.m)
    assert {s: sorted(v, key=str) for s, v in per_seq.items()} == {s: sorted(v, key=str) for s, v in want.items()}


def test_blocks_are_found_by_compiled_code_only(spark):
    cut = ordered_blocks(spark.range(1000).selectExpr("id div 3 AS t", "id AS seq"), ["t", "seq"], 5)
    assert "lambda" not in cut._jdf.queryExecution().optimizedPlan().toString()
    blocks = [r[BLOCK] for r in cut.orderBy("t", "seq").collect()]
    assert blocks == sorted(blocks) and set(blocks) == set(range(5))

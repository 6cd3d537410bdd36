"""The filter audit against running the filters in every order. All texts are made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

from tallyflow.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(210))
ROWS = [(1, LONG, "a"), (2, LONG, "b"), (3, LONG, "a"), (4, "short # text", "a"), (5, "short # text", None),
        (6, "x " * 300, ""), (7, None, "b"), (8, "", "b"), (9, LONG.upper(), "a"), (10, LONG.upper() + " $", "a"),
        (11, "\x0b" + LONG.replace(" ", "\r\n"), "b"), (12, "é" * 9000, "b"), (13, LONG + " x", "a"),
        (15, "short # text", "a"), (14, "only one", "a")]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (5, 1, None), (9, None, 1), (15, 1, 1), (99, 1, 1), (None, 1, 1)]


def plain_audit(rows, labels):
    """All counts by carrying out each order."""
    texts = {i: t or "" for i, t, _ in rows}
    label = {i: (q == 1, t == 1) for i, q, t in labels}

    def fails(i):
        text = texts[i]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(j < i and t == text for j, t in texts.items())}

    failed, result = {i: fails(i) for i in texts}, {}
    for part in {s or "" for _, _, s in rows}:
        members = [i for i, _, s in rows if (s or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                share[f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in members) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in members),
                    sum(label.get(i, (0, 0))[0] for i in gone), sum(label.get(i, (0, 0))[1] for i in gone)]
        for key, row in result.items():
            if key[0] == part:
                row.append(share[key[1][key[2] - 1]])
    return result


def audited(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS good", "2 AS part")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").selectExpr("*", "'x' AS text")
    rows = audit_filters(docs, known).collect()
    result = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                                 r.toxic_lost, r.shapley] for r in rows}
    assert len(result) == len(rows)
    return result


def test_equals_running_every_order(spark):
    assert audited(spark, ROWS, LABELS) == plain_audit(ROWS, LABELS)


def test_empty_tables_and_rows_without_id(spark):
    assert audited(spark, [], []) == {}
    # Of three equal rows without an id and one with, only the one with an id is no copy.
    got = audited(spark, [(None, LONG, "a")] * 3 + [(5, LONG, "a")], [])
    assert got["a", "EABCD", 1] == [1, 3, 0, 3, 0, 0, 360]
    assert len(got) == 600

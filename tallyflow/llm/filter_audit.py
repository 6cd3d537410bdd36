"""What each quality filter removes, alone and behind the others.

Filters overlap, so what one of them removes depends on the filters before it.
All orders follow from the documents each coalition of filters removes, and
Hart and Mas-Colell's potential of that game gives every filter's fair share
(its Shapley value) without going through the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored

COPIES = "E"      # the letter of the one filter that compares documents with each other
KINDS = ("removed", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of single texts by letter: short, repetitive, shouting, holding marks."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": F.size(F.array_distinct(words)) < F.size(words) / 2,
            "C": F.lit(100).cast("bigint") * capitals > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def potentials(value: list[int], players: int) -> list[int]:
    """The potential of every coalition, times the least number that makes all of them whole.

    ``value`` holds a coalition's worth at the index whose bits are its players.
    The potentials of a coalition's members-but-one and its worth, divided by
    its size, give its own potential.
    """
    scale, result = lcm(*range(1, players + 1)), [0] * (1 << players)
    for s in range(1, 1 << players):
        members = [i for i in range(players) if s >> i & 1]
        result[s] = (scale * value[s] + sum(result[s ^ 1 << i] for i in members)) // len(members)
    return result


def audit_part(failing: dict[str, list[int]], letters: str) -> Iterator[dict]:
    """Every step of every order of the filters.

    ``failing`` counts documents by the exact set of filters they fail, given as
    the bits of the index: all of them (``removed``), good and toxic ones.
    """
    n = len(letters)
    everything = (1 << n) - 1
    removes = {kind: [sum(c for fails, c in enumerate(counts) if fails & s) for s in range(1 << n)]
               for kind, counts in failing.items()}
    removed = removes["removed"]
    total = sum(failing["removed"])
    potential = potentials(removed, n)
    orders = factorial(n) // lcm(*range(1, n + 1))
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after, without = before | 1 << i, everything ^ 1 << i
            row = {kind: worth[after] - worth[before] for kind, worth in removes.items()}
            yield {"filter_order": "".join(letters[j] for j in order), "step": step, "kept": total - removed[after],
                   "redundant": removed[1 << i] - row["removed"], **row,
                   "unique_fails": removed[everything] - removed[without],
                   "shapley": orders * (potential[everything] - potential[without])}
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit the filters ``A`` to ``E`` over ``docs``, for each value of the column ``part``.

    ``A`` to ``D`` are those of ``text_filters``; ``E`` removes every document whose
    text is that of a document with a smaller ``doc_id``. Returns, for every part
    (null counts as the empty string), order of the filters and step in it, the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here with ``quality`` or ``toxic`` 1 in ``labels``), and
    ``shapley``, what the filter removes summed over all orders.

    A null text counts as empty. Rows without a ``doc_id`` have no labels and come
    after all others; of rows with equal id and text, all but one are copies. A document labelled
    twice has the larger labels. No documents give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = list(text_filters(text))
    letters = "".join(names) + COPIES
    marks = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    known = (labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
             .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    judged = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(text, 256).alias("digest"),
                          F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), marks.alias("fails"))
              .join(known, "doc_id", "left").fillna(False, ["good", "toxic"]))
    # Only digests and marks are stored: each text is read and judged once.
    judged = stored(judged, "judged")
    kind = ["part", "fails", "good", "toxic"]
    # Every text has one first document, which isn't a copy, and all its documents share the other marks. So
    # the copies among documents of a kind are those that aren't first, and no group of copies ever meets.
    first = (judged.groupBy("digest")
             .agg(F.min_by(F.struct(*kind), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
             .select("first.*", F.lit(0).alias("copies"), F.lit(1).alias("firsts")))
    counts = (judged.select(*kind, F.lit(1).alias("copies"), F.lit(0).alias("firsts")).unionByName(first)
              .groupBy(*kind).agg(F.sum("copies").alias("all"), F.sum("firsts").alias("firsts")))
    copy_mark = 1 << len(names)

    def audit(table: pa.Table) -> pa.Table:
        failing = {kind: [0] * (1 << len(letters)) for kind in KINDS}
        for row in table.to_pylist():
            for fails, count in ((row["fails"], row["firsts"]), (row["fails"] | copy_mark, row["all"] - row["firsts"])):
                for kind, counted in zip(KINDS, (True, row["good"], row["toxic"])):
                    failing[kind][fails] += count * counted
        rows = [{"part": table["part"][0].as_py(), **row} for row in audit_part(failing, letters)]
        return pa.Table.from_pylist(rows, schema)

    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *((n, pa.int64()) for n in numbers)])
    return counts.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in numbers))

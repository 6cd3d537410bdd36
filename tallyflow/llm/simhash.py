"""Near-duplicate documents by SimHash, found with vantage-point trees.

Each document gets a 64-bit fingerprint; two documents are near duplicates if
their fingerprints differ in few bits. Fingerprints within ``d`` bits differ in
at most ``d // 2`` bits on one of their 32-bit halves, so one tree per half is
searched with that smaller radius, which lets the triangle inequality prune
almost every branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.tables import free_name, stored, utf8

HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))
SAMPLE = 65_536       # fingerprints from which the top of each tree is built
SHARD = 4_096         # fingerprints a shard of the tree should hold
LEAF = 512            # fingerprints compared with each other directly


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:] - 1
    of, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 50_000):
        hashes = np.array([of(joined[a:b], 42) for a, b in
                           zip(starts[i:i + 50_000].tolist(), ends[i:i + 50_000].tolist())], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed bigint) and ``text_hash``, one row per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64)), batch["text_hash"]],
                                             names=["doc_id", "fp", "text_hash"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), text_hash().alias("text_hash"))
            .mapInArrow(run, "doc_id bigint, fp bigint, text_hash bigint"))


def text_hash() -> Column:
    """Tells texts stored under one id apart."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


class Tree:
    """A vantage-point tree over one half of the fingerprints' bits.

    A node holds a vantage point and a radius. Points within the radius go to
    the inner branch, the others to the outer one; a point so close to the
    boundary that a neighbour may lie beyond it goes to the outer branch too.
    So any two points within ``reach`` of each other share a leaf.
    """

    def __init__(self, sample: np.ndarray, mask: np.uint64, reach: int, leaf: int) -> None:
        self.mask, self.reach, self.nodes = mask, reach, []
        self._grow(sample, leaf)

    def _grow(self, points: np.ndarray, leaf: int) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        split = best_split(points, self.mask, self.reach) if len(points) > leaf else None
        if split:
            vantage, radius = split
            inner, outer = parts(points, vantage, radius, self.mask, self.reach)
            self.nodes[at] = (vantage, radius, self._grow(points[inner], leaf),
                              self._grow(points[outer], leaf))
        return at

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (position in ``points``, leaf) pair: where each point is stored."""
        where, which, todo = [], [], [(0, np.arange(len(points)))]
        while todo:
            at, rows = todo.pop()
            if not len(rows):
                continue
            if self.nodes[at] is None:
                where.append(rows)
                which.append(np.full(len(rows), at))
                continue
            vantage, radius, inner_at, outer_at = self.nodes[at]
            inner, outer = parts(points[rows], vantage, radius, self.mask, self.reach)
            todo += [(inner_at, rows[inner]), (outer_at, rows[outer])]
        empty = [np.zeros(0, np.int64)]
        return np.concatenate(where or empty), np.concatenate(which or empty)


def distances(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


def parts(points: np.ndarray, vantage: np.uint64, radius: int, mask: np.uint64,
          reach: int) -> tuple[np.ndarray, np.ndarray]:
    far = distances(points, vantage, mask).astype(np.int64)
    return far <= radius, far > radius - reach


def best_split(points: np.ndarray, mask: np.uint64, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the smallest branches, if any split is worth it."""
    best, found = 0.8 * len(points), None
    for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        counts = np.bincount(distances(points, vantage, mask), minlength=66)
        inner = np.cumsum(counts)
        outer = len(points) - np.concatenate((np.zeros(reach, np.int64), inner))[:len(inner)]
        larger = np.maximum(inner, outer)
        radius = int(larger.argmin())
        if larger[radius] < best:
            best, found = larger[radius], (vantage, radius)
    return found


def links_within(points: np.ndarray, bits: int, mask: np.uint64, reach: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of positions that are linked at ``bits`` or fewer bits, each with its first position.

    Continues the tree below a shard and compares the points of each leaf. A
    group names each member once, so a thousand near copies give a thousand
    links, not a million.
    """
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        split = best_split(points[rows], mask, reach) if len(rows) > LEAF else None
        if split:
            todo += [rows[part] for part in parts(points[rows], *split, mask, reach)]
            continue
        own = points[rows]
        linked = np.zeros(len(own), bool)
        for i in range(0, len(own), LEAF):
            linked[i:i + LEAF] = (np.bitwise_count(own[i:i + LEAF, None] ^ own) <= bits).sum(1) > 1
        left = np.flatnonzero(linked)
        while len(left):
            first, frontier, left = left[0], left[:1], left[1:]
            while len(frontier) and len(left):
                near = np.zeros(len(left), bool)
                for i in range(0, len(frontier), LEAF):
                    near |= (np.bitwise_count(own[frontier[i:i + LEAF], None] ^ own[left]) <= bits).any(0)
                frontier, left = left[near], left[~near]
                if len(frontier):
                    yield rows[frontier], rows[first]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of near duplicates each document belongs to.

    Takes any table with ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``,
    the smallest document id reachable over links of at most ``max_bits``
    differing bits, and ``text_hash``. Every row of ``docs`` gives one row, repeated rows too. Null
    and empty texts have fingerprint zero and link like any other. A null
    ``doc_id`` stays null and never names a group, unless no other id is in it.

    Equal fingerprints are one point of the trees. The points are dealt to
    shards by trees grown from a bounded sample; the sample shapes the shards
    only, every point is stored and searched.
    """
    spark = docs.sparkSession
    marks = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(marks.groupBy("fp").agg(F.min("doc_id").alias("first")).where("first is not null"), "points")
    count = points.count()
    share = min(1.0, SAMPLE / max(count, 1))
    drawn = points.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.array([r[0] for r in drawn.select("fp").limit(2 * SAMPLE).collect()], np.int64).view(np.uint64)
    reach = max_bits // 2
    leaf = max(8, int(SHARD * share))
    trees = [Tree(sample, mask, reach, leaf) for mask in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fp"].to_numpy().view(np.uint64)
            for k, tree in enumerate(trees):
                rows, leaves = tree.leaves(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * leaves + k), batch["fp"].take(pa.array(rows)),
                     batch["first"].take(pa.array(rows))], names=["shard", "fp", "first"])

    def search(table: pa.Table) -> pa.Table:
        own, first = table["fp"].to_numpy().view(np.uint64), table["first"].to_numpy()
        mask = HALVES[table["shard"][0].as_py() % 2]
        found = [(first[members], np.full(len(members), first[root]))
                 for members, root in links_within(own, max_bits, mask, reach)]
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = (points.mapInArrow(deal, "shard bigint, fp bigint, first bigint")
             .groupBy("shard").applyInArrow(search, "a bigint, b bigint"))
    groups = connected_components(links)
    named = (points.join(groups, points["first"] == groups["node"], "left")
             .select("fp", F.coalesce("component", "first").alias("component_id")))
    return (marks.join(named, "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without its near duplicates: of each group the smallest ``doc_id`` stays.

    A document stored twice under one id stays once. Different texts under one id are
    different documents. Rows without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    mark, turn = free_name(docs, "text_hash"), free_name(docs, "turn")
    extra = groups.where("doc_id <> component_id").select("doc_id", F.col("text_hash").alias(mark)).distinct()
    kept = docs.where(F.col("doc_id").isNotNull()).withColumn(mark, text_hash()).join(extra, ["doc_id", mark], "left_anti")
    kept = kept.withColumn(turn, F.row_number().over(Window.partitionBy("doc_id", mark).orderBy(F.lit(1))))
    return (kept.where(F.col(turn) == 1).select(*docs.columns)
            .unionByName(docs.where(F.col("doc_id").isNull())))

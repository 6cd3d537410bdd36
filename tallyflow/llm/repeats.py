"""Exact repeated strings of a corpus, found with suffix arrays.

Every place of every text starts a string of a fixed length. Equal strings hold
the same rarest n-gram, so places are dealt to shards by that n-gram and equal
strings always share one. A shard sorts its places by the strings they start:
the suffix array groups equal strings, whichever documents they come from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import ranges, stored, utf8

LENGTH = 400              # bytes of a repeated string
GRAM = 64                 # bytes of the n-gram that deals places to shards
SHARD_BYTES = 1_500_000   # text sorted by one suffix array: ranks and places of that many fit one number


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, in log(width) passes."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) from each place on."""
    value, done = data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), 1
    while done < size:
        value = value[:-done] * np.uint64(0xD6E8FEB86659FD93) + value[done:]
        value ^= value >> np.uint64(32)
        done *= 2
    return value * np.uint64(0xFF51AFD7ED558CCD)


def runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Neighbouring places whose strings have the same least n-gram hash.

    Returns per run the hash, the first place, the number of places, and
    whether the n-gram occurs more than once, so that the run may repeat itself.
    """
    if len(text) < length:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    hashes, width = gram_hashes(np.frombuffer(text, np.uint8)), length - GRAM + 1
    least = sliding(hashes, width, np.minimum)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    counts = np.diff(starts, append=len(least))
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    chosen, times = np.unique(hashes[hashes == sliding(padded, width, np.maximum)], return_counts=True)
    return least[starts], starts, counts, np.isin(least[starts], chosen[times > 1])


def order_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Positions in the order of their keys, which have at most ``bits`` bits.

    Sorting numbers is several times faster than sorting positions by number,
    so key and position share one number where they fit.
    """
    own = max(len(keys), 1).bit_length()
    if bits + own > 63:
        return np.argsort(keys)
    both = keys << own | np.arange(len(keys))
    both.sort()
    return both & (1 << own) - 1


def equal_strings(texts: list[bytes], counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rank of the string of ``length`` bytes at the first ``counts`` places of each text, equal for equal strings.

    The result has one rank per byte of the joined texts; the others are not final.

    Larsson-Sadakane refinement: places are sorted by their first five bytes,
    then each group of equal rank is split by the rank of the place behind what
    is already compared, which doubles that length. Only groups that are still
    tied are sorted again. It stops once ``length`` bytes are compared, so what is
    tied then has a common prefix of at least that length.
    """
    data = np.frombuffer(b"".join(texts) + bytes(5), np.uint8)
    total = len(data) - 5
    head = np.zeros(total, np.int64)
    for k in range(5):
        head = head << 8 | data[k:k + total]
    order = order_of(head, 40)
    head = head[order]
    fresh = np.flatnonzero(np.concatenate(([True], head[1:] != head[:-1]))[:total])
    rank = np.full(total + length, -1)
    rank[order] = np.repeat(fresh, np.diff(fresh, append=total))
    tied, done = order, 5
    # How many bytes from each place on the wanted strings hold, at most.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    room = np.repeat(counts + length, sizes) - ranges(sizes)
    while done < length:
        step = min(done, length - done)
        tied = tied[room[tied] > done + step]
        group = rank[tied]
        firsts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(firsts, append=len(group))
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            break
        group = np.repeat(group[firsts[sizes > 1]], sizes[sizes > 1])
        # Both ranks fit one number, so one sort orders the groups and splits them.
        keys = group * (total + 1) + rank[tied + step] + 1
        again = order_of(keys, (total * (total + 2)).bit_length())
        tied, keys = tied[again], keys[again]
        slots = group + ranges(sizes[sizes > 1])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        rank[tied] = np.repeat(slots[first], np.diff(first, append=len(keys)))
        done += step
    return rank[:total]


def repeated_places(texts: list[bytes], counts: np.ndarray, often: np.ndarray,
                    length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its first ``counts`` places start a string that occurs elsewhere too.

    A text marked in ``often`` stands for several equal ones.
    """
    rank = equal_strings(texts, counts, length)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    places = np.repeat(starts, counts) + ranges(counts)
    times = np.bincount(rank[places], minlength=1)
    return np.split((times[rank[places]] > 1) | np.repeat(often, counts), np.cumsum(counts)[:-1])


def covered(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching (start, end) spans joined, in order."""
    if not len(spans):
        return np.zeros((0, 2), np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    first = np.concatenate(([True], spans[1:, 0] > ends[:-1]))
    return np.stack((spans[first, 0], ends[np.append(first[1:], True)]), 1)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where the texts of ``docs`` hold strings of ``length`` bytes that start anywhere else too.

    Takes ``doc_id``, ``text`` and ``digest``, a hash of the text. Returns ``doc_id``, ``digest``
    and ``spans``, one row per document with repeated strings; spans are (start, end)
    byte positions, several may overlap.

    Runs of places are counted by their n-gram first, and only runs whose n-gram
    occurs again go on. Equal pieces of text are sorted once, for all documents
    that hold them, so large groups of copies cost one row each.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for at, text in enumerate(utf8(batch["text"])):
                gram, start, count, inner = runs(text, length)
                piece = np.array([xxhash.xxh64_intdigest(text[a:b]) for a, b in
                                  zip(start.tolist(), (start + count + length - 1).tolist())], np.uint64)
                rows.append(np.full(len(gram), at))
                parts.append((gram.view(np.int64), piece.view(np.int64), start.astype(np.int32),
                              count.astype(np.int32), inner))
            if rows:
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["digest"].take(rows),
                     *(pa.array(np.concatenate(x)) for x in zip(*parts))],
                    names=["doc_id", "digest", "gram", "piece", "start", "places", "inner"])

    kinds = "doc_id bigint, digest bigint, gram bigint, piece bigint, start int, places int, inner boolean"
    long = docs.where(F.octet_length("text") >= length)
    dealt = stored(long.select("doc_id", "digest", "text").mapInArrow(deal, kinds), "runs")
    again = (dealt.groupBy("gram").agg(F.count("*").alias("n"), F.max("inner").alias("inner"))
             .where("n > 1 or inner").select("gram"))
    again = stored(again, "repeated-grams")      # so that the join can split a frequent n-gram
    found = stored(dealt.join(again, "gram").drop("inner"), "repeated-runs")
    pieces = found.groupBy("gram", "piece", "places").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "digest", "start")).alias("at"))
    wanted = pieces.groupBy("at.doc_id", "at.digest").agg(
        F.collect_list(F.struct("gram", "piece", "at.start", "places", "n")).alias("pieces"))
    kinds = pa.schema([("gram", pa.int64()), ("piece", pa.int64()), ("places", pa.int32()),
                       ("often", pa.bool_()), ("data", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces in zip(utf8(batch["text"]), batch["pieces"].to_pylist()):
                yield pa.RecordBatch.from_pylist(
                    [{"gram": p["gram"], "piece": p["piece"], "places": p["places"], "often": p["n"] > 1,
                      "data": text[p["start"]:p["start"] + p["places"] + length - 1]} for p in pieces], kinds)

    same = [docs[c].eqNullSafe(wanted[c]) for c in ("doc_id", "digest")]
    texts = stored(docs.join(wanted, same).select("text", "pieces").mapInArrow(
        cut, "gram bigint, piece bigint, places int, often boolean, data binary"), "pieces")
    size = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = max(1, size // SHARD_BYTES, docs.sparkSession.sparkContext.defaultParallelism)

    def sort(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        marks = repeated_places(table["data"].to_pylist(), table["places"].to_numpy().astype(np.int64),
                                table["often"].to_numpy(), length)
        edges = [np.flatnonzero(np.diff(mark.astype(np.int8), prepend=0, append=0)).reshape(-1, 2) for mark in marks]
        rows = pa.array(np.repeat(np.arange(len(edges)), [len(e) for e in edges]))
        spans = np.concatenate(edges).astype(np.int32)
        return pa.table({c: table[c].take(rows) for c in ("gram", "piece", "places")}
                        | {"a": spans[:, 0], "b": spans[:, 1]})

    marks = stored(texts.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards))).groupBy("shard").applyInArrow(
        sort, "gram bigint, piece bigint, places int, a int, b int"), "repeated-strings")
    return (found.join(marks, ["gram", "piece", "places"])
            .select("doc_id", "digest", F.struct(
                (F.col("start") + F.col("a")).alias("start"),
                (F.col("start") + F.col("b") + F.lit(length - 1)).alias("end")).alias("span"))
            .groupBy("doc_id", "digest").agg(F.collect_set("span").alias("spans")))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the bytes that lie in a repeated string.

    A byte goes if a string of ``length`` bytes that covers it also starts at any
    other place, in the same document or another; so all copies go. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept_sha256`` and
    ``kept``, the remaining bytes. One row per row of ``docs``: a null text counts as
    empty, a repeated row repeats its text and so loses it from ``length`` bytes on.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    spans = repeated_spans(docs, length)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(utf8(batch["text"]), batch["spans"].to_pylist()):
                found = covered(np.array([(s["start"], s["end"]) for s in found or ()], np.int64).reshape(-1, 2))
                cuts = [0, *found.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                out.append((len(text), len(text) - len(kept), len(found), hashlib.sha256(kept).hexdigest(), kept))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(x) for x in zip(*out))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    same = [docs[c].eqNullSafe(spans[c]) for c in ("doc_id", "digest")]
    return docs.join(spans, same, "left").select(docs["doc_id"], "text", "spans").mapInArrow(
        keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")

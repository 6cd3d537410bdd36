"""Packing of documents into training sequences of a fixed length, without padding.

Whole windows are cut from long documents. What is left of them, and short
documents, are combined: all pairs and triples of lengths that fill a window are
enumerated, non-negative least squares finds how often each should be used to
meet the histogram of lengths, and the rounded counts are carried out. Documents
that find no partners follow each other in further windows, cut where one ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyflow.llm.bpe import PATTERN, Vocabulary
from tallyflow.llm.tables import slices, stored

WINDOW = 2048
END = 1              # the id that follows every document
STEPS = 100          # of the least-squares iteration
BLOCK = 2_000_000    # characters encoded at a time
ROWS = 1_000         # documents cut at a time


class TokenIds:
    """Token ids of texts, as the ``tokenizers`` library gives them for a byte-level BPE file.

    The ids come from the faster of two libraries. Its rule needs ids in the order
    of the merges, and it refuses very long runs of white space; such
    vocabularies and texts go to the other.
    """

    def __init__(self, definition: str) -> None:
        self.definition, self.exact, self.fast = definition, None, None
        vocabulary = Vocabulary(definition)
        self.special = vocabulary.special
        merged = [new for _, new in sorted(vocabulary.merges.values())]
        if merged == sorted(merged) and max(vocabulary.single) < min(merged, default=1 << 32):
            own = set(self.special.values())
            self.fast = tiktoken.Encoding(
                "own", pat_str=PATTERN, special_tokens=self.special,
                mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens) if t and i not in own})

    def of(self, text: str) -> list[int]:
        if self.fast:
            try:
                if any(s in text for s in self.special):
                    return self.fast.encode(text, allowed_special="all")
                return self.fast.encode_ordinary(text)
            except ValueError:
                pass
        if self.exact is None:
            self.exact = Tokenizer.from_str(self.definition)
            self.exact.no_truncation()
            self.exact.no_padding()
        return self.exact.encode(text, add_special_tokens=False).ids


def fillings(window: int) -> np.ndarray:
    """All pairs and triples of lengths that fill a window, as rows of rising lengths; a pair's first is 0."""
    low = np.arange(window // 3 + 1)
    first = np.repeat(low, (window - low) // 2 - np.maximum(low, 1) + 1)
    start = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    middle = np.arange(len(first)) - np.repeat(start, np.diff(np.r_[start, len(first)])) + np.maximum(first, 1)
    return np.stack([first, middle, window - first - middle], 1)


def repeats(histogram: np.ndarray, combos: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination so that together they come near the histogram of lengths.

    Non-negative least squares by multiplicative steps, which never leave the
    positive side and never raise the error.
    """
    def lengths_used(times: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(c, times, len(histogram)) for c in combos.T)
        used[0] = 0
        return used

    wanted = histogram[combos].sum(1).astype(float)
    times = wanted / max(wanted.sum(), 1)
    times *= histogram.sum() / 3
    for _ in range(steps):
        times *= wanted / np.maximum(lengths_used(times)[combos].sum(1), 1e-12)
    return times


class Plan:
    """Where every remainder goes, found from its length and its rank among those of the same length.

    ``histogram[n]`` counts remainders of ``n`` ids; ``windows[n]`` counts the whole windows cut from
    documents with that remainder, which come first. The plan's size depends on the window, not on the number of documents.
    """

    def __init__(self, histogram: np.ndarray, windows: np.ndarray) -> None:
        self.window = window = len(histogram)
        self.cut = np.cumsum(windows) - windows
        left = histogram.astype(np.int64)
        left[0] = 0
        combos = fillings(window)
        combos = combos[((combos == 0) | (left[combos] > 0)).all(1)]
        times = repeats(left, combos)
        order = np.argsort(-times, kind="stable")
        cells, sequence = [], int(windows.sum())
        free = left.tolist()
        # First each combination's rounded share, at least once, while its lengths last; then all that still fits.
        for share in (np.maximum(np.rint(times), 1), np.full(len(times), left.sum())):
            for (a, b, c), most in zip(combos[order].tolist(), share[order].astype(np.int64).tolist()):
                parts = [n for n in (a, b, c) if n]
                count = min(most, *(free[n] // parts.count(n) for n in parts))
                if count:
                    offset = 0
                    for n in parts:
                        cells.append((n, int(left[n]) - free[n], sequence, offset))
                        free[n] -= count
                        offset += n
                    sequence += count
        self.used = left - np.array(free, np.int64)
        table = np.array(sorted(cells), np.int64).reshape(-1, 4)
        # One row for each place in a used combination: length, first rank, first sequence, offset.
        self.keys, self.first, self.to, self.offset = table[:, 0] << 44 | table[:, 1], *table[:, 1:].T
        # The others follow each other by length in windows from ``rest`` on.
        tail = np.array(free, np.int64) * np.arange(window)
        self.before = np.cumsum(tail) - tail
        self.rest, total = sequence, int(tail.sum())
        # Their last, partial window becomes sequences whose lengths are powers of two, which need no padding.
        ends = [total // window * window]
        for bit in reversed(range(window.bit_length())):
            if (total - ends[0]) >> bit & 1:
                ends.append(ends[-1] + (1 << bit))
        self.ends = np.array(ends)

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """The pieces of a remainder: ids taken, sequence, offset there. No ids give none."""
        if length and rank < self.used[length]:
            at = np.searchsorted(self.keys, length << 44 | rank, "right") - 1
            yield length, int(self.to[at] + rank - self.first[at]), int(self.offset[at])
            return
        position = int(self.before[length] + (rank - self.used[length]) * length)
        while length:
            number, offset = divmod(position, self.window)
            room = self.window - offset
            if position >= self.ends[0]:
                at = int(np.searchsorted(self.ends, position, "right"))
                number, offset = int(self.ends[0]) // self.window + at - 1, position - int(self.ends[at - 1])
                room = int(self.ends[at]) - position
            taken = min(length, room)
            yield taken, self.rest + number, offset
            position, length = position + taken, length - taken


def encoded(docs: DataFrame, definition: str, window: int, kind: str) -> DataFrame:
    """Ids of every document, how they are cut, and what came before it in its task.

    ``windows`` whole windows are cut from a document and ``rest`` ids remain.
    ``rank`` documents with the same remainder came before it in this ``block``, with ``cut`` whole windows.
    ``kind`` is the numpy type of the stored ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = TokenIds(definition), TaskContext.get().partitionId()
        ranks, cut = [0] * window, [0] * window
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            for part in slices(texts, BLOCK):
                ids, rows = [], []
                for text in texts[part]:
                    found = [*tokens.of(text), END]
                    windows, rest = divmod(len(found), window)
                    rows.append((block, windows, rest, ranks[rest], cut[rest]))
                    ranks[rest] += 1
                    cut[rest] += windows
                    ids.append(np.array(found, kind).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.array(ids, pa.binary()), *map(pa.array, np.array(rows, np.int64).T)],
                    names=["doc_id", "ids", "block", "windows", "rest", "rank", "cut"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, ids binary, block bigint, windows bigint, rest bigint, rank bigint, cut bigint"))


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Pack the ids of all documents into sequences of at most ``window`` ids.

    ``definition`` is the JSON text of a byte-level BPE tokenizer; every document
    is followed by the id 1. Returns one row per piece: ``doc_id``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids``, in that binary form. Sequences are full, but for a few at
    the end whose lengths are powers of two, so none needs padding.

    A null text counts as empty and gives the id 1 alone. Each row is packed on its own, also
    without a ``doc_id`` or where rows repeat. No documents give no rows.
    """
    kind = "<u2" if len(Vocabulary(definition).tokens) <= 1 << 16 else "<u4"
    # Written once: texts are encoded only once, and a task that runs again can't change the ranks.
    documents = stored(encoded(docs, definition, window, kind), "encoded")
    counts = documents.groupBy("rest", "block").agg(F.count("*").alias("documents"), F.sum("windows").alias("windows"))
    histogram, windows = np.zeros((2, window), np.int64)
    for r in counts.groupBy("rest").agg(F.sum("documents"), F.sum("windows")).collect():
        histogram[r[0]], windows[r[0]] = r[1:]
    plan = Plan(histogram, windows)
    earlier = W.partitionBy("rest").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = counts.select("rest", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                              for c in ("documents", "windows")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield pieces(batch.slice(at, ROWS))

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, cuts = [], []
        for i, (ids, rest, rank, cut) in enumerate(zip(*(batch[c].to_pylist() for c in ("ids", "rest", "rank", "cut")))):
            ids, start = np.frombuffer(ids, kind).astype("<u4"), 0
            first = int(plan.cut[rest]) + cut
            whole = [(window, first + k, 0) for k in range(len(ids) // window)]
            for length, sequence, offset in [*whole, *plan.place(rest, rank)]:
                cuts.append(ids[start:start + length].tobytes())
                rows.append((i, start, length, zlib.crc32(cuts[-1]), len(ids), sequence, offset))
                start += length
        row, *numbers = np.array(rows, np.int64).reshape(-1, 7).T
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, numbers),
                                           pa.array(cuts, pa.binary())], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return (documents.join(blocks, ["rest", "block"])
            .select("doc_id", "ids", "rest", (F.col("rank") + F.col("documents_before")).alias("rank"),
                    (F.col("cut") + F.col("windows_before")).alias("cut"))
            .mapInArrow(run, ", ".join(f"{n} bigint" for n in names[:-1]) + ", ids binary"))

"""Phrases whose words stand together more often than their parts would suggest.

Counts are kept as streams of phrases, sorted by what a phrase starts with and
by what it ends with. Merging both streams with the sorted counts, step by step,
finds the counts of a phrase's parts and of its extensions. Only phrases that
are frequent enough enter the streams.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored, utf8

LONGEST = 4            # words of a phrase
LEAST = 30             # occurrences of a phrase
SHARE = 80             # per cent of a phrase's occurrences that make a longer one replace it
TOP = 2_000            # phrases returned for each language
BLOCK = 300_000        # words counted together in a task
TEXTS = 500            # texts taken from a batch at a time
ROWS = 50_000          # phrases sent at a time
SLOTS = 1 << 25        # bits of the filter of frequent pairs
SEED = 42              # of Spark's xxhash64

# Marks and line ends cut a text into pieces. They become a byte that no UTF-8 text holds.
GAP = b"\xff"
CUTS = bytes(GAP[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, with a ``GAP`` after each piece."""
    return (text.lower().translate(CUTS).replace(GAP, b" \xff ") + b" \xff").split()


class Counter:
    """Counts the phrases of one language over a bounded number of words.

    Word numbers stand for the words; 0 is the gap between pieces.
    """

    def __init__(self) -> None:
        # Numbers come from a counter, not from the dict's own length: that would tie the dict to itself,
        # and a task would keep the words of every block it has counted.
        self.numbers: dict[bytes, int] = defaultdict(itertools.count(1).__next__, {GAP: 0})
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        """Take in a text; returns its number of words and gaps."""
        words = split_words(text)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        return len(words)

    def phrases(self, lengths: range, frequent: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Distinct phrases of each length and their counts; the empty phrase stands before every word.

        With ``frequent``, only phrases whose pairs of words are all in that filter.
        """
        words = np.concatenate([*self.texts, np.zeros(LONGEST, np.int64)])
        vocabulary = pa.array(list(self.numbers), pa.binary())
        goes_on = words > 0       # whether a phrase that holds the word before holds this one too
        if frequent is not None:
            marks = np.array([xxhash.xxh64_intdigest(w, SEED) for w in self.numbers], np.uint64)[words]
            slots = pair_slots(marks[:-1], marks[1:])
            goes_on[1:] &= frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
        starts = np.flatnonzero(words)
        for length in range(lengths.stop):
            if length > 1:
                starts = starts[goes_on[starts + length - 1]]
            if length not in lengths:
                continue
            code, size = np.zeros(len(starts), np.int64), 1
            for k in range(length):
                if size > (1 << 62) // len(self.numbers):
                    distinct, code = np.unique(code, return_inverse=True)
                    size = len(distinct)
                code, size = code * len(self.numbers) + words[starts + k], size * len(self.numbers)
            _, first, counts = np.unique(code, return_index=True, return_counts=True)
            parts = [vocabulary.take(pa.array(words[starts[first] + k])) for k in range(length)]
            joined = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(first), pa.binary())
            yield length, joined.cast(pa.string()), counts


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's bit for each pair of word hashes."""
    return ((first << np.uint64(1) ^ second) & np.uint64(SLOTS - 1)).astype(np.int64)


def frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every pair of ``phrase`` and, by chance, a few others."""
    word = [F.xxhash64(F.substring_index("phrase", " ", side)) for side in (1, -1)]
    slot = F.shiftleft(word[0], 1).bitwiseXOR(word[1]).bitwiseAND(SLOTS - 1)
    marked = (pairs.select(F.shiftright(slot, 5).cast("int").alias("at"), F.expr("1L").alias("one"), slot.alias("slot"))
              .groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, cast(slot & 31 as int))")).alias("bits")).toArrow())
    filter_ = np.zeros(SLOTS >> 5, "<u4")
    filter_[marked["at"].to_numpy()] = marked["bits"].to_numpy()
    return filter_.view(np.uint8)


def count_phrases(docs: DataFrame, lengths: range, frequent: np.ndarray | None = None) -> DataFrame:
    """Occurrences of every phrase of the given lengths: ``lang``, ``phrase``, ``size``, ``a``.

    Each task counts its texts in blocks, so a frequent phrase travels as a few rows, not one for each occurrence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counter in counters.items():
                for size, phrases, counts in counter.phrases(lengths, frequent):
                    for at in range(0, len(counts), ROWS):
                        part = counts[at:at + ROWS]
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(part)), phrases[at:at + ROWS],
                             pa.repeat(pa.scalar(size, pa.int32()), len(part)), pa.array(part)],
                            names=["lang", "phrase", "size", "a"])
            counters.clear()

        size = 0
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS)):
            for lang, text in zip(part["lang"].to_pylist(), utf8(part["text"])):
                size += counters[lang].add(text)
                if size >= BLOCK:
                    yield from counted()
                    size = 0
        yield from counted()

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
            .mapInArrow(run, "lang string, phrase string, size int, a bigint")
            .groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, share: int = SHARE) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words belong together.

    Upper-case A-Z count as lower case; phrases don't cross the marks ``.,;:!?`` or line ends. A phrase that occurs
    ``a`` times, ``least`` at least, is cut where that gives the lowest score, ``2000000 * a / (l + r)``
    rounded down, with ``l`` and ``r`` the counts of its two parts. A phrase goes if a longer one
    around it has ``share`` per cent of its occurrences. Returns ``lang`` (``und`` for null), ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, best first; ties go to the more
    frequent phrase, then to the first in order of bytes.

    Null and empty texts hold no words; repeated rows count each time. Languages without such a phrase give no rows.
    """
    short = stored(count_phrases(docs, range(3)).where((F.col("a") >= least) | (F.col("size") == 0)), "short-phrases")
    # Every pair within a frequent phrase is frequent, so longer ones are looked for among frequent pairs only.
    longer = count_phrases(docs, range(3, LONGEST + 1), frequent_pairs(short.where("size = 2")))
    counts = short.unionByName(stored(longer.where(F.col("a") >= least), "long-phrases"))
    cuts = (counts.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                    F.expr("substring_index(phrase, ' ', k - size)").alias("rest")))
    # Two lockstep merges of sorted streams: by what phrases start with, then by what they end with.
    for part, count in (("first", "l"), ("rest", "r")):
        parts = counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))
        cuts = cuts.join(parts.hint("merge"), ["lang", part])
    cuts = stored(cuts, "cut-phrases")
    # Looking at extensions by one word is enough: whatever replaces a phrase holds one that does so too.
    replaced = [cuts.where((F.col("size") > 2) & (F.col("k") == at) & (_exact("a") * 100 >= _exact(count) * share))
                .select("lang", F.col(part).alias("phrase"))
                for part, count, at in (("first", "l", F.col("size") - 1), ("rest", "r", F.lit(1)))]
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut"))
            .join(replaced[0].unionByName(replaced[1]).hint("merge"), ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "cut.*"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = short.where("size = 0").select("lang", F.col("a").alias("n"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _exact(count: str) -> Column:
    """A count whose products may pass 64 bits."""
    return F.col(count).cast("decimal(20, 0)")

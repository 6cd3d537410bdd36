"""Benchmark items leaked into training documents, found with BM25 and checked word by word.

The benchmark is an inverted index whose postings are cut into blocks of items,
each with the highest score a word can add in it. Every passage of every document
is a query. A block is only scored if its highest scores could reach the threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import utf8

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4           # items that share highest scores
INDEX_ITEMS = 4_096       # items indexed at a time; more take further scans of the documents
SHARE = 0.65              # of an item's score for itself that a passage must reach
SHINGLE, OVERLAP = 5, 0.8  # words in a shingle, and share of shingles that must occur

# Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def shingles(words: list) -> set[tuple]:
    size = min(SHINGLE, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is its own answer."""
    parts = [p for p in re.split(r"(?<=[.?!])\s+", text.strip()) if p]
    return " ".join(parts[:-1] or parts), (parts or [""])[-1]


class Index:
    """Inverted index of benchmark items with the highest score per word and block."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        texts = [(i, words_of(t.encode()), question_and_answer(t)) for i, t in items]
        texts = [x for x in texts if x[1]]
        self.longest = max((len(w) for _, w, _ in texts), default=1)
        holders = Counter(w for _, words, _ in texts for w in set(words))
        # Items that share their most widespread words and their length share a block, which keeps its scores tight.
        texts.sort(key=lambda x: (sorted(set(x[1]), key=lambda w: (-holders[w], w))[:1], len(x[1])))
        counts = [Counter(w) for _, w, _ in texts]
        self.ids = [i for i, _, _ in texts]
        self.parts = [tuple(shingles(words_of(p.encode())) for p in qa) for _, _, qa in texts]
        self.term = {w: i for i, w in enumerate(sorted(holders))}
        average = sum(len(w) for _, w, _ in texts) / max(len(texts), 1)
        blocks = -(-len(texts) // BLOCK_ITEMS) or 1
        self.highest = np.zeros((len(self.term) + 1, blocks), np.float32)
        self.postings: list[dict[int, np.ndarray]] = [{} for _ in range(blocks)]
        self.needed = np.full(blocks * BLOCK_ITEMS, np.inf, np.float32)
        for at, count in enumerate(counts):
            length = K1 * (1 - B + B * len(texts[at][1]) / average)
            for word, n in count.items():
                idf = np.log(1 + (len(texts) - holders[word] + 0.5) / (holders[word] + 0.5))
                score = idf * n * (K1 + 1) / (n + length)
                key = (self.term[word], at // BLOCK_ITEMS)
                self.postings[key[1]].setdefault(key[0], np.zeros(BLOCK_ITEMS, np.float32))[at % BLOCK_ITEMS] = score
                self.highest[key] = max(self.highest[key], score)
                self.needed[at] = score + (0 if np.isinf(self.needed[at]) else self.needed[at])
        self.needed *= SHARE
        self.telling, needed = self._telling(holders)
        self.least = needed.reshape(blocks, BLOCK_ITEMS).min(1)

    def _telling(self, holders: Counter) -> tuple[dict[bytes, int], np.ndarray]:
        """The words worth looking up in every passage, and the score each item needs from them alone.

        The most widespread words are granted to every passage in full, as long
        as each item still needs a quarter of its threshold from other words.
        """
        needed, telling = self.needed.copy(), dict(self.term)
        for word, _ in sorted(holders.items(), key=lambda x: (-x[1], x[0])):
            term, rest = self.term[word], needed.copy()
            for block in np.flatnonzero(self.highest[term]).tolist():
                rest[block * BLOCK_ITEMS:(block + 1) * BLOCK_ITEMS] -= self.postings[block][term]
            if (rest < 0.25 * self.needed).any():
                break
            needed = rest
            del telling[word]
        return telling, needed

    def search(self, text: bytes) -> list[tuple[int, float, float, float, int]]:
        """Leaked items of a document: id, score, shares of question and answer found, first word of the passage.

        Passages are twice as long as the longest item and start every such
        length, so each item lies whole in one of them.
        """
        words, step, none = words_of(text), self.longest, len(self.term)
        terms = np.fromiter(map(self.telling.get, words, [none] * len(words)), np.int64, len(words))
        known = np.flatnonzero(terms < none)
        if not len(known):
            return []
        # A word counts once in each half of a passage.
        halves, once = np.divmod(np.unique(known // step * none + terms[known]), none)
        firsts = np.flatnonzero(np.diff(halves, prepend=-1))
        bounds = np.zeros((-(-len(words) // step) + 1, self.highest.shape[1]), np.float32)
        bounds[halves[firsts]] = np.add.reduceat(self.highest[once], firsts)
        bounds[:-1] += bounds[1:].copy()
        found: dict[int, tuple] = {}
        for passage, block in np.argwhere(bounds >= self.least - 1e-3).tolist():
            start = passage * step
            distinct = {self.term[w] for w in words[start:start + 2 * step] if w in self.term}
            postings = self.postings[block]
            held = distinct & postings.keys()
            scores = np.sum([postings[t] for t in held], 0) if held else np.zeros(BLOCK_ITEMS)
            first = block * BLOCK_ITEMS
            hits = np.flatnonzero(scores >= self.needed[first:first + BLOCK_ITEMS])
            if not len(hits):
                continue
            there = shingles(words[start:start + 2 * step])
            for at in hits.tolist():
                question, answer = (self._share(p, there, words, start) for p in self.parts[first + at])
                if min(question, answer) >= OVERLAP and found.get(first + at, (0, 0.0))[1] < scores[at]:
                    found[first + at] = (self.ids[first + at], float(scores[at]), question, answer, start)
        return list(found.values())

    def _share(self, part: set, there: set, words: list, start: int) -> float:
        """Share of a part's shingles in the passage; parts shorter than a shingle are looked up at their length."""
        size = len(next(iter(part), ()))
        if size == SHINGLE:
            return len(part & there) / len(part)
        passage = words[start:start + 2 * self.longest]
        return float(any(tuple(passage[i:i + size]) in part for i in range(len(passage) - size + 1)))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item.

    Returns ``doc_id``, ``item_id``, ``score`` (BM25), ``question_overlap``, ``answer_overlap``
    (shares of their five-word shingles, 0.8 or more) and ``start_word`` of the passage. Clean
    documents give no row; a repeated row of ``docs`` repeats its rows. Null and
    empty texts on either side match nothing; equal items are all reported.

    The benchmark is the query set: it is indexed in blocks of a fixed number of
    items, each sent to the tasks, and every block sees every document.
    """
    return reduce(DataFrame.unionByName, [_scan(docs, part) for part in _parts(benchmark)])


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, at least one block."""
    rows = benchmark.where("text is not null").select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")).toLocalIterator()
    part = [tuple(r) for r in islice(rows, INDEX_ITEMS)]
    yield part
    while part := [tuple(r) for r in islice(rows, INDEX_ITEMS)]:
        yield part


def _scan(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    index = Index(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at, *hit) for at, text in enumerate(utf8(batch["text"])) for hit in index.search(text)]
            at, item, score, question, answer, start = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(score, pa.float64()), pa.array(question, pa.float64()), pa.array(answer, pa.float64()),
                 pa.array(start, pa.int64())],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "start_word"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, "
             "start_word bigint"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay as they are."""
    for part in _parts(benchmark):
        index = Index(part)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.search(t) for t in utf8(batch["text"])], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs

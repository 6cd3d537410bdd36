"""Byte-level BPE encoding and decoding of whole documents.

The corpus' frequent words are merged once and compiled into a lexicon that all
workers share; only words outside it are merged where they occur. Both ways
give the same ids, so the lexicon decides the speed, never the result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.lexicon import Lexicon, compile_lexicon
from tallyflow.llm.tables import share_file, slices, stored

# The published split pattern of byte-level BPE: words with one leading space, numbers, marks, spaces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEXICON_WORDS = 65_536
CACHED_WORDS = 300_000
NO_RANK = 1 << 40      # of pairs that aren't merged
BLOCK = 2_000_000      # characters encoded at a time


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary's files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Merges, token bytes and special tokens of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        letters = byte_letters()
        back = {letter: b for b, letter in letters.items()}
        ids = data["model"]["vocab"]
        self.single = [ids[letters[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))
        # The same merges as sorted arrays: pair, rank; and the new id by rank.
        pairs = np.array([(a << 32 | b, rank, new) for (a, b), (rank, new) in self.merges.items()], np.int64).reshape(-1, 3)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0])].T[:2]
        self.merged = np.zeros(len(data["model"]["merges"]), np.int64)
        self.merged[pairs[:, 1]] = pairs[:, 2]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max(*ids.values(), *self.special.values(), 0) + 1
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = (token.encode() if token in self.special
                              else bytes(back[c] for c in token))
        for token, i in self.special.items():
            self.tokens[i] = token.encode()

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank is merged first, leftmost first."""
        ids, merges = [self.single[b] for b in word], self.merges
        if len(ids) > 100:
            return self._merge_long(ids)
        ranks = [merges.get(pair) for pair in zip(ids, ids[1:])]
        while True:
            best = min((r for r in ranks if r), default=None)
            if best is None:
                return ids
            at = ranks.index(best)
            ids[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merges.get((ids[at - 1], ids[at]))
            if at < len(ranks):
                ranks[at] = merges.get((ids[at], ids[at + 1]))

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """``merge`` of many words as little-endian unsigned 32-bit integers; short words take their steps together."""
        result = [array("I", self.merge(w)).tobytes() if len(w) > 100 or not w else b"" for w in words]
        short = [i for i, w in enumerate(words) if 0 < len(w) <= 100]
        if not short:
            return result
        ids = np.array(self.single)[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        word = np.repeat(np.arange(len(short)), [len(words[i]) for i in short])
        ranks = self._pair_ranks(ids, word, np.arange(len(ids)))
        while True:
            # One step: in every word the pair of lowest rank is merged, the leftmost if there are several.
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(ranks, starts)[word]
            at = np.flatnonzero((ranks == best) & (ranks < NO_RANK))
            if not len(at):
                break
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]]
            ids[at] = self.merged[ranks[at]]
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            ids, word, ranks = ids[left], word[left], ranks[left]
            for near in (at, at[at > 0] - 1):
                ranks[near] = self._pair_ranks(ids, word, near)
        data, ends = ids.astype("<u4").tobytes(), np.append(starts, len(ids)) * 4
        for i, a, b in zip(short, ends[:-1].tolist(), ends[1:].tolist()):
            result[i] = data[a:b]
        return result

    def _pair_ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place, ``NO_RANK`` if it isn't merged or ends the word."""
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
        known = (after > at) & (word[at] == word[after])
        if not len(self.pairs):
            return np.full(len(at), NO_RANK)
        return np.where(known & (self.pairs[found] == pairs), self.ranks[found], NO_RANK)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for very long words, in n log n steps."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] >= 0 and (found := self.merges.get((ids[a], ids[after[a]]))):
                heapq.heappush(heap, (found[0], a, ids[a], ids[after[a]], found[1]))

        for at in range(len(ids)):
            offer(at)
        while heap:
            _, a, left, right, new = heapq.heappop(heap)
            b = after[a]
            if ids[a] != left or b < 0 or ids[b] != right:
                continue
            ids[a], ids[b], after[a] = new, -1, after[b]
            if after[a] >= 0:
                before[after[a]] = a
            offer(before[a])
            offer(a)
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts with a vocabulary, a lexicon of frequent words and bounded caches.

    A single space between two other characters always starts a new word of the
    split pattern, so most texts are cut at their spaces, and only words not
    seen before go through the pattern.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.pattern = regex.compile(PATTERN)
        self.uneven = re.compile(r"\s | \s")
        self.words: dict[str, bytes] = {}     # ids of the pattern's words
        self.spaced: dict[str, bytes] = {}    # ids of what follows a space, with that space
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        known = self.lexicon.find(raw) if self.lexicon else [None] * len(raw)
        unseen = iter(self.vocabulary.merge_all([data for data, ids in zip(raw, known) if ids is None]))
        for word, ids in zip(words, known):
            self.words[word] = next(unseen) if ids is None else ids.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for part in slices(texts, BLOCK):
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            if len(self.spaced) > CACHED_WORDS:
                self.spaced.clear()
            split = [[(*self._split(run), mark) for run, mark in self._runs(t)] for t in texts[part]]
            new = set().union(*(rest for runs in split for _, rest, _ in runs)) - self.spaced.keys()
            inside = {w: self.pattern.findall(" " + w) for w in new}
            wanted = set().union(*inside.values(), *(words for runs in split for words, _, _ in runs))
            self._learn(list(wanted - self.words.keys()))
            word, spaced = self.words.__getitem__, self.spaced.__getitem__
            for w, words in inside.items():
                self.spaced[w] = b"".join(map(word, words))
            for runs in split:
                yield b"".join(b"".join(map(word, words)) + b"".join(map(spaced, rest)) + mark
                               for words, rest, mark in runs)

    def _runs(self, text: str) -> Iterator[tuple[str, bytes]]:
        """Runs of ordinary text, each with the id of the special token that ends it."""
        start = 0
        if self.special and any(s in text for s in self.vocabulary.special):
            for m in self.special.finditer(text):
                yield text[start:m.start()], array("I", [self.vocabulary.special[m[0]]]).tobytes()
                start = m.end()
        yield text[start:], b""

    def _split(self, text: str) -> tuple[list[str], list[str]]:
        """The pattern's words at the start of a text, and what follows each later space."""
        if text[-1:] == " " or text[:1] == " " or self.uneven.search(text):
            return self.pattern.findall(text), []
        head, *rest = text.split(" ")
        return self.pattern.findall(head), rest

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.tokens.__getitem__,
                            np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent white-space words of all documents: at most ``limit``, equally frequent ones all or none.

    A small table of frequencies tells from which count on words are fetched, so the
    driver gets no more words than it keeps, however many tasks counted them.
    """
    words = docs.select(F.explode(F.split(F.col("text").cast("string"), r"[ \n]")).alias("word"))
    counts = stored(words.where(F.length("word").between(1, 40)).groupBy("word").count().where("count > 1"), "word-counts")
    # Counts are grouped in steps of a sixteenth of a doubling: some hundreds of rows at any size.
    level = F.floor(F.log2("count") * 16)
    least, total = None, 0
    for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += r.words
        if total > limit:
            break
        least = r.level
    if least is None:
        return []
    return [r.word for r in counts.where(level >= least).select("word").toLocalIterator()]


def encode_documents(docs: DataFrame, definition: str, with_text: bool = False) -> DataFrame:
    """Encode and decode every text of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Returns one
    row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded
    text) and ``ids``, the encoded ids as bytes in that form; with ``with_text``
    also ``decoded``. A null text counts as empty. Special tokens written in a text
    become their own ids, as the tokenizer's library does by default.
    """
    vocabulary = Vocabulary(definition)
    first = Encoder(vocabulary)
    pieces = {piece for w in frequent_words(docs) for form in (w, " " + w) for piece in first.pattern.findall(form)}
    name = share_file(docs.sparkSession, "lexicon", compile_lexicon(
        {p.encode(): vocabulary.merge(p.encode()) for p in pieces}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(definition), Lexicon(SparkFiles.get(name)))
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            for part in slices(texts, BLOCK):
                ids = list(encoder.encode(texts[part]))
                decoded = [encoder.decode(x) for x in ids]
                columns = [batch["doc_id"][part], pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                           pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
                           pa.array(ids, pa.binary())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
                if with_text:
                    columns, names = [*columns, pa.array(decoded)], [*names, "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, kinds + ", decoded string" * with_text))

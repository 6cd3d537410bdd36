"""Passages that repeat across documents, word for word or with small edits.

Documents that share five-word seeds are compared by collinear chaining: shared
seeds that follow each other in both documents form a chain, and a chain becomes
a passage if the words between its ends align well. If they don't, it is split
where most words differ, and its parts are judged in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.repeats import covered, sliding
from tallyflow.llm.tables import free_name, stored, utf8

SEED = 5                  # words in a seed
WINDOW = 10               # of so many neighbouring seeds the one with the least hash is kept
GAP_COST = 0.04           # of a word between two seeds of a chain, on either side
MARGIN = 64               # words beyond a chain in which its ends may lie
EDIT = 3                  # words that must match to make up for an edit at a passage's end
DROP = 16                 # how far a passage's score may fall before its end is settled
PART = 12                 # words a chain needs to count
SIMILARITY = 0.8          # share of words that must align
WORDS = 45                # words in the shortest passage reported
BATCH = 500               # documents whose words or links are unpacked at once


def seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of a text's seeds.

    Any two texts that share ``SEED + WINDOW - 1`` words in a row share a kept seed there.
    """
    words = text.lower().split()
    if len(words) < SEED:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    value = hashes[SEED - 1:].copy()
    for k in range(SEED - 1):
        value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:k + len(value)]
    value *= np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(31)
    width = min(WINDOW, len(value))
    least = sliding(value, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    kept = np.flatnonzero(value == sliding(padded, width, np.maximum))
    return value[kept], kept


def chains(here: np.ndarray, there: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    """Chains of seeds shared by two documents, each a list of runs (start, end, start there, end there) in words.

    Seeds on one diagonal are joined first. Then each run looks for the best
    chain that ends before it in both documents; a Fenwick tree over the other
    document's places keeps the best score of every prefix.
    """
    if len(here) == 1:
        return [[(int(here[0]), int(here[0]) + SEED, int(there[0]), int(there[0]) + SEED)]]
    order = np.lexsort((there, here, here - there))
    here, there = here[order], there[order]
    near = (np.diff(here - there) == 0) & (np.diff(here) <= SEED + WINDOW)
    first = np.flatnonzero(np.concatenate(([True], ~near)))
    last = np.append(first[1:], len(here)) - 1
    order = np.argsort(here[first], kind="stable")
    first, last = first[order], last[order]
    runs = list(zip(here[first].tolist(), (here[last] + SEED).tolist(),
                    there[first].tolist(), (there[last] + SEED).tolist()))
    if len(runs) == 1:
        return [runs]
    places = {p: i + 1 for i, p in enumerate(sorted({r[3] for r in runs}))}
    starts = np.searchsorted(sorted(places), [r[2] for r in runs], "right").tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(places) + 1)
    scores, before, waiting = [0.0] * len(runs), [-1] * len(runs), sorted(range(len(runs)), key=lambda i: runs[i][1])
    ended = 0
    for i, (a, b, c, d) in enumerate(runs):
        while ended < len(runs) and runs[waiting[ended]][1] <= a:
            j = waiting[ended]
            value, at = (scores[j] + GAP_COST * (runs[j][1] + runs[j][3]), j), places[runs[j][3]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            ended += 1
        best, at = (-np.inf, -1), starts[i]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + c)
        scores[i], before[i] = (b - a) + max(gain, 0.0), best[1] if gain > 0 else -1
    out, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: -scores[i]):
        if i in used:
            continue
        at, chain = i, [runs[i]]
        used.add(i)
        while before[at] >= 0 and before[at] not in used:
            at = before[at]
            used.add(at)
            chain.append(runs[at])
        out.append(chain[::-1])
    return out


def together(found: list[list[tuple[int, int, int, int]]]) -> list[list[list[tuple[int, int, int, int]]]]:
    """Chains of two documents in groups whose surroundings overlap, in both documents.

    A stretch that repeats one word gives a chain for every word. As a group they need
    the words around them once, and never more words than they would need one by one.
    """
    out, waiting = [], [(found, 2, False)]
    while waiting:
        some, side, whole = waiting.pop()
        parts, end = [], -np.inf
        for chain in sorted(some, key=lambda c: c[0][side]):
            if chain[0][side] > end + 2 * MARGIN:
                parts.append([])
            parts[-1].append(chain)
            end = max(end, chain[-1][side + 1])
        if whole and len(parts) == 1:
            out += parts
        else:
            waiting += [(part, 2 - side, len(parts) == 1) for part in parts]
    return out


def extend(a: list, b: list) -> tuple[int, int]:
    """How many first words of two lists belong together: those with the best score.

    Equal words gain one each, an edit costs ``EDIT``. For each number of edits the
    furthest place on every diagonal is kept, until all have fallen ``DROP`` below the best.
    """
    x = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b)))
    # More than two equal words for each edit means three in a row somewhere.
    if set(zip(a[x:], a[x + 1:], a[x + 2:])).isdisjoint(zip(b[x:], b[x + 1:], b[x + 2:])):
        return x, x
    best, found, edits, front = 0.0, (0, 0), 0, {0: x}
    while front:
        reached = {}
        for k, x in front.items():
            y = x - k
            while x < len(a) and y < len(b) and a[x] == b[y]:
                x, y = x + 1, y + 1
            score = (x + y) / 2 - EDIT * edits
            if score > best:
                best, found = score, (x, y)
            if score > best - DROP:
                reached[k] = x
        edits, front = edits + 1, {}
        for k, x in reached.items():
            for side, to in ((k, x + 1), (k + 1, x + 1), (k - 1, x)):
                if to <= len(a) and to - side <= len(b) and to > front.get(side, -1):
                    front[side] = to
    return found


def aligned(a: list, b: list) -> int:
    """Length of the longest common subsequence of two word lists, a row of bits at a time."""
    if a == b:
        return len(a)
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def alike(runs: list[tuple[int, int, int, int]], a: list, b: list) -> list[tuple[int, int, float]]:
    """Parts (start, end, similarity) of a chain that align well, with the words that match beyond their ends.

    A part that doesn't align is split where most words differ.
    """
    equal: list[tuple[int, int, int, int]] = []         # stretches without an edit
    for x, y, u, v in runs:
        edits = [i for i, (p, q) in enumerate(zip(a[x:y], b[u:v])) if p != q] if a[x:y] != b[u:v] else []
        for i, j in zip([-1, *edits], [*edits, y - x]):
            if j > i + 1:
                equal.append((x + i + 1, x + j, u + i + 1, u + j))
    gaps = [(p[1], q[0], p[3], q[2]) for p, q in zip(equal, equal[1:])]
    same = [aligned(a[x:y], b[u:v]) if x < y and u < v else 0 for x, y, u, v in gaps]
    differ = np.array([max(y - x, v - u) - n for (x, y, u, v), n in zip(gaps, same)], np.int64)
    matched = np.cumsum([0] + [e[1] - e[0] + n for e, n in zip(equal, [*same, 0])])
    before: dict[int, tuple[int, int, int]] = {}
    behind: dict[int, tuple[int, int, int]] = {}
    out, waiting = [], [(0, len(equal) - 1)] if equal else []
    while waiting:
        i, j = waiting.pop()
        (x, _, u, _), (_, y, _, v) = equal[i], equal[j]
        if i not in before:
            own, other = a[max(x - MARGIN, 0):x][::-1], b[max(u - MARGIN, 0):u][::-1]
            m, n = extend(own, other)
            before[i] = m, n, aligned(own[:m], other[:n])
        if j not in behind:
            own, other = a[y:y + MARGIN], b[v:v + MARGIN]
            m, n = extend(own, other)
            behind[j] = m, n, aligned(own[:m], other[:n])
        (m, n, more), (k, l, most) = before[i], behind[j]
        size = max(y - x + m + k, v - u + n + l)
        total = int(matched[j + 1] - matched[i]) - (same[j] if j < len(same) else 0) + more + most
        if total >= SIMILARITY * size:
            if y - x + m + k >= PART:
                out.append((x - m, y + k, total / size))
        elif i < j:
            cut = i + int(np.argmax(differ[i:j]))
            waiting += [(i, cut), (cut + 1, j)]
    return out


def joined(parts: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Parts (start, end, similarity) that overlap made one, with the least similarity among them."""
    if len(parts) < 2:
        return parts
    return [(a, b, min(share for start, _, share in parts if a <= start < b))
            for a, b in covered(np.array([part[:2] for part in parts], np.int64)).tolist()]


def repeated_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Passages of each document that an earlier document holds too.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``start_word``, ``n_words``,
    ``first_doc_id`` (the smallest id among the documents it was found in) and
    ``similarity``; ``first_doc_id < doc_id`` always, so the first copy of a passage is
    never reported and may stay. Rows with equal ids are one document; rows
    without an id, text or shared words give nothing.

    Every seed is linked to the first document that holds it, not to all of
    them: a passage in a thousand documents gives a thousand links. A passage
    pieced together from several earlier documents is joined again from the
    parts found in each.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds(t) for t in utf8(batch["text"])]
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[0] for x in found]).view(np.int64)), batch["doc_id"].take(rows),
                     pa.array(np.concatenate([x[1] for x in found]).astype(np.int32))], names=["seed", "doc_id", "at"])

    sown = stored(docs.mapInArrow(sow, "seed bigint, doc_id bigint, at int"), "seeds")
    firsts = (sown.groupBy("seed").agg(F.max("doc_id").alias("high"), F.min(F.struct("doc_id", "at")).alias("first"))
              .where("first.doc_id < high").select("seed", F.col("first.doc_id").alias("there"), F.col("first.at").alias("at_there")))
    # Stored, so that the join below deals both sides anew and can split a seed that a third of the documents hold.
    firsts = stored(firsts, "first-seeds")
    links = (sown.join(firsts, "seed").where("there < doc_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("at", "there", "at_there")).alias("links")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BATCH) for b in batches for i in range(0, len(b), BATCH)):
            out = []
            ids, offsets, flat = batch["doc_id"].to_pylist(), batch["links"].offsets.to_numpy(), batch["links"].values
            at, there, at_there = (flat.field(k).to_numpy() for k in range(3))
            for doc_id, a, b in zip(ids, offsets[:-1], offsets[1:]):
                order = np.lexsort((at[a:b], there[a:b])) + a
                for own in np.split(order, np.flatnonzero(np.diff(there[order])) + 1):
                    other = int(there[own[0]])
                    out += [(doc_id, min(c[0][0] for c in group), max(c[-1][1] for c in group),
                             other, min(c[0][2] for c in group), max(c[-1][3] for c in group),
                             [place for runs in group for run in runs for place in run], [len(runs) for runs in group])
                            for group in together(chains(at[own], at_there[own]))]
            columns = list(zip(*out)) or [()] * 8
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), *(pa.array(c, pa.list_(pa.int32())) for c in columns[6:])],
                names=["doc_id", "a", "b", "there", "c", "d", "runs", "sizes"])

    chained = stored(links.mapInArrow(
        chain, "doc_id bigint, a bigint, b bigint, there bigint, c bigint, d bigint, runs array<int>, sizes array<int>"),
        "chains")
    # Every text travels once, as two bytes of each word's hash, with the spans of it that are wanted.
    wanted = (chained.select("doc_id", "a", "b").union(chained.select("there", "c", "d"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("a", "b")).alias("spans")))

    def short(text: bytes) -> bytes:
        words = text.lower().split()
        return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).astype("<u2").tobytes()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(short, utf8(part["text"])), pa.binary())], names=["doc_id", "words"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["words"]):
                whole, spans = text.as_py(), batch["spans"][row].values
                a, b = spans.field(0), spans.field(1)
                words = [whole[2 * max(x - MARGIN, 0):2 * (y + MARGIN)] for x, y in zip(a.to_pylist(), b.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch["doc_id"][row], len(words)), a, b, pa.array(words, pa.binary())],
                    names=["doc_id", "a", "b", "words"])

    pieces = stored(docs.mapInArrow(shorten, "doc_id bigint, words binary").join(wanted, "doc_id")
                    .select("doc_id", "spans", "words").mapInArrow(
                        cut, "doc_id bigint, a bigint, b bigint, words binary"), "pieces")
    pairs = (chained.join(pieces, ["doc_id", "a", "b"])
             .join(pieces.select(F.col("doc_id").alias("there"), F.col("a").alias("c"), F.col("b").alias("d"),
                                 F.col("words").alias("others")), ["there", "c", "d"])
             .select("doc_id", "a", "there", "c", "runs", "sizes", "words", "others"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            numbers = (batch[c].to_pylist() for c in ("doc_id", "a", "there", "c"))
            columns = (batch[c] for c in ("runs", "sizes", "words", "others"))
            for doc_id, a, there, c, places, sizes, own, others in zip(*numbers, *columns):
                own, others = (np.frombuffer(w.as_buffer(), "<u2").tolist() for w in (own, others))
                x, u = max(a - MARGIN, 0), max(c - MARGIN, 0)      # where the pieces start
                runs = (places.values.to_numpy().reshape(-1, 4) - (x, x, u, u)).tolist()
                ends = np.cumsum(sizes.values.to_numpy()).tolist()
                found = [part for i, j in zip([0, *ends], ends) for part in alike(runs[i:j], own, others)]
                out += [(doc_id, x + start, x + end, there, share) for start, end, share in joined(found)]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.float64())],
                names=["doc_id", "start", "end", "there", "similarity"])

    parts = pairs.mapInArrow(align, "doc_id bigint, start bigint, end bigint, there bigint, similarity double")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["parts"].to_pylist()):
                spans = np.array([(p["start"], p["end"]) for p in found], np.int64)
                for a, b in covered(spans).tolist():
                    if b - a >= words:
                        inside = [p for p in found if a <= p["start"] < b]
                        out.append((doc_id, a, b - a, min(p["there"] for p in inside),
                                    min(p["similarity"] for p in inside)))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.float64())],
                names=["doc_id", "start_word", "n_words", "first_doc_id", "similarity"])

    return (parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "there", "similarity")).alias("parts"))
            .mapInArrow(join, "doc_id bigint, start_word bigint, n_words bigint, first_doc_id bigint, similarity double"))


def drop_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with each repeated passage cut from all documents but the first that holds it.

    Other columns stay as they are, ``n_chars`` is counted anew if there is one.
    The white space before a passage goes with it. A document whose whole
    text is repeated stays with an empty text.
    """
    name = free_name(docs, "spans")
    spans = (repeated_passages(docs, words).groupBy("doc_id")
             .agg(F.collect_set(F.struct("start_word", "n_words")).alias(name)))
    joined = docs.join(spans, "doc_id", "left")
    # Words and the white space before each, so that the rest of a text stays as it was.
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    kept = F.concat_ws("", F.filter(pieces, lambda w, i: ~F.exists(
        name, lambda s: (i >= s["start_word"]) & (i < s["start_word"] + s["n_words"]))))
    whole = F.col(name).isNull()
    joined = joined.withColumn("text", F.when(whole, F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(
            F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return joined.select(*docs.columns)

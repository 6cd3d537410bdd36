"""Collocations against plain counting over all texts. All texts are made up for the tests."""

from __future__ import annotations

import gc
import random
import re
from collections import Counter, defaultdict

from tallyflow.llm import collocations as phrases
from tallyflow.llm.collocations import collocations


def plain(rows, top, least, share):
    counts, result = defaultdict(Counter), {}
    words_of = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        replaced = {q[i:j] for q in candidates for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                    if j - i < len(q) and 100 * f[q] >= share * f[q[i:j]]}
        found = []
        for p in set(candidates) - replaced:
            cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-cut[0], -f[p], " ".join(p).encode(), f[p[:cut[1]]], f[p[cut[1]:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, words_of[lang], -score)
    return result


def found(spark, rows, *options):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS size", "'x' AS phrase", "2 AS a")
    got = collocations(docs.repartition(3), *options).collect()
    result = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got}
    assert len(result) == len(got)
    return result


def test_equals_plain_counting(spark):
    rng = random.Random(4)
    vocabulary = ["The", "the", "of", "é", "日本", "new\xa0york", "x\x01", "san", "Francisco", "#", "in", "a"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "!?"]
    rows = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(60)):
            word = rng.choice(vocabulary)
            parts += ["san Francisco bay area" if word == "san" and rng.random() < 0.9 else word, rng.choice(marks)]
        rows.append(("".join(parts), rng.choice(("en", "de", None))))
    rows += [(None, "en"), ("", "fr"), ("once only", "fr"), ("ha " * 3000, "es"), rows[0], rows[0]]
    for options in ((2000, 30, 80), (7, 5, 50), (50, 30, 100)):
        wanted = plain(rows, *options)
        assert {lang for lang, _ in wanted} == {"en", "de", "und", "es"}
        assert found(spark, rows, *options) == wanted


def test_no_texts(spark):
    assert found(spark, []) == {}
    assert found(spark, [(None, None), ("", "en")]) == {}


def test_counted_blocks_are_let_go():
    gc.disable()
    try:
        counter = phrases.Counter()
        assert counter.add(b"one two, one") == 5
        assert [c.tolist() for _, _, c in counter.phrases(range(1, 3), None)] == [[2, 1], [1]]
        del counter
        assert not [o for o in gc.get_objects() if isinstance(o, defaultdict) and o.get(b"two")]
    finally:
        gc.enable()

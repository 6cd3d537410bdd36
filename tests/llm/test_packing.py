"""Packing against the tokenizers library and the rules of a gapless packing. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyflow.llm.packing import Plan, TokenIds, fillings, pack_documents, repeats
from tallyflow.llm.queries import tokenizer


@pytest.fixture(scope="module")
def definition():
    return tokenizer()


def test_fillings_are_all_pairs_and_triples():
    for window in range(1, 30):
        lengths = range(1, window)
        wanted = [(0, *c) for c in combinations_with_replacement(lengths, 2) if sum(c) == window]
        wanted += [c for c in combinations_with_replacement(lengths, 3) if sum(c) == window]
        assert sorted(map(tuple, fillings(window).tolist())) == sorted(wanted)


def test_least_squares_meets_a_histogram_made_of_combinations():
    combos = fillings(16)
    made = np.random.default_rng(5).integers(0, 50, len(combos))
    histogram = sum(np.bincount(c, made, 16) for c in combos.T)
    histogram[0] = 0
    times = repeats(histogram, combos, 2000)
    met = sum(np.bincount(c, times, 16) for c in combos.T)
    assert (times >= 0).all()
    assert np.abs(met[1:] - histogram[1:]).max() < 1


@pytest.mark.parametrize("window", [1, 2, 7, 64])
def test_a_plan_fills_every_sequence(window):
    rng = random.Random(window)
    for lengths in ([], [window - 1] * 9, [rng.randrange(window) for _ in range(300)]):
        histogram = np.bincount(np.array(lengths, int), minlength=window)
        plan, cells, ranks = Plan(histogram, np.zeros(window, int)), defaultdict(list), Counter()
        for length in lengths:
            parts = list(plan.place(length, ranks[length]))
            ranks[length] += 1
            assert sum(p[0] for p in parts) == length
            for taken, sequence, offset in parts:
                cells[sequence] += range(offset, offset + taken)
        assert all(sorted(c) == list(range(len(c))) for c in cells.values())
        assert sorted(cells) == list(range(len(cells)))
        short = [len(c) for c in cells.values() if len(c) != window]
        assert len(set(short)) == len(short) and all(n.bit_count() == 1 for n in short)


def test_token_ids_equal_the_library(definition):
    library, tokens, rng = Tokenizer.from_str(definition), TokenIds(definition), random.Random(3)
    pools = ["abcdefghij", "aeiou tn'sl", "  \n\t\r.", "0123456789.,", "äöüßé日本語 ", "‍😀🏽́a\x00\xa0"]
    texts = ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    for text in [*texts, "", "z" * 50_000, " " * 300_000 + "a", "a<|endoftext|>b <|endoftext|>"]:
        assert tokens.of(text) == library.encode(text, add_special_tokens=False).ids
    assert tokens.fast is not None


def test_every_id_lies_in_one_piece(spark, definition):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(("one", "more", "words", "and", "others")) for _ in range(rng.choice((3, 40, 900, 5000))))
             for _ in range(150)]
    rows = [*enumerate([*texts, None, "", "x" * 20_000]), (None, "no id"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS rest", "1 AS ids")
    got = pack_documents(docs.repartition(5), definition, 256).collect()
    library, sequences, found = Tokenizer.from_str(definition), defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = Counter()
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        sizes[end] += 1
    assert all(n == 256 or n.bit_count() == 1 and count == 1 for n, count in sizes.items())
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        parts = sorted(found[doc_id])
        copies = 2 if doc_id == 3 else 1
        assert sum(len(p) for _, p, _ in parts) == copies * len(ids)
        assert all(ids[4 * start:4 * start + len(p)] == p and 4 * n == len(ids) for start, p, n in parts)


def test_no_documents(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), definition).collect() == []

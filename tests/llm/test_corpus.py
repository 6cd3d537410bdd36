"""Corpus operators against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
import xxhash

from tallyflow.llm import (bpe, decontamination, licenses, page_text, passages, quality_rules, quality_votes,
                           repeats, simhash, toxicity)
from tallyflow.llm.components import connected_components
from tallyflow.llm.lexicon import Lexicon, compile_lexicon

SCHEMA = "doc_id bigint, text string, fp string, n_chars bigint"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ru", "te", "so")) for _ in range(rng.randint(1, 4)))
                    for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edits, shared passages, nulls, empty and very long texts, and a column with a clashing name."""
    shared, base = prose(1, 70), prose(2, 200)
    words = base.split()
    texts = [base, base, " ".join(words[:90] + ["edited"] + words[91:]), prose(3, 50) + " " + shared,
             shared + " " + prose(4, 50), prose(5, 80), "", None, "x", "a a a a a a a a a a a a", "z" * 5000,
             prose(6, 20_000), "Ünï  cödé\n\nline\nline\n # % |", prose(5, 80)]
    rows = [(i, t, "own", 0 if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(7, 30), None, None)], SCHEMA)


def test_near_duplicates_equal_pairwise_search(docs):
    got = simhash.near_duplicates(docs).collect()
    texts = docs.select("doc_id", "text").collect()
    assert len(got) == len(texts)
    marks = {r.doc_id: simhash.fingerprint((r.text or "").encode()) for r in texts}
    group = {i: i for i in marks if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for row in got:
        assert row.fingerprint == f"{marks[row.doc_id]:016x}"
        if row.doc_id is not None:
            assert row.component_id == group[row.doc_id]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in ("a b c", "b c d")]
    want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > 2)
    assert simhash.fingerprint(b" A  b\tC d\n") == want
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest("a b", seed=42)
    assert simhash.fingerprint(b" \n") == 0


def test_points_within_reach_share_a_leaf():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 1500, np.uint64)
    near = centres ^ (np.uint64(1) << rng.integers(0, 63, 1500).astype(np.uint64))
    points = np.unique(np.concatenate((centres, near)))
    tree = simhash.Tree(points[::3], simhash.HALVES[0], 1, 16)
    rows, leaves = tree.leaves(points)
    held = {}
    for row, leaf in zip(rows.tolist(), leaves.tolist()):
        held.setdefault(int(points[row]), set()).add(leaf)
    assert len(set(leaves.tolist())) > 8
    for a, b in zip(centres.tolist(), near.tolist()):
        assert held[a] & held[b]


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 1 not in ids and ids.count(5) == 1 and 13 not in ids and None in ids


def test_different_texts_under_one_id_stay(spark):
    rows = [(7, prose(40, 60)), (7, prose(41, 60)), (7, prose(40, 60)), (8, prose(41, 60)), (3, prose(42, 60)), (9, prose(42, 60)),
            (9, prose(43, 60)), (None, prose(42, 60)), (None, prose(42, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS text_hash", "2 AS turn")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one(docs).collect()]
    want = [rows[0], rows[1], rows[4], rows[6], rows[7], rows[8]]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_quality_rules_equal_a_plain_count(docs):
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for row in docs.collect():
        words = (row.text or "").encode().split()
        windows = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i:i + 5]), []).append(i)
        inside = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if x.strip()]
        got = rows[row.doc_id]
        assert (got.n_words, got.n_repeat_words, got.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert got.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_stop_words_count_only_in_languages_they_are_known_for(spark):
    latin = prose(41, 60)
    other = latin.translate(str.maketrans("kalomirutes", "каломирутес"))
    rows = [(0, latin, None), (1, latin, "en"), (2, latin, "fi"), (3, other, None), (4, "12 345 " * 3 + latin, "de")]
    got = {r.doc_id: r.kept for r in quality_rules.judge(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert got == {0: False, 1: False, 2: True, 3: True, 4: False}


def test_repeated_bytes_equal_a_plain_search(docs):
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    want = []
    for row, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want.append((row.doc_id, len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.drop_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repeated_passages_are_cut_from_later_documents(docs):
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert found[1].first_doc_id == 0 and found[1].n_words == 200
    assert found[2].first_doc_id == 0 and found[2].n_words == 200        # one edited word within
    assert found[4].first_doc_id == 3 and found[4].n_words >= 70
    assert set(found) == {1, 2, 4, 13}
    texts = {r.doc_id: r.text for r in passages.drop_passages(docs).collect()}
    assert texts[0] == prose(2, 200) and texts[1] == "" and texts[4].split() == prose(4, 50).split()
    assert texts[7] is None and texts[None] == prose(7, 30)


@pytest.mark.parametrize("between", [50, 400, 700])
def test_two_passages_with_other_text_between_are_both_found(spark, between):
    head, foot = prose(21, 60), prose(22, 60)
    texts = [" ".join((head, prose(seed, between), foot)) for seed in (23, 24)]
    rows = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert len(rows) == 2 and {r.doc_id for r in rows} == {1}
    for row, start in zip(sorted(rows, key=lambda r: r.start_word), (0, 60 + between)):
        assert abs(row.start_word - start) <= 3 and abs(row.n_words - 60) <= 3


def test_edited_passages_are_found(spark):
    rng, texts = random.Random(5), []
    for i in range(200):
        passage = [f"word{rng.randrange(3000)}" for _ in range(60)]
        edited = list(passage)
        for k in rng.sample(range(60), 6):
            edited[k] = "edited"
        texts += [" ".join((prose(1000 + 2 * i + k, 80), *p, prose(3000 + 2 * i + k, 80)))
                  for k, p in enumerate((passage, edited))]
    rows = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert all(r.doc_id == r.first_doc_id + 1 for r in rows)
    assert len({r.doc_id for r in rows}) >= 196


def test_stretch_of_one_word_is_compared_as_a_whole(spark):
    # Made-up text that repeats one word, 300 times in one document and 100 times in the other.
    texts = [" ".join((prose(31, 80), *["again"] * 100)), " ".join((prose(32, 20), *["again"] * 300, prose(33, 20)))]
    value, here = passages.seeds(texts[1].encode())
    own = [p for v, p in zip(value, here) if v == passages.seeds(b"again " * 5)[0][0]]
    chains = passages.chains(np.array(own), np.full(len(own), 80))
    groups = passages.together(chains)
    assert len(chains) > 250 and len(groups) == 1 and sorted(groups[0]) == sorted(chains)
    rows = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.start_word, r.n_words, r.first_doc_id) for r in rows] == [(1, 20, 300, 0)]


def test_chains_far_apart_in_either_document_stay_apart():
    near, far = [(0, 5, 0, 5)], [(100, 105, 5000, 5005)]
    assert sorted(passages.together([near, far, [(9000, 9005, 10, 15)], [(120, 125, 90, 95)]]), key=str) == sorted(
        [[near, [(120, 125, 90, 95)]], [far], [[(9000, 9005, 10, 15)]]], key=str)


def test_leaked_items_are_found_whole(spark, docs):
    items = [prose(50 + i, 30) + ". " + prose(90 + i, 8) + "." for i in range(40)]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id bigint, text string")
    texts = [(100, prose(8, 300) + " " + items[3].upper() + " " + prose(9, 40)), (101, items[4].rsplit(". ", 1)[0]),
             (102, items[5]), (103, None)]
    own = docs.unionByName(spark.createDataFrame([(*t, None, None) for t in texts], SCHEMA))
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_items(own, bench).collect()} == {(100, 3), (102, 5)}
    kept = decontamination.drop_leaks(own, bench)
    assert kept.count() == own.count() - 2 and kept.columns == own.columns


def test_licences(spark):
    rows = [(0, "first line\nReleased under the MIT License.", "MIT"), (1, "Released under the MIT", None), (2, None, None),
            (3, " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not", "Apache-2.0"),
            (4, "This work is licensed under the GNU General Public\nLicense, version 3.", "GPL-3.0")]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(frame).collect()}
    assert got == {i: [want] if want else [] for i, _, want in rows}


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
   following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution."""


def test_licences_with_names_and_expressions(spark):
    end = "may be used to endorse or promote products\nderived from this software without specific prior written permission."
    rows = [(BSD, ["BSD-2-Clause"]),
            *[(f"{BSD}\n3. Neither the name of {holder} nor the names of its contributors {end}", ["BSD-3-Clause"])
              for holder in ("the copyright holder", "Example Inc.", "the University of\n   Somewhere", "A. B. Cee & Sons, Ltd.")],
            ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", ["GPL-2.0"]),
            ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]),
            ("/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 AND ISC */", ["GPL-2.0", "ISC"]),
            ("SPDX-License-Identifier: LGPL-2.1+\nmore words", ["LGPL-2.1"]),
            ("SPDX-License-Identifier: Unheard-1.0", []), ("MIT or Apache-2.0 is a licence choice", []),
            ("This library is licensed under the MIT license.", ["MIT"]),
            ("This library is not licensed under the MIT license.", []),
            ("permission nor the names of " * 40_000, [])]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(frame).collect()}
    assert got == {i: want for i, (_, want) in enumerate(rows)}


def test_every_known_sentence_is_found(spark):
    rows = [(i, f"Some words before.\n// {text}\nand after") for i, (_, text) in enumerate(licenses.SENTENCES)]
    rows.append((len(rows), "subject to the terms of the Mozilla Public License, v. 1.1. SPDX-License-Identifier: none"))
    got = {r.doc_id: r.sentences for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(licenses.SENTENCES)} | {len(rows) - 1: []}


def test_every_known_sentence_holds_a_sign():
    assert all(any(s in text.lower() for s in licenses.SIGNS) for _, text in licenses.SENTENCES)


def test_tokens_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        rows = bpe.encode_documents(docs, file.read(), with_text=True).collect()
    library = tokenizers.Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == texts[row.doc_id]


def test_lexicon_finds_its_words_only(tmp_path):
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(sorted(set(prose(11, 900).split())))}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries))
    words = [*entries, b"", b"kalox", b"k", "é".encode()]
    found = Lexicon(str(path)).find(words)
    assert [None if f is None else f.tolist() for f in found] == [entries.get(w) for w in words]


def test_page_text():
    page = ("<html><body><nav><a>Home</a> <a>More</a></nav><div class='ad'>Buy this now</div><article><h1>A  title</h1>"
            "<p>Some &amp; text<br>goes\non</p><div class='comments'>Nice</div></article><footer>End</footer></body></html>")
    costs = page_text.learn_costs([page] * 3)
    assert page_text.main_text(page, costs) == "A title\nSome & text goes on"
    assert page_text.main_text("", costs) == "" and page_text.main_text("<p></p>", costs) == ""


@pytest.mark.parametrize("before, after", [
    ("<div class='site has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form action='/'>", "</form>")])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_around_a_page_are_content(before, after, element):
    text = ("<h1>A title</h1><p>Some text goes on</p><h2 id='related-work'>Other work</h2><p>More text</p>"
            "<section id='social-history'><p>The past of the town and its people</p></section>")
    aside = "<div class='sidebar'>Buy this</div>"
    want = "A title\nSome text goes on\nOther work\nMore text\nThe past of the town and its people"
    for body in (f"{before}<{element}>{text}</{element}>{aside}{after}", f"<{element}>{before}{text}{after}</{element}>{aside}"):
        assert page_text.main_text(f"<html><body>{body}</body></html>", {}) == want


LONG = "The town grew along the river and its people built mills and bridges there for many years"


@pytest.mark.parametrize("body, want", [
    # All of an article belongs to it, however short its parts are.
    (f"<article><p>{LONG}</p><ul><li>Apples</li><li>Pears</li></ul></article>", f"{LONG}\nApples\nPears"),
    (f"<article><h2>Prices</h2><table><tr><td>1</td><td>2</td></tr></table><p>{LONG}</p></article>", f"Prices\n1\n2\n{LONG}"),
    (f"<article><header><h1>A title</h1></header><p>{LONG}</p></article>", f"A title\n{LONG}"),
    (f"<header><a>Home</a> <b>The Daily</b></header><div><p>{LONG}</p><p>More</p></div>", f"{LONG}\nMore"),
    (f"<div><p>{LONG}</p><p>More</p></div><div class='page-footer'><p>{LONG}</p></div>", f"{LONG}\nMore"),
    (f"<article><p>A short one</p></article><div><p>{LONG}</p></div>", "A short one"),
    ("<article><p>A <label>word</label> and <ruby>sign<rt>x</rt></ruby> inside</p></article>", "A word and signx inside"),
])
def test_whole_articles_are_extracted(body, want):
    usual = f"<html><body><nav><a>Home</a></nav><article><h1>One</h1><p>{LONG}</p></article><footer>End</footer></body></html>"
    for costs in ({}, page_text.learn_costs([usual] * 3)):
        assert page_text.main_text(f"<html><body>{body}</body></html>", costs) == want


@pytest.mark.parametrize("part", ["<", "<a ", "a <b ", "<a '", '<a b="', "<!", "<!--", "<script ", "</", "<p>", "<a href=x>"])
def test_long_broken_pages_take_little_time(part):
    start = time.process_time()
    page_text.main_text(part * (400_000 // len(part)), {})
    assert time.process_time() - start < 5


def test_pages_table(spark):
    page = f"<html><body><nav>Home</nav><article><p>{LONG}</p></article></body></html>"
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "<nav>only</nav>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS text", "1 AS n_chars")
    got = sorted(map(tuple, page_text.extract_pages(pages).collect()), key=str)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0)], key=str)
    assert page_text.extract_pages(pages.limit(0)).collect() == []


def test_long_comments_beside_an_article_are_no_content():
    page = f"<article><p>Some text</p></article><div id='comments'><p>{prose(31, 200)}</p></div>"
    assert page_text.main_text(page, {}) == "Some text"


@pytest.mark.parametrize("score, label, least", [
    (toxicity.toxic_documents, "toxic", 0.9), (quality_votes.quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, small_dir, mid_dir, score, label, least):
    root = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = score(spark.read.parquet(f"{root}/documents.parquet"), labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least


def test_long_toxic_texts_are_found(spark, mid_dir):
    root = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    long = docs.where("size(split(text, ' ')) > 500").join(labels.where("toxic = 1"), "doc_id").select("doc_id")
    rows = toxicity.toxic_documents(docs, labels).where("held_out").join(long, "doc_id").collect()
    assert sum(r.predicted for r in rows) / len(rows) >= 0.85


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, quality_rules.judge, repeats.drop_repeats, passages.repeated_passages,
    passages.drop_passages, licenses.scan_licenses, simhash.keep_one])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []


def test_models_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.score for r in quality_votes.quality_scores(docs, none).collect()} == {0.5}
    assert {r.score for r in toxicity.toxic_documents(docs, none).collect()} == {0.0}

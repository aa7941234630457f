"""Benchmark passages in documents, against a search for every window.

All texts here are invented for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from viewpulse.llm import contamination
from viewpulse.llm.contamination import Passages, Shard, SuffixArray

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
rng = random.Random(11)
VOCABULARY = [f"w{i}" for i in range(40)] + ["ñu", "漢字"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def some(n, source=VOCABULARY):
    return " ".join(rng.choices(source, k=n))


ITEMS = [("a", some(40)), ("b", some(12)), ("b", some(15)), ("short", "w1 W2, w3"), ("one", "rare"), ("none", None),
         ("none", " ,. "), (None, some(14)), ("again", some(30))]
ITEMS += [("copy", ITEMS[0][1]), ITEMS[0]]
PASSAGES = [t for _, t in ITEMS if t]
DOCS = [(i, f"{some(rng.randint(0, 40))} {rng.choice(PASSAGES).upper()}. {some(20)} {rng.choice(PASSAGES)}") for i in range(60)]
DOCS += [(100 + i, some(60, ["other", "words", "w1", "w2"])) for i in range(20)]
DOCS += [(200, None), (201, ""), (202, "rare"), (202, "rare"), (None, ITEMS[0][1]), (203, f"{some(5000)} {ITEMS[0][1]}"),
         (204, " ".join(ITEMS[0][1].split()[5:14])), (205, "x" * 30000)]


def hits(text, window=10):
    text, hit, found = words(text), set(), set()
    for item, passage in ITEMS:
        passage = words(passage)
        size = min(window, len(passage))
        windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(text) - size + 1):
            if tuple(text[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(text), hit, sorted(found - {None})


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame([(i, t, 9) for i, t in DOCS], "doc_id long, text string, n_hit int").repartition(3),
            spark.createDataFrame(ITEMS, "item_id string, text string"))


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_every_window_is_found(tables, block_words):
    got = contamination.contaminated(*tables, block_words=block_words).collect()
    assert len(got) == len(DOCS)
    for r in got:
        n, hit, items = hits(r.text)
        covered = {w for p in r.passages for w in range(p.start, p.start + p.n_words)}
        assert (r.n_words, r["_n_hit"], r.item_ids, covered, r.n_hit) == (n, len(hit), items, hit, 9)


def test_affected_documents_are_removed(tables):
    kept = contamination.decontaminated(*tables)
    assert kept.columns == tables[0].columns
    assert sorted((r.doc_id for r in kept.collect())) == sorted(i for i, t in DOCS if i is not None and not hits(t)[1])


def test_longest_matches(tables):
    got = {r.item_id: r for r in contamination.longest_matches(*tables).collect()}
    assert got["a"].n_words == 40 and got["short"].n_words == 3 and "none" not in got
    text = {i: words(t) for i, t in DOCS}
    for item, r in got.items():
        passages = [words(t)[r.item_word:r.item_word + r.n_words] for i, t in ITEMS if i == item]
        assert any(text[r.doc_id][r.doc_word:r.doc_word + r.n_words] == p for p in passages)


def test_empty_tables(spark, tables):
    docs, benchmark = tables
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0
    found = contamination.contaminated(docs, benchmark.limit(0)).collect()
    assert len(found) == len(DOCS) and all(r["_n_hit"] == 0 and r.item_ids == [] for r in found)
    assert contamination.longest_matches(docs, benchmark.limit(0)).count() == 0


def test_long_documents_go_in_overlapping_parts(monkeypatch):
    monkeypatch.setattr(contamination, "STRETCH", 25)
    passages = Passages([("a", 0, " ".join(words(ITEMS[0][1])))], 10)
    texts = [f"{some(30)} {ITEMS[0][1]} {some(9)}", "y" * 90 + " " + ITEMS[0][1]]
    shard = Shard((t.encode() for t in texts), passages)
    assert shard.n_words == [len(words(t)) for t in texts] and len(shard.parts) > 10
    (row, start, end), _ = contamination._hits(shard, passages)
    for i, text in enumerate(texts):
        found = {w for r, a, b in zip(row, start, end) if r == i for w in range(a, b)}
        text, passage = words(text), words(ITEMS[0][1])
        windows = {tuple(passage[j:j + 10]) for j in range(31)}
        assert found == {w for j in range(len(text) - 9) if tuple(text[j:j + 10]) in windows for w in range(j, j + 10)}


def test_suffixes_are_sorted():
    passages = Passages([("a", 0, " ".join(rng.choices(["p", "q"], k=300)))], 10)
    shard = Shard([" ".join(rng.choices(["p", "q", "r"], [9, 9, 1], k=900)).encode()], passages)
    array = SuffixArray(shard.words, passages, 300)
    text = shard.words.tolist()
    until = [text[p:text.index(0, p)] for p in array.order if text[p]]
    assert until == sorted(until) and len(until) == np.count_nonzero([t != 0 for t in (text[p] for p in array.order)])

"""Corpus operators on small made-up tables, against brute-force versions.

All texts here are invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewpulse.llm import (
    common, components, language_model, licences, mixing, near_copies, packing, quality, token_counts,
    topk, toxicity)
from viewpulse.session import checkpointed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(600)]


def sentence(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Ordinary texts, copies, odd and empty ones, repeated rows, null ids and sources."""
    rows = [(i, "\n".join(sentence(rng.randint(8, 40)) for _ in range(rng.randint(1, 5)))) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(10)]  # exact copies
    for i in range(10, 20):  # near copies: one word of a long text changed
        base = (rows[i][1] + " " + sentence(80)).split(" ")
        rows += [(300 + i, " ".join(base)), (400 + i, " ".join([*base[:40], "changed", *base[41:]]))]
    rows += [(500, None), (501, ""), (502, " \n\t "), (503, "word"), (503, "word"), (None, sentence(30)),
             (504, "ab " * 3000), (505, "x" * 20000), (506, "\x1c tab\x1fs # ñandú ### don't 12ab"), (507, "\n".join(["same line of five words"] * 4))]
    return [(i, t, None if k % 50 == 7 else "en", None if k % 40 == 3 else f"s{k % 4}", None) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(texts, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(spark, docs, texts):
    got = docs.select("doc_id", quality.text_counts(F.col("text")).alias("c")).select("doc_id", "c.*").collect()
    want = []
    for i, text, *_ in texts:
        words, full = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        n = Counter(grams)
        again = {k + j for k, g in enumerate(grams) if n[g] > 1 for j in range(5)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(full) - len(set(full)), len(again), len(full)))
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_binomial_tail(spark):
    rows = [(0, 50), (3, 50), (2, 1000), (40, 1000)]
    got = spark.createDataFrame(rows, "k int, n int").select(
        "k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for k, n, p in got:
        exact = sum(math.comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1))
        assert math.isclose(p, exact if k <= n * 0.05 else 1.0, rel_tol=1e-9)


def test_quality_levels_limit_false_rejections(spark):
    """Good texts of stratum a have no symbols; half of those in b have, so no level that rejects them is safe."""
    rows = [("a", 1, 10)] * 200 + [("a", 0, 4)] * 30 + [("b", 1, 10)] * 100 + [("b", 1, 5)] * 100 + [("b", 0, 5)] * 50 \
        + [("b", 0, 2)] * 10 + [("c", 1, 10)] * 5 + [("c", 0, 0)] * 5
    got = {r["stratum"]: r["cutoff_level"] for r in
           quality.safe_levels(spark.createDataFrame(rows, "stratum string, quality int, level int")).collect()}
    assert got == {"a": 4, "b": 2}  # c has too few labels to prove anything


def test_toxicity_learns_words_and_folds_disguises(spark):
    bad = ["grumblefoot", "snotwaffle"]  # made-up insults
    rows = [(i, sentence(40) + (f" {bad[i % 2]} {bad[i // 4 % 2]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    rows += [(900, None, 0), (901, "", 0), (902, "x", None)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert {toxicity.folded(w).strip() for w in bad} <= set(lexicon.weights)
    tests = [(1, f"{sentence(30)} GRUMBL3F00T sn0twаffle"), (2, sentence(30)), (3, None), (4, "snotwafflemaker " + sentence(9))]
    got = {r["doc_id"]: r["predicted"] for r in toxicity.scored(
        spark.createDataFrame(tests, "doc_id long, text string"), lexicon, "doc_id").collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_toxicity_exception_phrases():
    lexicon = toxicity.Lexicon({"trash": 2.0}, {"trash can"})
    find = lambda text: len(toxicity.matches(lexicon.automaton(), toxicity.folded(text)))
    assert (find("what trash"), find("the trash can"), find("trash, trash can")) == (1, 0, 1)


def test_toxicity_without_labels(spark, docs):
    lexicon = toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert toxicity.scored(docs, lexicon, "doc_id").where("predicted = 1").count() == 0


def test_mix_meets_targets(spark, docs, texts):
    rows = mixing.mixed(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"] * r["n"]
        taken[r["source"]] += r["size"] * r["n"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2 and 0 <= r["position"] <= 1
    assert sum(r["n"] for r in rows) == len(texts)
    assert math.isclose(sum(target.values()), min(1.5, 2.0) * sum(size.values()))
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s)), [5, 2, 1] * 9))
    level = max(t / weights[s] for s, t in target.items() if t < 2 * size[s])
    for s in size:
        assert math.isclose(target[s], min(2 * size[s], weights[s] * level))
        # Documents are whole, so less than one of them may be missing.
        assert 0 <= target[s] - taken[s] < max(r["size"] * r["n"] for r in rows if r["source"] == s) + 1
    again = mixing.mixed(docs.repartition(7)).collect()
    assert {(r["key"], r["copies"]) for r in rows} == {(r["key"], r["copies"]) for r in again}


def test_training_mix_repeats_whole_rows(docs):
    plan = Counter()
    for r in mixing.mixed(docs).collect():
        plan[r["doc_id"], r["size"]] += r["copies"] * r["n"]
    got = Counter((r["doc_id"], len(WORDS.findall(r["text"] or ""))) for r in mixing.training_mix(docs).collect())
    assert got == +plan


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_staged_steps_leave_no_shuffle_files(spark):
    def shuffles() -> int:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return sum(blocks.apply(i).isShuffle() for i in range(blocks.size()))

    before = shuffles()
    checkpointed(spark.range(1000).repartition(5, "id"))
    assert shuffles() <= before


def test_near_copies_match_brute_force(docs, texts):
    bags = {}
    for i, text, *_ in texts:
        words = (text or "").lower().encode().split()
        bags.setdefault((i, text), Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))))
    group = {k: k for k in bags if k[1] is not None}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = list(group)
    for n, x in enumerate(keys):
        for y in keys[:n]:
            shared = sum((bags[x] & bags[y]).values())
            if shared >= 0.8 * (sum(bags[x].values()) + sum(bags[y].values()) - shared):
                group[root(x)] = root(y)
    want = defaultdict(list)
    for k in keys:
        want[root(k)].append(k[0])
    got = defaultdict(set)
    for r in near_copies.near_copy_classes(docs).collect():
        got[r["class_id"]].add(r["doc_id"])
    assert sorted(map(str, map(sorted, (v for v in got.values() if None not in v)))) == \
        sorted(str(sorted(set(v))) for v in want.values() if None not in v)


def test_rows_without_a_match_are_left_out_before_the_join(spark):
    rows = spark.range(20000).selectExpr("cast(id as string) as key", "id", "0 as key_part")
    keys = spark.createDataFrame([(str(k),) for k in (*range(0, 20000, 100), "elsewhere")] + [(None,)], "key string")
    left = common.possible_matches(rows, keys)
    ids = {r["id"] for r in left.collect()}
    assert left.columns == rows.columns and ids >= set(range(0, 20000, 100)) and len(ids) < 220
    assert common.possible_matches(rows, keys.limit(0)).isEmpty()


def test_near_copies_among_texts_with_a_common_passage(spark, monkeypatch):
    """All pairs go through the leaders and the search by rare shingles."""
    monkeypatch.setattr(components, "PAIRS_PER_NODE", 0)
    passage = [f"common{i}" for i in range(100)]
    rows = []
    for group in range(40):
        own = [f"own{group}x{i}" for i in range(30)]
        for copy in range(group % 4 + 1):  # each copy has one more word than the original
            rows.append((100 * group + copy, " ".join(passage + own + [f"copy{copy}"] * (copy > 0))))
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 100 for i, _ in rows}


def test_near_copies_with_null_and_repeated_ids(spark, tmp_path):
    texts = [sentence(60) for _ in range(9)]
    near = texts[6].rsplit(" ", 1)[0]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (1, texts[3]), (2, texts[4]), (None, texts[4]),
            (1, texts[5]), (3, texts[5]), (5, texts[6]), (None, near), (None, None), (1, None), (7, texts[7]), (None, texts[8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.one_of_each(spark, docs, "").where("text is not null").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    classes = Counter(r["class_id"] for r in near_copies.near_copies(spark, str(tmp_path)).collect())
    assert sorted(classes.values()) == [1] * 7 + [2] * 4 and {1, 2, 5, 7} <= set(classes)


def test_components(spark):
    edges = [(i, i + 1) for i in range(30) if i % 10 != 9] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: i // 10 * 10 for i in range(31) if i % 10}, **{i: 100 for i in range(101, 140)}}


def test_top_k_matches_brute_force(spark):
    g = np.random.default_rng(3)
    rows = [(i, [float(x) for x in g.integers(-2, 3, 6) / 2]) for i in range(120)]  # many ties
    rows += [(0, rows[0][1]), (None, rows[1][1]), (121, None), (122, [1.0, None]), (123, [float("nan")] * 6), (124, [])]
    vectors = topk.to_integers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=4, candidate_rows=16, query_rows=4).collect()
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows[:122] if v]
    want = []
    for n, (i, q) in enumerate(sound):
        if i is not None and i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j is None, j or 0) for m, (j, v) in enumerate(sound) if m != n)
            want += [(i, r, None if missing else j, -s) for r, (s, missing, j) in enumerate(scores[:4], 1)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_trie_counts_match_plain_search(docs, texts):
    pieces = {"▁": -3.0, "▁a": -4.0, "a": -3.5, "ab": -4.0, "▁ab": -7.4, "e": -3.0, "re": -4.0, "tion": -5.0, "t": -3.2, "l": -3.0}

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + (min(pieces.values()) - 10) * n, best[end - 1][1] - n)]  # score, minus tokens
            ways += [(best[s][0] + pieces[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            best.append(max(ways))
        return -best[-1][1]

    got = Counter((r["doc_id"], r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, pieces).collect())
    want = Counter((i, len(w := (t or "").encode().split()), sum(plain("▁" + x.decode()) for x in w))
                   for i, t, *_ in texts if len(t or "") < 15000)
    assert not want - got


def test_packing_round_trip(docs, texts):
    tokenizer_json = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = packing.pack(packing.token_pieces(docs, tokenizer_json, capacity=256), capacity=256).collect()
    want = Counter()
    for i, text, *_ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((i, k // 256, k, len(x := ids[k:k + 256]), zlib.crc32(x.tobytes())) for k in range(0, len(ids), 256))
    assert Counter(tuple(r[:5]) for r in rows) == want
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(bins) <= 1.03 * sum(r["length"] for r in rows) / 256 + 1


def test_language_model(docs, texts):
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0
    rows = language_model.model_scores(docs, language_model.fold(F.col("doc_id"), 10) != 0).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), b" "]) for i, t, *_ in texts]
    counts = Counter(w for i, ws in tokens if not held(i) for w in ws)
    total = sum(counts.values())
    base = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    want = sorted(((i or -1, not held(i), len(ws), sum(w in counts for w in ws), total, sum(map(base, ws))) for i, ws in tokens))
    for r, w in zip(sorted((r["doc_id"] or -1, *r[1:6]) for r in rows), want, strict=True):
        assert r[:5] == w[:5] and math.isclose(r[5], w[5], rel_tol=1e-9)
    assert all(r["score"] < 0 for r in rows)
    # The words are random, so pairs can only help where the model has seen them.
    assert sum(r["score"] for r in rows if r["training"]) > sum(r["base_score"] for r in rows if r["training"])


def test_licence_notices(spark):
    model = licences.train([sentence(20).encode() for _ in range(400)])
    rows = [(1, f"{sentence(20)}\nReleased under the MIT License."), (2, sentence(50)), (3, None), (4, ""),
            (5, f"{sentence(8)} Licensed under the Apache License, Version 2.0. {sentence(5)}"), (6, "a license to sing")]
    got = {r["doc_id"]: r["licences"] for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache-2.0"], 6: []}


def test_frequent_licence_notices(spark):
    notice = "Licensed under CC BY 4.0."
    model = licences.train([p.encode() for _ in range(300) for p in (sentence(20), notice)])
    rows = [(1, f"{sentence(20)}\n{notice}"), (2, sentence(50))]
    got = {r["doc_id"]: r["licences"] for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got == {1: ["CC-BY"], 2: []}

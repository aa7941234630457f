"""The toxicity lexicon against a plain search, and tables with odd columns and rows.

All words and texts here are invented for the tests.
"""

from __future__ import annotations

import random

from viewpulse.llm import toxicity

rng = random.Random(6)
WORDS = ["drek", "drek", "snot", "can", "bin", "old", "fine", "$$"]


def plainly(lexicon: toxicity.Lexicon, text: str) -> list[tuple[int, str]]:
    """Lexicon words by place, unless one of the exceptions covers the place."""
    words, covered = text.split(), set()
    for phrase in lexicon.exceptions:
        parts = phrase.split()
        covered |= {i + j for i in range(len(words)) if words[i:i + len(parts)] == parts for j in range(len(parts))}
    return [(i, w) for i, w in enumerate(words) if w in lexicon.weights and i not in covered]


def test_matches_equal_a_plain_search():
    lexicon = toxicity.Lexicon({"drek": 2.0, "snot": 1.0, "ss": 3.0}, {"drek can", "oid drek", "snot snot bin"})
    automaton = lexicon.automaton()
    for _ in range(300):
        text = toxicity.folded(" ".join(rng.choices(WORDS, k=rng.randint(0, 30))))
        found = [(text[:start + 1].count(" ") - 1, word) for start, _, _, word in toxicity.matches(automaton, text)]
        assert sorted(found) == plainly(lexicon, text)


def test_substitutes_are_folded():
    assert toxicity.folded("a$$ Dr3k ѕnоt") == " ass drek snot "


def test_stage_keeps_columns_with_clashing_names(spark, tmp_path):
    texts = [(i, " ".join(rng.choices(["good", "day", "well"], k=9)) + (" drek" if i % 3 == 0 else ""), i) for i in range(90)]
    texts += [(100, None, 1), (101, "", 2), (101, "", 2), (None, "drek drek", 3)]
    names = ["score", "matched", "_text", "predicted", "density", "toxic"]
    docs = spark.createDataFrame([(i, t, *[n] * 6) for i, t, n in texts], ["doc_id", "text", *names])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = toxicity.clean_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if "drek" not in (r.text or ""))
    assert toxicity.clean_documents(spark, docs.limit(0), str(tmp_path)).count() == 0

"""Fill-in-the-middle texts against a plain version with string slices.

All texts here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from viewpulse.llm import infilling
from viewpulse.llm.infilling import PieceTable

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id, text):
    units, text = UNIT.findall(text or ""), text or ""
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_and_restored(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\t ", "word", " word ", "a <P> mark", "<<S", "x" * 9000, "ñ 漢字 x \x1c y 🙂",
             "ab " * 5000] + ["".join(rng.choices("ab ñ\n<P", k=rng.randint(1, 60))) for _ in range(80)]
    rows = [(i, t, "taken") for i, t in enumerate(texts * 3)] + [(None, "no id at all", None), (7, "same id", None)]
    made = infilling.infilled(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert made.columns[:4] == ["doc_id", "text", "form", "n"] and "_form" in made.columns
    got = infilling.restore(made, form="_form").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r["_form"], r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text)
        assert r.output_sha256 == sha(r.output) and r.restored == (r.text or "") and r.restored_sha256 == sha(r.restored)
    assert {r["_form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert infilling.restore(infilling.infilled(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_long_texts_are_read_in_stretches(monkeypatch):
    monkeypatch.setattr(infilling, "_STRETCH", 7)
    for text in ("one two  three four", " lead and trail \n", "abcdefghijklmnopqrstuvw x", "1234567 89"):
        units, expected = infilling.Units(text.encode()), UNIT.findall(text)
        assert units.count == len(expected)
        assert [units.end(i) for i in range(units.count + 1)] == [len("".join(expected[:i])) for i in range(len(expected) + 1)]
        assert PieceTable.over(text.encode()).characters() == len(text)


def test_cutting_a_text_of_many_pieces():
    table = PieceTable.joined([PieceTable.over(b"abc"), PieceTable.over(b""), PieceTable.over(b"defg")])
    assert [p.text() for p in table.cut(0, 2, 3, 5, 5, 7)] == [b"", b"ab", b"c", b"de", b"", b"fg", b""]

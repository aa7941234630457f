"""The conversation trie against one built with dictionaries.

All conversation turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from viewpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plainly(rows, others=()):
    turns, members, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in {*turns, *others} - {None}:
        turns[conv] = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(turns[conv]) + 1):
            members[turns[conv][:depth]].append(conv)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        if node:
            children[node[:-1]].append(node)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals[n],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if turns[c] == n).encode()).hexdigest())
                  for n, m in members.items())


def conversations():
    rng = random.Random(2)
    rows = [(c, t, rng.choice("ua"), rng.choice(["hi", "well", "ñ"]), "x") for c in range(0, 240, 3) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "u", "the same " * t, "x") for c in range(1000, 1090) for t in range(4)]  # copies
    rows += [(5000 + c, t, "u", f"turn {t % 7}", "x") for c in range(2) for t in range(700)]  # long ones
    rows += [(7, None, None, None, None), (7, 1, None, "", "x"), (7, 1, None, "", "x"), (None, 1, "u", "nobody", "x"), (-5, 0, "u", "hi", "x")]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"block_nodes": 50, "last_arcs": 12}])
def test_trie(spark, sizes):
    rows, others = conversations(), [1, 2, 7]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5),
                      spark.createDataFrame([(c,) for c in [*others, *{r[0] for r in rows}]], "conv_id long"), **sizes)
    assert sorted(map(tuple, got.collect())) == plainly(rows, others)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

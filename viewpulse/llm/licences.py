"""Find licence notices in texts and name their family.

A paragraph (a line) is described by its word n-grams of one to three words. A
logistic regression over the families, and a class for all other text, is
trained on pieces of the templates below and on paragraphs of the corpus that
match no template. Only n-grams from the templates with more than function words
have weights, so paragraphs without such words are other text at once. How often
a notice occurs in the corpus has no influence on that. A prediction stands
if it is surer than nearly all corpus paragraphs kept for calibration, if the
paragraph shares enough three-word runs with a template of the family, and if it has
the same words that tell licences apart, such as NC or Lesser; else the paragraph
is ``unknown``. So is a notice of a licence without templates. At most ``MAX_BACKGROUND`` corpus documents,
chosen by a hash, are used for training and calibration, and of their paragraphs the
first ``MAX_PARAGRAPH`` characters.

Null and empty texts have no notices. Each row is scanned by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import read, slices, texts_of

MAX_BACKGROUND = 2_000
MAX_PARAGRAPH = 2_000
MIN_OVERLAP = 0.5
OTHER, UNKNOWN = "other", "unknown"

#: Notices as they stand in files and on pages.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License", "SPDX-License-Identifier: Apache-2.0"],
    "Apache-1.1": [
        "Licensed under the Apache License, Version 1.1.", "The Apache Software License, Version 1.1",
        "SPDX-License-Identifier: Apache-1.1"],
    "MIT": [
        "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "MIT License", "SPDX-License-Identifier: MIT"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "GNU General Public License", "SPDX-License-Identifier: GPL"],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL"],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL"],
    "BSD": [
        "Released under the BSD 3-Clause License.", "Distributed under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "BSD 3-Clause License", "SPDX-License-Identifier: BSD"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License 2.0.", "SPDX-License-Identifier: EPL"],
    "CC0": [
        "Dedicated to the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "SPDX-License-Identifier: CC0-1.0"],
} | {
    f"CC-BY{code}": [
        f"Licensed under CC BY{code} 4.0.", f"SPDX-License-Identifier: CC-BY{code}-4.0",
        f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License."]
    for code, name in {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial",
                       "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}.items()
}

#: Words that tell licences with much the same notices apart. The short codes count after "by" only.
TELLING = {b"mozilla": "mpl", b"mpl": "mpl", b"eclipse": "epl", b"epl": "epl", b"lesser": "lgpl", b"lgpl": "lgpl",
           b"affero": "agpl", b"agpl": "agpl", b"sharealike": "sa", b"noncommercial": "nc", b"noderivatives": "nd",
           b"noderivs": "nd"}
CODES = {b"sa": "sa", b"nc": "nc", b"nd": "nd"}

#: Words of the templates that say nothing about licences.
FUNCTION_WORDS = frozenset(
    b"all and any are as at by can do for from has in is it may not of or that the this to under who with without you".split())

# ASCII capitals to small letters, other ASCII signs than digits to spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 10 if c == 10 else 32
               for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def ngrams(words: list[bytes], lengths: tuple[int, ...] = (1, 2, 3)) -> set[bytes]:
    return {b" ".join(words[i:i + n]) for n in lengths for i in range(len(words) - n + 1)}


def runs_of(words: list[bytes]) -> set[bytes]:
    """Three-word runs; fewer words are one run."""
    return ngrams(words, (3,)) or {b" ".join(words)}


def telling(words: list[bytes]) -> set[str]:
    """What sets the licence of a notice apart from similar ones."""
    found, after_by = {TELLING[w] for w in words if w in TELLING}, False
    for word, following in zip(words, [*words[1:], b""]):
        after_by = word == b"by" or after_by and word in CODES
        found |= {CODES[following]} if after_by and following in CODES else set()
        if word == b"identifier":  # of an SPDX line; a licence without templates is none of the others
            found |= set() if following in SPDX_NAMES else {"another"}
    if b"apache" in words and b"1" in words[words.index(b"apache"):][:6]:
        found.add("apache 1")
    return found


SPDX_NAMES = {words_of(t.encode())[3] for texts in TEMPLATES.values() for t in texts if t.startswith("SPDX")}
TEMPLATE_RUNS = {f: [runs_of(words_of(t.encode())) for t in texts] for f, texts in TEMPLATES.items()}
TEMPLATE_TELLING = {f: telling(words_of(texts[0].encode())) for f, texts in TEMPLATES.items()}


def template_overlap(words: list[bytes], *families: str) -> float:
    """The largest share of three-word runs in common with a template of the families."""
    runs = runs_of(words)
    return max(len(runs & own) / max(1, min(len(runs), len(own))) for f in families for own in TEMPLATE_RUNS[f])


@dataclass
class Classifier:
    """Feature numbers by n-gram, words of which any notice has some, weights, and the certainty asked for."""

    features: dict[bytes, int]
    cues: frozenset[bytes]
    weights: np.ndarray  # features and a constant x families and OTHER
    certainty: float = 0.5

    def probabilities(self, words: list[bytes]) -> np.ndarray:
        own = [self.features[g] for g in ngrams(words) if g in self.features]
        logits = self.weights[own].sum(axis=0) / max(1, len(own)) ** 0.5 + self.weights[-1]
        e = np.exp(logits - logits.max())
        return e / e.sum()

    def classify(self, paragraph: bytes) -> tuple[str, float, float] | None:
        """Family (or UNKNOWN), probability and template overlap; None for other text."""
        words = words_of(paragraph)
        if self.cues.isdisjoint(words):
            return None
        p = self.probabilities(words)
        best = int(p.argmax())
        if best == len(TEMPLATES):
            return None
        family = list(TEMPLATES)[best]
        overlap = template_overlap(words, family)
        sure = p[best] >= self.certainty and overlap >= MIN_OVERLAP and telling(words) == TEMPLATE_TELLING[family]
        return family if sure else UNKNOWN, float(p[best]), overlap


def train(background: list[bytes], seed: int = 7) -> Classifier:
    """Fit the classifier to pieces of the templates and to ``background`` paragraphs."""
    rng, families = np.random.default_rng(seed), list(TEMPLATES)
    # Notices in the corpus are no examples of other text.
    corpus = [words for words in map(words_of, background) if template_overlap(words, *families) < MIN_OVERLAP]
    notices = {f: [words_of(t.encode()) for t in texts] for f, texts in TEMPLATES.items()}
    cues = frozenset(w for texts in notices.values() for t in texts for w in t if len(w) > 1) - FUNCTION_WORDS
    grams = sorted({g for texts in notices.values() for t in texts for g in ngrams(t) if not cues.isdisjoint(g.split())})
    model = Classifier({g: i for i, g in enumerate(grams)}, cues, np.zeros((len(grams) + 1, len(families) + 1)))

    examples = []
    for label, family in enumerate(families):
        for words in notices[family]:
            examples += [(words, label)] * 10
            for _ in range(40):  # notices occur cut short and within other text
                size = int(rng.integers(min(5, len(words)), len(words) + 1))
                start = int(rng.integers(0, len(words) - size + 1))
                around = corpus[rng.integers(len(corpus))][:10] if corpus else []
                examples.append((around + words[start:start + size], label))
    fitted, kept = corpus[::2], corpus[1::2]
    # Single words of notices in other text are no notice.
    others = [w + [c] for w, c in zip(fitted, sorted(cues) * 3)] + fitted[:500] + [[c] for c in sorted(cues)] + [[]] * 50
    examples += [(w, len(families)) for w in others]
    x = np.zeros((len(examples), len(grams) + 1))
    for row, (words, _) in zip(x, examples):
        own = [model.features[g] for g in ngrams(words) if g in model.features]
        row[own] = 1 / max(1, len(own)) ** 0.5
    x[:, -1] = 1
    y = np.eye(len(families) + 1)[[label for _, label in examples]]
    for _ in range(400):
        logits = x @ model.weights
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        model.weights += 20 * (x.T @ (y - p) / len(x) - 1e-5 * model.weights)
    # Surer than all but a thousandth of the paragraphs that had no part in fitting.
    wrong = [model.probabilities(w)[:-1].max() for w in kept if not cues.isdisjoint(w)
             and max(len(ngrams(w, (3,)) & ngrams(t, (3,))) for ts in notices.values() for t in ts) == 0]
    if wrong:
        rank = min(len(wrong), 1 + len(kept) // 1000)
        model.certainty = float(np.clip(np.sort(wrong)[-rank], 0.5, 0.9))
    return model


def scan(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, ``licences`` (families found) and ``notices`` (line from 0, family, probability, overlap) of each row."""
    notice = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                        ("overlap", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in texts_of(batch["text"]):
                lines = [] if model.cues.isdisjoint(words_of(text)) else text.split(b"\n")
                results = ((i, model.classify(line)) for i, line in enumerate(lines))
                found.append([(i, *r) for i, r in results if r])
            families = [sorted({f[1] for f in x} - {UNKNOWN}) for x in found]
            notices = [[dict(zip(("line", "family", "probability", "overlap"), f)) for f in x] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(families, pa.list_(pa.string())), pa.array(notices, pa.list_(notice))],
                ["doc_id", "licences", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, licences array<string>, "
              "notices array<struct<line: int, family: string, probability: double, overlap: double>>")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read(spark, root, "documents", "doc_id", "text")
    share = min(1.0, MAX_BACKGROUND / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).where("text is not null")
    paragraphs = sample.select("doc_id", F.explode(F.split("text", "\n")).alias("p")) \
        .select("doc_id", F.left("p", F.lit(MAX_PARAGRAPH)).alias("p")) \
        .orderBy(F.xxhash64("doc_id", "p")).limit(10 * MAX_BACKGROUND).collect()
    return scan(docs, train([r["p"].encode() for r in paragraphs]))

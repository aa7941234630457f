"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
accented letters to plain ones, digits and signs that stand for letters to
those letters, everything else to spaces. An Aho-Corasick automaton then finds
all lexicon words of a text in one pass. A word that is part of an exception
phrase doesn't count. The sum of the weights, as it is and per length of the
text, goes through a logistic curve to a score between 0 and 1.

Everything is learned from labelled documents: words far more frequent in
toxic documents than in others form the lexicon, with log odds as weights; a
phrase around a lexicon word found only in clean documents is an exception; the
curve is fitted on documents that had no part in choosing the words. About
``MAX_LABELLED`` labelled documents, chosen by a hash of their id, are used at most,
and the ``MAX_LEXICON`` clearest words and most frequent exceptions.

Null and empty texts have no matches and get the score of such texts. Each row
is scored by itself, so repeated rows get equal scores.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import fold, read, slices, texts_of, unused_name
from viewpulse.session import checkpointed

MAX_LABELLED = 30_000
MAX_LEXICON = 5_000

# Digits and signs written in place of letters. The letter l shares a class
# with i, because 1 stands for either.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
               "@": "a", "$": "s", "l": "i"}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k",
              "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d",
              "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
              "τ": "t", "υ": "u", "χ": "x", "ı": "i"}


def _fold_table() -> dict[int, str]:
    table = {chr(c): chr(c) if chr(c).isalnum() else " " for c in range(0x80)}
    for c in map(chr, [*range(0x80, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]):
        base = unicodedata.normalize("NFKD", c)[0].lower()
        table[c] = base if base.isalnum() else " "
    table |= SUBSTITUTES | LOOKALIKES
    table |= {c: table[b] for c, b in table.items() if b in SUBSTITUTES}
    # Combining marks, soft hyphens and zero-width characters vanish.
    table |= {chr(c): "" for c in [0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010), 0xFEFF]}
    return str.maketrans(table | {chr(c): " " for c in range(0x2010, 0x2070)})


FOLD = _fold_table()


def folded(text: str) -> str:
    """The text in lower-case plain letters, its words set apart by spaces."""
    return f" {text.lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """Weights by folded word, exception phrases, and the curve from matches to scores."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", (len(word) + 1, weight, word))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None, phrase))
        found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float, str]]:
    """Lexicon words in a folded text, as start, end, weight and word, without exceptions."""
    if not len(automaton):
        return []
    hits = [(end - n, end, weight, word) for end, (n, weight, word) in automaton.iter(text)]
    if excused := sorted((a, b) for a, b, weight, _ in hits if weight is None):
        # The furthest end of the exceptions that begin at or before a word tells if one holds it.
        starts, reach = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
        hits = [h for h in hits if not (i := bisect_right(starts, h[0])) or reach[i - 1] < h[1]]
    return hits


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Matched weight of a text: its logarithm, and the weight per square root of its words."""
    text = folded(text)
    total = sum(h[2] for h in matches(automaton, text))
    return float(np.log1p(total)), total / max(1, len(text.split())) ** 0.5 if total else 0.0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each folded word, by label, summed over a task's input slice."""
    for batch in slices(batches, 32 << 20):
        counts = Counter(), Counter()
        for text, toxic in zip(texts_of(batch["text"]), batch["toxic"].to_pylist()):
            counts[toxic].update(set(folded(text.decode("utf-8", "replace")).split()))
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()),
            "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
            "clean": pa.array([counts[0][w] for w in words], pa.int64())})


def _lexicon_words(examples: DataFrame, min_support: int, min_odds: float) -> dict[str, float]:
    """Words much more frequent in toxic documents, the clearest MAX_LEXICON of them."""
    totals = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                          F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1.0)) - \
        F.log((F.col("clean") + 0.5) / (totals[1] + 1.0))
    rows = (examples.select("text", "toxic")
            .mapInArrow(_count_words, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= min_support).withColumn("odds", odds)
            .where(F.col("odds") >= min_odds)
            .orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "word").limit(MAX_LEXICON).collect())
    return {r["word"]: r["odds"] for r in rows}


def _exceptions(examples: DataFrame, lexicon: Lexicon, min_support: int) -> set[str]:
    """Two-word phrases around lexicon words that min_support clean and no toxic documents hold."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches):
            rows = []
            for text, toxic in zip(texts_of(batch["text"]), batch["toxic"].to_pylist()):
                text, found = folded(text.decode("utf-8", "replace")), set()
                for start, end, _, word in matches(automaton, text):
                    before, after = text[max(0, start - 60):start].split(), text[end:end + 60].split()
                    found |= {f"{before[-1]} {word}"} if before else set()
                    found |= {f"{word} {after[0]}"} if after else set()
                rows += [(p, toxic) for p in found]
            yield pa.RecordBatch.from_pydict({
                "phrase": pa.array([r[0] for r in rows], pa.string()),
                "toxic": pa.array([r[1] for r in rows], pa.int64())})

    rows = (examples.select("text", "toxic").mapInArrow(phrases, "phrase string, toxic long")
            .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
            .where((F.col("toxic") == 0) & (F.col("all") >= min_support))
            .orderBy(F.col("all").desc(), "phrase").limit(MAX_LEXICON).collect())
    return {r["phrase"] for r in rows}


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the intercept comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def learn(examples: DataFrame, min_support: int = 4, min_odds: float = 2.5) -> Lexicon:
    """Learn a lexicon from ``examples`` (doc_id, text, toxic 0 or 1; other labels are left out).

    Three quarters of the documents choose the words, the rest fits the curve.
    Without examples every text scores 0. For large tables, see :func:`labelled`.
    """
    examples = examples.where(F.col("toxic").isin(0, 1)).withColumn("toxic", F.col("toxic").cast("long"))
    choosing = examples.where(_order() % 4 != 0)
    lexicon = Lexicon(_lexicon_words(choosing, min_support, min_odds))
    if lexicon.weights:
        lexicon.exceptions = _exceptions(choosing, lexicon, min_support)
    rows = measured(examples.where(_order() % 4 == 0), lexicon, "toxic").collect()
    if not rows:
        lexicon.curve = (-30.0, 0.0, 0.0)
        return lexicon
    x = np.array([[r["matched"], r["density"]] for r in rows])
    lexicon.curve = fit_curve(x, np.array([float(r["toxic"]) for r in rows]))
    return lexicon


def _order() -> Column:
    """A repeatable random number for each doc_id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About MAX_LABELLED texts, or all there are, with their toxicity label.

    Without the fifth of the documents held out for tests. The ids are chosen from the
    labels alone, so only the chosen texts are ever moved.
    """
    known = labels.where((fold(F.col("doc_id"), 5) != 0) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = MAX_LABELLED / max(known.count(), MAX_LABELLED)
    chosen = known.where(_order() < int(share * (1 << 30)))
    return checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def measured(docs: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """``keep`` columns of each document with its matched weight and density (null text: 0).

    These are the last two columns. If ``keep`` has columns of the same name, the new ones
    get an underscore before it; so do score and predicted below.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in keep])
    text, *names = (unused_name(kept, n) for n in ("text", "matched", "density"))
    schema = kept.schema
    for name in names:
        schema = schema.add(name, "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, column=text):
            found = [features(automaton, t.decode("utf-8", "replace")) for t in texts_of(batch[text])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[i] for i in range(len(keep))), *(pa.array([f[i] for f in found], pa.float64()) for i in (0, 1))],
                schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").cast("string").alias(text)).mapInArrow(measure, schema)


def scored(docs: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on)."""
    a, b, c = lexicon.curve
    found = measured(docs, lexicon, *keep)
    matched, density = (F.col(f"`{n}`") for n in found.columns[-2:])
    kept = found.drop(*found.columns[-2:])
    score, predicted = unused_name(kept, "score"), unused_name(kept, "predicted")
    value = 1 / (1 + F.exp(-(F.lit(a) + b * matched + c * density)))
    return found.select(*[F.col(f"`{n}`") for n in kept.columns], value.alias(score)).withColumn(
        predicted, (F.col(score) >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = read(spark, root, "documents", "doc_id", "text")
    lexicon = learn(labelled(docs, read(spark, root, "labels", "doc_id", "toxic")))
    return scored(docs, lexicon, "doc_id").select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without toxic ones; columns and other rows stay as they are."""
    known = labelled(read(spark, root, "documents", "doc_id", "text"),
                     read(spark, root, "labels", "doc_id", "toxic"))
    found = scored(docs, learn(known), *docs.columns)
    return found.where(F.col(found.columns[-1]) == 0).drop(*found.columns[-2:])

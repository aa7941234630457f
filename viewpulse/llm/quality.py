"""Quality rules whose cutoffs are chosen under a guaranteed risk.

Each rule compares one rate of a text with a cutoff: symbols per word, the
share of repeated lines, characters per word. The rules form a ladder of
levels, from cutoffs that reject hardly anything to strict ones. For each
stratum (a language), labelled good documents show how many good ones a level
would reject. A level is safe if the exact binomial probability of seeing so
few, were the true rate of false rejections above ``RISK``, is below the
error allowed. The allowed error is divided among the strata, and within a
stratum levels are tried from loose to strict up to the first that isn't safe,
so with a probability of 1 - ``ERROR`` no stratum loses more than ``RISK`` of
its good documents. Among safe levels the loosest that rejects the most labelled
bad documents is used. A stratum with too few labels to prove anything keeps
all that passes the base rules.

Null and empty texts have no words and fail the base rules. Rows are judged
each by itself; a null language is a stratum.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import SPACES, WORD, read
from viewpulse.session import checkpointed

RISK, ERROR = 0.05, 0.05
WINDOW = 5
#: Per rule, the rate and its cutoff on each level; a text is rejected above it.
LADDER = {
    "symbols_per_word": [1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05],
    "repeated_lines": [0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55, 0.5, 0.45],
    "chars_per_word": [30.0, 25.0, 20.0, 18.0, 16.0, 15.0, 14.0, 13.0, 12.0, 11.0],
    "words_per_char": [1.0, 0.9, 0.8, 0.7, 0.6, 0.55, 0.5, 0.45, 0.42, 0.4],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """Words in windows of five that the text holds at least twice, given the words' hashes.

    Windows are sorted by hash, so equal ones are neighbours; each covers five
    words, less what it shares with the one before it in the text.
    """
    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(s, lambda w, k: (
            (k > 0) & (F.get(s, k - 1)["h"] == w["h"])) | F.coalesce(F.get(s, k + 1)["h"] == w["h"], F.lit(False))))
        positions = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(positions, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")))["n"]

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                          lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
    return F.when(F.size(hashes) < WINDOW, 0).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda x: F.xxhash64(x))
    long = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return let(words, lambda w: F.struct(
        long(F.size(w), "n_words"), long(F.char_length(F.array_join(w, "")), "word_chars"),
        long(F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_symbols"),
        long(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
        long(let(F.transform(w, lambda x: F.xxhash64(x)), repeated_words), "n_repeat_words"),
        long(F.size(lines), "n_lines")))


def strictness(counts: DataFrame) -> DataFrame:
    """Add ``level``: the loosest level that rejects a text, or one more than there are."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    rates = {"symbols_per_word": F.col("n_symbols") / words,
             "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
             "chars_per_word": F.col("word_chars") / words,
             "words_per_char": F.col("n_words") / F.greatest(F.col("word_chars"), F.lit(1))}
    levels = [sum(((rates[rule] <= cutoff).cast("int") for cutoff in cutoffs), F.lit(0))
              for rule, cutoffs in LADDER.items()]
    return counts.withColumn("level", F.least(*levels))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial distribution, summed exactly, in logarithms."""
    odds, start = math.log(p / (1 - p)), n * math.log1p(-p)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log(n - i + 1) - F.log(i.cast("double")) + odds
        return let(term, lambda t: F.struct(t.alias("term"), (
            F.greatest(t, a["sum"]) + F.log1p(F.exp(-F.abs(t - a["sum"])))).alias("sum")))

    terms = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(terms, F.struct(start.alias("term"), start.alias("sum")), add)["sum"]
    # Beyond the mean the tail is over a third, which never passes for proof.
    return F.when(k > n * p, 1.0).otherwise(F.exp(total))


def safe_levels(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """For each stratum of ``labelled`` (stratum, quality, level) the level to use, if one is safe."""
    steps = len(next(iter(LADDER.values())))
    good, bad = F.sum((F.col("quality") == 1).cast("int")), F.sum((F.col("quality") == 0).cast("int"))
    per_level = labelled.groupBy("stratum", "level").agg(good.alias("good"), bad.alias("bad"))
    strata = per_level.groupBy("stratum").agg(F.sum("good").alias("n")).withColumn(
        "strata", F.count("*").over(Window.partitionBy(F.lit(0))))
    ladder = strata.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    up_to = Window.partitionBy("stratum").orderBy("step")
    counted = (ladder.join(per_level.withColumnRenamed("stratum", "s"),
                           F.col("s").eqNullSafe(F.col("stratum")) & (F.col("level") == F.col("step")), "left")
               .withColumn("rejected_good", F.coalesce(F.sum("good").over(up_to), F.lit(0)))
               .withColumn("rejected_bad", F.coalesce(F.sum("bad").over(up_to), F.lit(0))))
    proven = counted.withColumn("safe", F.min((binomial_tail(
        F.col("rejected_good"), F.col("n"), risk) <= F.lit(error) / F.col("strata")).cast("int")).over(up_to))
    return proven.where("safe = 1 and rejected_bad > 0").groupBy("stratum").agg(
        F.max_by("step", F.struct("rejected_bad", -F.col("step"))).alias("cutoff_level"))


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts of every document, whether the base rules fail it, and whether it is kept."""
    counts = docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts(F.col("text")).alias("c"))
    counts = checkpointed(strictness(counts.select("doc_id", "stratum", "c.*")))
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = safe_levels(counts.join(known, "doc_id").where("quality in (0, 1)"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counts.join(levels.withColumnRenamed("stratum", "s"),
                        F.col("s").eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("level") > F.col("cutoff_level"), F.lit(True))))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    return judged(read(spark, root, "documents", "doc_id", "text", "lang"),
                  read(spark, root, "labels", "doc_id", "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

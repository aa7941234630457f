"""Near-duplicate documents by BagMinHash signatures and verified multiset overlap.

A text is the multiset of its five-word shingles (fewer words make one
shingle), in lower case. Two texts are near copies if their shared shingles,
counted as often as both have them, are at least 0.8 of all (weighted Jaccard).

**Signatures.** Every shingle owns a Poisson process of points over time and
weight, its weight axis cut in intervals that double: (0, 1], (1, 2], (2, 4] and
so on. A document with weight w of the shingle sees the points below w. Each
point hits one register, and a register keeps the earliest time. Two documents
agree in a register with exactly the probability of their weighted overlap.
Points come in order of time, so once all registers are set, a shingle whose
next point is later than the latest register is done.

**Search.** Exact copies count once. Texts that agree in a whole band of
registers meet in a bucket. There, each is compared with one leader, so a group
of a million near copies costs a million comparisons. Whatever is still in
another group than others of its bucket is compared with further leaders while
that helps, and in the end with all texts of the other groups there that can be
near copies: those about as far from the first leader or, where many are left,
those that share a rare shingle. Pairs whose registers differ too often aren't
compared at all.

Null texts are alone in their class. Texts without words are copies of each
other. Rows that repeat a text share a class. A doc_id may be null or repeat: it
orders the texts of a class and names it, but never ties texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import mix, possible_matches, read, slices, texts_of, unused_name, word_hashes
from viewpulse.llm.components import linked_groups
from viewpulse.session import Steps, checkpointed

SHINGLE = 5
BANDS, ROWS = 16, 4
SIMILAR = 0.8
# Bytes of text that are hashed at a time; the arrays made on the way take about 30 times that.
SLICE = 2 << 20
SKETCH = BANDS * ROWS // 16
SKETCHES = [f"sketch_{i}" for i in range(SKETCH)]
# Of 64 registers, texts that overlap by SIMILAR differ in 13 on average; one such pair in 20,000 differs in more than this.
MOST_UNLIKE = 26
# Odd multipliers that spread the words of a shingle over 64 bits.
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: the text's index, a 44-bit id, and the count."""
    hash_of = word_hashes.__getitem__
    hashes = [np.fromiter(map(hash_of, words), np.uint64, len(words))
              for words in (t.lower().split() for t in texts)]
    lengths = np.array([len(h) for h in hashes], np.int64)
    padded = np.maximum(lengths, np.where(lengths, SHINGLE, 0))  # zeros fill up short texts
    starts = np.cumsum(padded) - padded
    words = np.zeros(padded.sum() + SHINGLE, np.uint64)
    for start, h in zip(starts.tolist(), hashes):
        words[start:start + len(h)] = h
    n = len(words) - SHINGLE
    total = sum(words[i:i + n] * _SPREAD[i] ^ (words[i:i + n] >> np.uint64(29)) for i in range(SHINGLE))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), padded)
    last = np.repeat(starts + padded - SHINGLE, padded)
    whole = np.arange(n) <= last
    key = np.sort((owner[whole] << np.uint64(44)) | (mix(total[whole]) >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.array([], np.int64)
    key, counts = key[first], np.diff(np.append(first, len(key)))
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1), counts


def signatures(owner: np.ndarray, ids: np.ndarray, weights: np.ndarray, n_texts: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash registers (texts x registers) of weighted shingles; without shingles, infinity."""
    times = np.full(n_texts * registers, np.inf)
    # One process for each interval of weights that reaches below the shingle's weight.
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(ids)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    floor = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, floor, 1.0)
    doc, weight = owner[which] * registers, weights[which].astype(np.float64)
    seed = mix(ids[which] * np.uint64(64) + level.astype(np.uint64))
    now, step = np.zeros(len(which)), 0
    while len(seed):
        step += 1
        draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % 2 ** 64))
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / (registers * width)
        other = mix(draw)
        height = floor + width * ((other >> np.uint64(20)).astype(np.float64) + 0.5) * 2.0 ** -44
        hit = height <= weight
        np.minimum.at(times, doc[hit] + (other[hit] % np.uint64(registers)).astype(np.int64), now[hit])
        latest = times.reshape(n_texts, registers).max(axis=1)
        left = now < latest[doc // registers]
        seed, now, doc, weight, floor, width = (x[left] for x in (seed, now, doc, weight, floor, width))
    return times.reshape(n_texts, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE):
        owner, ids, counts = shingles(list(texts_of(batch["text"])))
        bits = signatures(owner, ids, counts, batch.num_rows).view(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.zeros(bits.shape[:2], np.uint64)
        for row in range(ROWS):
            keys = mix(keys * _SPREAD[0] + bits[:, :, row] + np.arange(BANDS, dtype=np.uint64))
        size = np.bincount(owner, counts, batch.num_rows).astype(np.int64)
        # Four bits of each register, 16 registers to a number.
        digits = (mix(bits.reshape(-1, SKETCH, 16)) >> np.uint64(60)) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
        sketch = np.bitwise_or.reduce(digits, axis=2).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(size),
             pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                      pa.array(keys.astype(np.int64).ravel())),
             *(pa.array(part) for part in np.ascontiguousarray(sketch.T))],
            ["doc_id", "text_key", "size", "bands", *SKETCHES])


def _close(m: Column, n: Column) -> Column:
    """Whether two texts' sizes and registers allow an overlap of SIMILAR."""
    unlike = F.lit(0)
    for part in SKETCHES:
        bits = m[part].bitwiseXOR(n[part])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        unlike += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return (F.least(m["size"], n["size"]) >= SIMILAR * F.greatest(m["size"], n["size"])) & (unlike <= MOST_UNLIKE)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE):
        owner, ids, counts = shingles(list(texts_of(batch["text"])))
        cuts = np.searchsorted(owner, np.arange(1, batch.num_rows))
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array([x.tobytes() for x in np.split(ids, cuts)], pa.binary()),
             pa.array([x.astype(np.int32).tobytes() for x in np.split(counts, cuts)], pa.binary())],
            ["node", "ids", "counts"])


def _measured(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """``pairs`` with the distance of their bags, 1 less the overlap, and whether they are near copies."""
    names = pairs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(batch[c] for c in ("ids_a", "counts_a", "ids_b", "counts_b")))
            overlap = np.array([_overlap(*(x.as_buffer() for x in bags_of)) for bags_of in columns], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(1 - overlap), pa.array(overlap >= SIMILAR)],
                [*names, "distance", "linked"])

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    needed = possible_matches(bags, ends)

    def side(x: str) -> DataFrame:
        return needed.select(F.col("node").alias(x), F.col("ids").alias(f"ids_{x}"), F.col("counts").alias(f"counts_{x}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        *names, "ids_a", "counts_a", "ids_b", "counts_b").mapInArrow(
        measure, f"{', '.join(f'{c} long' for c in names)}, distance double, linked boolean")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each bag."""
    for batch in batches:
        for node, ids, counts in zip(*(batch[c] for c in ("node", "ids", "counts"))):
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), node.as_py())), pa.array(ids),
                 pa.array(np.frombuffer(counts.as_buffer(), np.int32))], ["node", "id", "count"])


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, as many as a near copy may lack and one more; ``rest`` counts from there on."""
    for batch in batches:
        for node, shingles_of in zip(batch["node"], batch["ranked"]):
            n, ids, counts = (np.asarray(shingles_of.values.field(c)) for c in ("n", "id", "count"))
            before = np.cumsum(counts) - counts
            size = int(counts.sum())
            rare = (before <= (1 - SIMILAR) * size + 1e-6) & (n > 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(int(rare.sum()), node.as_py())), pa.array(ids[rare]),
                 pa.array((size - before[rare]).astype(np.int64))], ["node", "id", "rest"])


def _partners(nodes: DataFrame, bags: DataFrame) -> DataFrame:
    """Pairs of ``nodes`` (node, trait, root) in different groups that share one of their rarest shingles.

    Near copies always do: a text without any rare shingle of the other lacks too
    much of it. So texts that only have a frequent passage in common don't meet.
    """
    elements = checkpointed(bags.join(nodes.select("node"), "node").mapInArrow(_elements, "node long, id long, count int"))
    spread = elements.groupBy("id").agg(F.count("*").alias("n"))
    ranked = elements.join(spread, "id").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "id", "count"))).alias("ranked"))
    rare = checkpointed(ranked.mapInArrow(_rarest, "node long, id long, rest long").join(nodes, "node"))
    others = rare.select("id", *(F.col(c).alias(f"{c}_b") for c in ("node", "trait", "root", "rest")))
    # Before the first shingle they share nothing is common, so the rest must hold the whole overlap.
    enough = F.least("rest", "rest_b") >= SIMILAR / (1 + SIMILAR) * (F.col("trait.size") + F.col("trait_b.size")) - 1e-6
    return rare.join(others, "id").where(
        (F.col("node") < F.col("node_b")) & (F.col("root") != F.col("root_b")) & enough & _close(F.col("trait"), F.col("trait_b"))) \
        .select("node", "root", "node_b", "root_b")


def _overlap(ids_a: bytes, counts_a: bytes, ids_b: bytes, counts_b: bytes) -> float:
    """Weighted Jaccard of two bags with sorted ids."""
    a, b = np.frombuffer(ids_a, np.uint64), np.frombuffer(ids_b, np.uint64)
    m, n = np.frombuffer(counts_a, np.int32), np.frombuffer(counts_b, np.int32)
    at = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    same = b[at] == a if len(b) else np.zeros(len(a), bool)
    shared = int(np.minimum(m[same], n[at[same]]).sum())
    total = int(m.sum()) + int(n.sum()) - shared
    return shared / total if total else 1.0


def _rooted(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` (doc_id, text_key, node), and the ``root`` of each text's class (text_key, doc_id, root).

    Null texts have no text_key, and their node is their root.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"),
        F.col("text").cast("string"))
    rows = checkpointed(keyed.mapInArrow(_bands, "doc_id long, text_key binary, size long, bands array<long>, "
                                          + ", ".join(f"{part} long" for part in SKETCHES))
                        .withColumn("node", F.monotonically_increasing_id()))
    # Exact copies are one node, which the first of them stands for.
    nodes = checkpointed(rows.where("text_key is not null").groupBy("text_key").agg(
        F.min_by(F.struct("node", "size", "bands", *SKETCHES), "node").alias("n"), F.min("doc_id").alias("doc_id"))
        .select("text_key", "doc_id", "n.*"))
    steps = Steps()
    # Most buckets hold one text, so sizes and sketches only join those that are shared.
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    traits = nodes.select("node", F.struct("size", *SKETCHES).alias("trait"))
    members = steps.put("members", members.join(shared, "bucket").join(traits, "node").select("node", "trait", "bucket"))
    # Only texts with a possible partner are read again; their bags are made once.
    sought = steps.put("sought", nodes.select("text_key", "node").join(members.select("node").distinct(), "node"))
    texts = possible_matches(keyed, sought.select("text_key")).join(sought, "text_key") \
        .groupBy("text_key", "node").agg(F.first("text").alias("text")).select("node", "text")
    bags = steps.put("bags", texts.mapInArrow(_bags, "node long, ids binary, counts binary"))

    roots = linked_groups(members, lambda pairs: _measured(pairs, bags),
                          close=_close, reach=lambda m, n: F.lit(1 - SIMILAR),
                          partners=lambda open_: _partners(open_, bags))
    steps.drop(docs.sparkSession, "sought", "bags")
    return rows.select("doc_id", "text_key", "node"), nodes.join(roots, "node", "left").select(
        "text_key", "doc_id", F.coalesce("root", "node").alias("root"))


def _classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and class_id of each row of ``docs`` (doc_id, text).

    A class is named by its smallest doc_id. If that is null or names another
    class already, the name is a number below all doc_ids.
    """
    rows, rooted = _rooted(docs)
    alone = rows.where("text_key is null").withColumnRenamed("node", "root")
    least = checkpointed(rooted.unionByName(alone).groupBy("root").agg(F.min("doc_id").alias("least")))
    owners = least.where("least is not null").groupBy("least").agg(F.min("root").alias("owner"))
    below = min(0, rows.agg(F.min("doc_id")).first()[0] or 0) - 1
    names = least.join(owners, "least", "left").select("root", F.when(F.col("root") == F.col("owner"), F.col("least"))
                                                       .otherwise(F.lit(below) - F.col("root")).alias("class_id"))
    classes = rooted.join(names, "root").select("text_key", "class_id")
    return rows.select("doc_id", "text_key").join(classes, "text_key").unionByName(
        alone.join(names, "root").select("doc_id", "text_key", "class_id"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and class_id of each row of ``docs`` (doc_id, text) that has a text."""
    return _classes(docs).where("text_key is not null")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its smallest doc_id."""
    return _classes(read(spark, root, "documents", "doc_id", "text")).select("doc_id", "class_id")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each class of near copies: its smallest doc_id.

    Rows with a null text stay. A null doc_id comes last. Of rows that repeat the
    doc_id and text, one stays.
    """
    _, rooted = _rooted(docs.where("text is not null"))
    kept = rooted.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("k"))
    key, own = unused_name(docs, "text_key"), unused_name(docs, "own_id")
    keyed = docs.withColumn(key, F.unhex(F.md5(F.col("text").cast("binary"))))
    kept = keyed.join(kept.select(F.col("k.doc_id").alias(own), F.col("k.text_key").alias(f"{key}_")),
                      (F.col(key) == F.col(f"{key}_")) & F.col("doc_id").cast("long").eqNullSafe(F.col(own)))
    return kept.dropDuplicates([own, key]).select(*docs.columns).unionByName(docs.where("text is null"))

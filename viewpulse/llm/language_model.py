"""Score texts with a bigram language model by deleted interpolation.

The probability of a token after another mixes three estimates: how often it
followed that token in the training texts, how often it occurs at all, and a
uniform one over all known tokens and an unknown one. The weights depend on how
frequent the token before is, in buckets that double. They are learned by
expectation-maximisation on part of the training texts, whose counts are
deleted from the estimates meanwhile.

**How it is distributed.** Documents are dealt to chunks of neighbouring rows.
Each chunk lists its distinct words and pairs with their counts; ranges of
their hashes are summed over all chunks, and each chunk gets back the totals
for its own list, in order. So every text is scored with exact counts of the
whole corpus, and no task ever holds more than a chunk or a range.

A text is its words in lower case (A to Z) and one end token, which also stands
before the first word. Null and empty texts are an end token. Repeated rows count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import fold, mix, read, texts_of, word_hashes
from viewpulse.session import checkpointed

CHUNK_ROWS = 4096
BASE_COUNT = 0.1  # added to every count of the base score
CONTEXTS = 40  # buckets of context frequency: 0, 1, 2-3, 4-7 and so on
BINS = 4  # per factor of ten, for the statistics that the weights are learned from
PRIOR = np.array([0.3, 0.6, 0.1])  # weights before any evidence: pair, word, uniform
_END, _LOW = np.uint64(0x243F6A8885A308D3), np.uint64(1)


def chunked(docs: DataFrame) -> DataFrame:
    """Add ``chunk`` and ``tuning`` (whether the chunk's counts are deleted to learn weights).

    ``docs`` must be a scan of Parquet files: a chunk is a range of a file's
    rows, which stays the same however the scan is split.
    """
    rows = max(1, min(CHUNK_ROWS, docs.count() // 20))
    name = F.xxhash64("_metadata.file_name", F.floor(F.col("_metadata.row_index") / rows))
    docs = docs.withColumn("chunk", name)
    least = docs.agg(F.min("chunk")).first()[0] or 0  # so that there is always one
    return docs.withColumn("tuning", (F.pmod("chunk", F.lit(10)) == 0) | (F.col("chunk") == least))


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens (odd) and of all pairs (even) of the texts, and the texts' lengths."""
    hash_of = word_hashes.__getitem__
    parts, end = [], np.array([_END])
    for text in texts:
        words = text.lower().split()
        parts += [np.fromiter(map(hash_of, words), np.uint64, len(words)), end]
    tokens = np.concatenate(parts or [end[:0]])
    before = np.concatenate([end, tokens[:-1]]) if len(tokens) else tokens
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(tokens))
    return mix(tokens) | _LOW, pairs & ~_LOW, np.array([len(p) + 1 for p in parts[::2]], np.int64)


def _pack(sorted_keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which Spark's compression shrinks."""
    steps = np.diff(sorted_keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    return counts.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _counted(docs: DataFrame, range_bits: int) -> DataFrame:
    """Per chunk and range of keys: the distinct keys, and their counts in training texts."""
    def flush(rows: list[tuple[bytes, bool]], chunk: int, tuning: bool) -> pa.RecordBatch:
        tokens, pairs, lengths = _keys([r[0] for r in rows])
        training = np.repeat(np.array([r[1] for r in rows], bool), lengths)
        keys = np.unique(np.concatenate([tokens, pairs]))
        found, n = np.unique(np.concatenate([tokens[training], pairs[training]]), return_counts=True)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, found)] = n
        starts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "range": pa.array([s[0] for s in spans], pa.int32()),
            "chunk": pa.array([chunk] * len(spans), pa.int64()),
            "tuning": pa.array([tuning] * len(spans), pa.bool_()),
            "keys": pa.array([_pack(keys[a:b]) for _, a, b in spans], pa.binary()),
            "counts": pa.array([_pack_counts(counts[a:b]) for _, a, b in spans], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now = [], None  # a chunk's rows follow each other
        for batch in batches:
            values = (batch[c].to_pylist() for c in ("chunk", "tuning", "training"))
            for text, chunk, tuning, training in zip(texts_of(batch["text"]), *values):
                if rows and now != (chunk, tuning):
                    yield flush(rows, *now)
                    rows = []
                now = (chunk, tuning)
                rows.append((text, training))
        if rows:
            yield flush(rows, *now)

    return docs.select("text", "chunk", "tuning", "training").mapInArrow(
        count, "range int, chunk long, tuning boolean, keys binary, counts binary")


def _totals(counted: DataFrame) -> DataFrame:
    """Sum each range over all chunks; give each chunk the totals of its keys, in key order.

    ``kept`` leaves out the chunks that weights are learned on, ``all`` has
    them too. Rows without a chunk hold the number of tokens and of distinct
    tokens, for both.
    """
    def add(group: pa.Table) -> pa.Table:
        chunks, tuning = group["chunk"].to_pylist(), group["tuning"].to_pylist()
        lists = [_unpack(x.as_py()) for x in group["keys"]]
        n = np.concatenate([_unpack_counts(x.as_py()) for x in group["counts"]])
        kept = n * np.repeat(~np.array(tuning, bool), [len(x) for x in lists])
        keys, where = np.unique(np.concatenate(lists), return_inverse=True)
        sums = [np.bincount(where, x, len(keys)).astype(np.int64) for x in (kept, n)]
        token = (keys & _LOW).astype(bool)
        own: dict[int, list[np.ndarray]] = {}
        at = 0
        for chunk, x in zip(chunks, lists):
            own.setdefault(chunk, []).append(where[at:at + len(x)])
            at += len(x)
        own_keys = {c: x[0] if len(x) == 1 else np.unique(np.concatenate(x)) for c, x in own.items()}
        size = [np.array([s[token].sum(), (s[token] > 0).sum()]) for s in sums]
        return pa.table({
            "chunk": pa.array([*own_keys, None], pa.int64()),
            "range": pa.array([group["range"][0].as_py()] * (len(own_keys) + 1), pa.int32()),
            "kept": pa.array([*(_pack_counts(sums[0][k]) for k in own_keys.values()), _pack_counts(size[0])], pa.binary()),
            "all": pa.array([*(_pack_counts(sums[1][k]) for k in own_keys.values()), _pack_counts(size[1])], pa.binary())})

    return counted.groupBy("range").applyInArrow(add, "chunk long, range int, kept binary, all binary")


def _estimates(texts: list[bytes], totals: pa.Table, column: str) -> tuple[np.ndarray, ...]:
    """For each token of a chunk: its count, its count after the token before, and that one's count; text lengths."""
    tokens, pairs, lengths = _keys(texts)
    order = np.argsort(totals["range"].to_numpy())
    counts = np.concatenate([_unpack_counts(totals[column][int(i)].as_py()) for i in order])
    where = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)[1]
    count, pair = counts[where[:len(tokens)]], counts[where[len(tokens):]]
    # The first text begins after an end token, and its chunk ends with one.
    return count, pair, np.concatenate([count[-1:], count[:-1]]), lengths


def _context(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(before.astype(np.float64))[1], CONTEXTS - 1)


def _statistics(docs: DataFrame, totals: DataFrame, n_tokens: int, n_distinct: int) -> np.ndarray:
    """Tokens of the deleted texts by context bucket and (rounded) estimates: bucket, pair, word, number."""
    def describe(texts: pa.Table, own: pa.Table) -> pa.Table:
        flags = np.array(texts["training"].to_pylist(), bool)
        count, pair, before, lengths = _estimates(list(texts_of(texts["text"].combine_chunks())), own, "kept") \
            if len(flags) else (np.zeros(0, np.int64),) * 4
        training = np.repeat(flags, lengths)
        estimates = [pair / np.maximum(before, 1), count / max(1, n_tokens)]
        bins = [np.where(p > 0, np.round(BINS * np.log10(np.maximum(p, 1e-18))), -99).astype(np.int64) for p in estimates]
        rows, n = np.unique(np.stack([_context(before), *bins])[:, training], axis=1, return_counts=True)
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("context", "pair", "word", "n"), [*rows, n])})

    tuning = docs.where("tuning").select("chunk", "text", "training")
    found = (tuning.groupBy("chunk").cogroup(totals.groupBy("chunk"))
             .applyInArrow(describe, "context long, pair long, word long, n long")
             .groupBy("context", "pair", "word").agg(F.sum("n").alias("n")).collect())
    return np.array([tuple(r) for r in found], np.float64).reshape(-1, 4)


def learn_weights(statistics: np.ndarray, n_distinct: int, steps: int = 100) -> np.ndarray:
    """Weights of the pair, word and uniform estimates by context bucket, by expectation-maximisation."""
    weights = np.tile(PRIOR, (CONTEXTS, 1))
    context = statistics[:, 0].astype(int)
    value = lambda b: np.where(b == -99, 0.0, 10 ** (b / BINS))
    estimates = np.column_stack([value(statistics[:, 1]), value(statistics[:, 2]),
                                 np.full(len(statistics), 1 / (n_distinct + 1))])
    for _ in range(steps):
        share = weights[context] * estimates
        share *= (statistics[:, 3] / share.sum(axis=1))[:, None]
        credit = np.tile(PRIOR * 10, (CONTEXTS, 1))  # worth ten tokens
        np.add.at(credit, context, share)
        weights = credit / credit.sum(axis=1, keepdims=True)
    weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())]  # after an unknown token no pair is known
    return weights


def model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; a scan of Parquet files), learning where ``training`` holds.

    Returns doc_id, training, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (single tokens with 0.1 added to each count)
    and score (the model), both base-10 logarithms of the text's probability.
    """
    docs = chunked(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "chunk", "tuning",
                                F.coalesce(training, F.lit(False)).alias("training"))
    n_chunks = docs.select("chunk").distinct().count()
    totals = checkpointed(_totals(_counted(docs, max(1, int(n_chunks).bit_length()))))
    sizes = [(_unpack_counts(r["kept"]), _unpack_counts(r["all"])) for r in
             totals.where("chunk is null").select("kept", "all").toLocalIterator()]
    (kept_tokens, kept_distinct), (n_tokens, n_distinct) = np.sum(sizes, axis=0).tolist() if sizes else ((0, 0), (0, 0))
    totals = totals.where("chunk is not null")
    weights = learn_weights(_statistics(docs, totals, kept_tokens, kept_distinct), kept_distinct)
    base_total = np.log10(n_tokens + BASE_COUNT * (n_distinct + 1))

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        count, pair, before, lengths = _estimates(list(texts_of(texts["text"].combine_chunks())), own, "all")
        mixed = np.einsum("ij,ji->i", weights[_context(before)], np.stack([
            pair / np.maximum(before, 1), count / max(1, n_tokens), np.full(len(count), 1 / (n_distinct + 1))]))
        starts = np.cumsum(lengths) - lengths
        per_text = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": pa.array(lengths),
            "n_known": pa.array(per_text((count > 0).astype(np.int64))),
            "train_tokens": pa.array([n_tokens] * len(lengths), pa.int64()),
            "base_score": pa.array(per_text(np.log10(count + BASE_COUNT) - base_total)),
            "score": pa.array(per_text(np.log10(mixed)))})

    return docs.select("chunk", "doc_id", "text", "training").groupBy("chunk").cogroup(totals.groupBy("chunk")) \
        .applyInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
                             "base_score double, score double")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model trained on nine tenths of them."""
    scores = model_scores(read(spark, root, "documents"), fold(F.col("doc_id"), 10) != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

"""Find and remove training documents that hold passages of a benchmark.

Documents are taken in shards of a bounded number of words. Each shard gets a
*suffix array*: its word positions, sorted by the words that follow, so all places
where some passage occurs lie next to each other. A binary search for every
suffix of the benchmark then gives its verbatim matches and where they are. A
long document goes in as overlapping parts, so no match is lost and memory stays
bounded.

A *window* is a run of consecutive words of an item, ten by default; an item with
fewer words is one window. Shorter matches are chance and don't count.

Words that the benchmark never uses can't be part of a match and all get the
number 0. The suffix array leaves out positions whose first words start no suffix
of the benchmark, so it is small where documents are clean.

A null text has no words. A null item_id isn't listed, but its passages still count
as hits. Repeated documents each get their row, repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import read, slices, texts_of, unused_name
from viewpulse.session import checkpointed

WINDOW = 10
# Words of the benchmark that a worker holds at a time, and of one part of a long item.
BLOCK_WORDS, PART_WORDS = 2_000_000, 2_000
# Bytes of documents in a shard, and of a text that are split into words together.
SHARD_BYTES, STRETCH = 16 << 20, 4 << 20
FOUND = "n_words long, n_hit long, item_ids array<string>, passages array<struct<start: long, n_words: long>>"
PARTS = "item_id string, start long, words string, n_words long"
LONGEST = "item_id string, n_words long, item_word long, doc_id long, doc_word long"
# Characters between words become spaces, A-Z become a-z. Other ASCII letters and
# digits and all characters beyond ASCII belong to words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, a stretch of it at a time."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = start + STRETCH
        if end < len(text):
            end = text.rfind(b" ", start, end)
            end = end if end > start else text.find(b" ", start + STRETCH)
            end = end if end > start else len(text)
        yield text[start:end].split()
        start = end


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges that begin at ``starts`` and hold ``counts`` numbers."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def pack(words: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The ``n`` words from each position on, as one number each."""
    keys = np.zeros(len(words), np.int64)
    for i in range(n):
        keys <<= bits
        keys[:len(words) - i] |= words[i:]
    return keys


class Passages:
    """Benchmark items, or parts of long ones, as one array of word numbers with 0 between them."""

    def __init__(self, items: list[tuple[str | None, int, str]], window: int):
        """``items``: the item's id, the words of it before this part, and the part's words."""
        self.numbers: dict[bytes, int] = {}
        words, sizes = [0], []
        for _, _, part in items:
            split = part.encode().split(b" ")
            sizes.append(len(split))
            words += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split] + [0]
        self.words, self.window = np.array(words, np.int32), window
        self.ids, before = [i for i, _, _ in items], np.array([b for _, b, _ in items], np.int64)
        # All suffixes that hold a window: item, place here and in the item, size of the window, words left.
        sizes = np.array(sizes, np.int64)
        least = np.minimum(sizes, window)
        counts, starts = sizes - least + 1, np.cumsum(sizes + 1) - sizes
        self.item = np.repeat(np.arange(len(items)), counts)
        self.at = ranges(starts, counts)
        self.item_word = self.at - (starts - before)[self.item]
        self.size, self.left = least[self.item], (starts + sizes)[self.item] - self.at
        # So many words fit into 63 bits, to be compared at once. A window may have fewer.
        self.bits = max(1, len(self.numbers).bit_length())
        self.first = min(63 // self.bits, window)
        rest = self.bits * np.maximum(self.first - self.size, 0)
        self.low = pack(self.words, self.first, self.bits)[self.at] >> rest << rest
        self.high = self.low + (1 << rest) - 1
        # Where a match can start: a hash table of first words, and the words that short windows start with.
        self.shift = np.uint64(64 - max(16, int(16 * len(self.at)).bit_length()))
        self.starts = np.zeros(1 << 64 - int(self.shift), bool)
        self.starts[self._slot(self.low[rest == 0])] = True
        self.short = np.zeros(len(self.numbers) + 1, bool)
        self.short[self.words[self.at[rest > 0]]] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def candidates(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """All positions where a window may occur, and few others."""
        return np.flatnonzero(self.starts[self._slot(keys)] | self.short[words])


class SuffixArray:
    """Positions of a shard where a window may occur, sorted by the words that follow.

    The first few words are compared as one number; positions that are still equal
    by the next ones, and so on up to ``depth`` words or a word 0.
    """

    def __init__(self, words: np.ndarray, passages: Passages, depth: int):
        step, bits, keys = passages.first, passages.bits, pack(words, passages.first, passages.bits)
        order = passages.candidates(words, keys)
        order = order[np.argsort(keys[order])]
        self.words, self.order, self.keys = words, order, keys[order]
        group, tied, next_, length = np.zeros(len(order), np.int64), np.arange(len(order)), self.keys, step
        while len(tied):
            old = group[tied]
            differs = np.insert((old[1:] != old[:-1]) | (next_[1:] != next_[:-1]), 0, True)
            group[tied] = np.maximum.accumulate(np.where(differs, tied, 0))
            equal = ~differs[1:]
            goes_on = np.logical_and.reduce([next_ >> i * bits & (1 << bits) - 1 for i in range(step)])
            tied = tied[(np.append(equal, False) | np.insert(equal, 0, False)) & goes_on]
            if length >= depth:
                break
            next_ = keys[np.minimum(order[tied] + length, len(words) - 1)]
            by = np.lexsort((next_, group[tied]))
            order[tied], next_, length = order[tied][by], next_[by], length + step

    def _narrowed(self, low: np.ndarray, high: np.ndarray, depth: int,
                  word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary search: of each range of entries, the part with ``word`` after ``depth`` others."""
        bounds = []
        for above in (0, 1):
            lo, hi = low.copy(), high.copy()
            while (open_ := lo < hi).any():
                middle = (lo + hi) >> 1
                found = self.words[self.order[np.where(open_, middle, 0)] + depth]
                before = open_ & (found < word + above)
                lo, hi = np.where(before, middle + 1, lo), np.where(open_ & ~before, middle, hi)
            bounds.append(lo)
        return bounds[0], bounds[1]

    def search(self, passages: Passages, longest: bool = False) -> tuple[np.ndarray, ...]:
        """Find every suffix of the passages: suffix, words matched, and the range of its matches.

        A suffix matches with its window or, for ``longest``, with as many words as it can.
        """
        low = np.searchsorted(self.keys, passages.low)
        high = np.searchsorted(self.keys, passages.high, side="right")
        suffix, depth, found = np.flatnonzero(low < high), passages.first, []
        low, high = low[suffix], high[suffix]
        while True:
            more = (passages.left if longest else passages.size)[suffix] > depth
            lo, hi = low.copy(), low.copy()
            lo[more], hi[more] = self._narrowed(low[more], high[more], depth,
                                                passages.words[passages.at[suffix[more]] + depth])
            done = (lo >= hi) & (passages.size[suffix] <= depth)
            found.append((suffix[done], np.minimum(depth, passages.left[suffix[done]]), low[done], high[done]))
            on = lo < hi
            suffix, low, high, depth = suffix[on], lo[on], hi[on], depth + 1
            if not len(suffix):
                return tuple(np.concatenate(c) for c in zip(*found))


class Shard:
    """Documents as word numbers, with 0 between them."""

    def __init__(self, texts: Iterator[bytes], passages: Passages):
        self.n_words, words, parts, place = [], [np.zeros(1, np.int32)], [], 1
        overlap = passages.window - 1
        for row, text in enumerate(texts):
            n, tail = 0, np.empty(0, np.int32)
            for split in words_of(text):
                part = np.fromiter(map(passages.numbers.get, split, repeat(0)), np.int32, len(split))
                part = np.concatenate((tail, part)) if n else part
                parts.append((place, row, n - len(tail)))
                words += [part, np.zeros(1, np.int32)]
                place, n, tail = place + len(part) + 1, n + len(split), part[max(0, len(part) - overlap):]
            self.n_words.append(n)
        self.words = np.concatenate([*words, np.zeros(PART_WORDS + overlap, np.int32)])
        self.parts = np.array(parts, np.int64).reshape(-1, 3)

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each place and the number of its word there."""
        starts, rows, before = self.parts.T
        part = np.searchsorted(starts, places, side="right") - 1
        return rows[part], places - starts[part] + before[part]


def _merged(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of words by row and start, with those that touch or overlap made one."""
    by = np.lexsort((starts, rows))
    rows, starts, ends = rows[by], starts[by], ends[by]
    far = int(ends.max(initial=0)) + 2  # keeps rows apart
    reach = np.maximum.accumulate(ends + rows * far)
    new = np.flatnonzero(np.insert(starts[1:] + rows[1:] * far > reach[:-1], 0, True)[:len(rows)])
    last = np.append(new[1:], len(rows))[:len(new)] - 1
    return rows[new], starts[new], reach[last] - rows[new] * far


def _hits(shard: Shard, passages: Passages) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Hit stretches (row, start, end), and the pairs of row and item with a window there."""
    array = SuffixArray(shard.words, passages, passages.window)
    suffix, size, low, high = array.search(passages)
    # Equal windows have the same matches, which are read once.
    _, one, window = np.unique(low * (passages.window + 1) + size, return_index=True, return_inverse=True)
    counts = (high - low)[one]
    row, word = shard.locate(array.order[ranges(low[one], counts)])
    of_row = np.unique(np.repeat(np.arange(len(one)), counts) * len(shard.n_words) + row)
    of_window = np.unique(window * len(passages.ids) + passages.item[suffix])
    # Join rows and items that have a window in common.
    seen, first = of_window // len(passages.ids), of_row // len(shard.n_words)
    begin, end = np.searchsorted(seen, first), np.searchsorted(seen, first, side="right")
    items = of_window[ranges(begin, end - begin)] % len(passages.ids)
    rows = np.repeat(of_row % len(shard.n_words), end - begin)
    return (row, word, word + np.repeat(size[one], counts)), np.unique(rows * len(passages.ids) + items)


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Passages]:
    """The items in blocks of about ``block_words`` words, long items in overlapping parts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), texts_of(batch["text"])):
                words = [w for part in words_of(text) for w in part]
                for start in range(0, max(min(len(words), 1), len(words) - window + 1), PART_WORDS):
                    part = words[start:start + PART_WORDS + window - 1]
                    rows.append((item, start, b" ".join(part).decode("utf-8", "replace"), len(part)))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("item_id", "start", "words", "n_words"), r)) for r in rows],
                pa.schema([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.string()),
                           ("n_words", pa.int64())]))

    parts = checkpointed(benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
                         .mapInArrow(cut, PARTS).distinct())
    blocks = -(-(parts.agg(F.sum("n_words")).first()[0] or 0) // block_words)
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item_id", "start", "words"), F.lit(blocks)) == block)
        if items := [tuple(r) for r in rows.select("item_id", "start", "words").collect()]:
            yield Passages(items, window)


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find the passages of ``benchmark`` (item_id, text) in ``docs`` (text, any others).

    Adds n_words, n_hit (words inside an occurrence of a window), item_ids (items
    with an occurring window, sorted) and passages (start and length in words of each
    run of hit words); a new column whose name is taken gets an underscore before it.
    A benchmark beyond ``block_words`` words is searched for in blocks, with the
    documents written in between.
    """
    spark, columns = docs.sparkSession, docs.columns
    empty = F.from_json(F.lit("{}"), FOUND)
    found = docs.select("*", *[empty[n].alias(unused_name(docs, n))
                               for n in ("n_words", "n_hit", "item_ids", "passages")])
    earlier_items, earlier_passages = found.columns[-2:]
    schema = found.schema
    runs = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = place.value
        for batch in slices(batches, SHARD_BYTES):
            shard = Shard(texts_of(batch["text"]), passages)
            n = batch.num_rows
            (row, start, end), pairs = _hits(shard, passages)
            items: list[set] = [set(known or ()) for known in batch[earlier_items].to_pylist()]
            for pair in pairs.tolist():
                if (item := passages.ids[pair % len(passages.ids)]) is not None:
                    items[pair // len(passages.ids)].add(item)
            earlier = [(r, p["start"], p["start"] + p["n_words"]) for r, known in
                       enumerate(batch[earlier_passages].to_pylist()) for p in known or ()]
            row, start, end = _merged(*np.concatenate(
                ([row, start, end], np.array(earlier, np.int64).reshape(-1, 3).T), axis=1))
            offsets = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
            hit = np.bincount(row, end - start, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(columns)], pa.array(shard.n_words, pa.int64()), pa.array(hit),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                     [pa.array(start), pa.array(end - start)], fields=list(runs.value_type)))],
                batch.schema.names)

    blocks = _blocks(benchmark, window, block_words)
    place = spark.sparkContext.broadcast(next(blocks, Passages([], window)))
    found = found.mapInArrow(search, schema)
    for block in blocks:
        found = checkpointed(found)
        place = spark.sparkContext.broadcast(block)
        found = found.mapInArrow(search, schema)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, unchanged."""
    found = contaminated(docs, benchmark, window)
    return found.where(F.col(unused_name(docs, "n_hit")) == 0).select(*docs.columns)


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each item's longest verbatim match in ``docs`` (doc_id, text), and where it is.

    Returns item_id, n_words, item_word and doc_id, doc_word (words before the match).
    Items without a match of a window have no row. Ties go to the first place in the
    item, then to the smallest doc_id and the first place there.
    """
    found = None
    for block in _blocks(benchmark, window, BLOCK_WORDS):
        place = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], place=place) -> Iterator[pa.RecordBatch]:
            passages = place.value
            for batch in slices(batches, SHARD_BYTES):
                shard, ids = Shard(texts_of(batch["text"]), passages), batch["doc_id"].to_pylist()
                array = SuffixArray(shard.words, passages, PART_WORDS + passages.window)
                suffix, size, low, high = array.search(passages, longest=True)
                best = np.zeros(len(passages.ids), np.int64)
                np.maximum.at(best, passages.item[suffix], size)
                top = np.flatnonzero(size == best[passages.item[suffix]])
                rows = {}
                for i in top[np.argsort(passages.at[suffix[top]])]:
                    item = int(passages.item[suffix[i]])
                    if item not in rows:
                        row, word = shard.locate(array.order[low[i]:high[i]])
                        doc, at = min(((ids[r] is None, ids[r] or 0), w) for r, w in zip(row.tolist(), word.tolist()))
                        rows[item] = (passages.ids[item], int(size[i]), int(passages.item_word[suffix[i]]),
                                      None if doc[0] else doc[1], at)
                names = [c.split()[0] for c in LONGEST.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if n == "item_id" else pa.int64()) for n, c in
                     zip(names, list(zip(*rows.values())) or [()] * 5)], names)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LONGEST)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], LONGEST)
    best = F.min(F.struct(-F.col("n_words"), "item_word", F.col("doc_id").isNull(), "doc_id", "doc_word"))
    return found.groupBy("item_id").agg(best.alias("b")).select(
        "item_id", (-F.col("b.col1")).alias("n_words"), "b.item_word", "b.doc_id", "b.doc_word")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their words, hit words and a digest of the benchmark items found."""
    found = contaminated(read(spark, root, "documents", "doc_id", "text"),
                         read(spark, root, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

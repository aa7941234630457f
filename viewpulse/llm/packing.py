"""Pack tokenised documents into sequences of fixed capacity by sums of squares.

Every document becomes its token ids and one end id. Only documents longer
than the capacity are cut, into full pieces and a shorter last one. Pieces are
then placed one by one: among all gaps that open sequences have, and a new
sequence, a piece takes the place after which the sum over all gaps of the
squared number of open sequences with that gap is smallest. This keeps the
gaps varied, so later pieces of any length find one that fits exactly.

The squares need only a count per gap, so a group of tens of thousands of
pieces packs in seconds and loses next to nothing against packing all at once.
Texts are tokenised where they lie; only pieces (a few numbers each) are
shuffled, to random groups of bounded size.

Null and empty texts are one end id. Repeated rows are packed as often as they
occur. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import read, slices, texts_of
from viewpulse.session import checkpointed

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins what lies on both sides of
    it, so a text's ids are its words' ids in order. Words repeat, so each is
    encoded once. A full table is cleared; that costs time and changes nothing.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.max_words = max_words
        # Letters that composing and lower-casing leave as they are, then marks
        # other than apostrophes: the tokenizer splits a word between the two.
        self.parts = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
        self.letters = _byte_letters()
        # Checked once: the short way must give the ids of the long way.
        self.short = self._short("straße") == self._encode("straße") \
            and self._encode("Aß,") == self._short("aß") + self._encode(",")

    def _encode(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _short(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode("utf-8", "replace")
        parts = self.short and self.parts(word.lower())
        if not parts:
            ids = self._encode(word)
        elif parts[1] == word:
            ids = self._short(word)
        else:  # the parts are likely known
            ids = self[parts[1].encode()] + (self[parts[2].encode()] if parts[2] else b"")
        if len(self) >= self.max_words:
            self.clear()
        self[raw] = ids
        return ids


def _byte_letters() -> str:
    """The printable letter that byte-level vocabularies write for each byte, in byte order.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


_word_ids: dict[int, WordIds] = {}


def _ids_for(tokenizer_json: str) -> WordIds:
    """This worker's table for the tokenizer, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _word_ids:
        _word_ids.clear()
        _word_ids[key] = WordIds(tokenizer_json)
    return _word_ids[key]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what exceeds ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length, and ids_crc32, the CRC-32 of the piece's little-endian 32-bit ids.
    """
    end, step = struct.pack("<I", end_id), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _ids_for(tokenizer_json).__getitem__
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                ids = b"".join(map(ids_of, text.split())) + end
                rows += [(doc, i, at // 4, min(step, len(ids) - at) // 4,
                          zlib.crc32(ids[at:at + step]))
                         for i, at in enumerate(range(0, len(ids), step))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64())
                 for n, c in zip(NAMES, columns)], NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(cut, PIECE_SCHEMA)


NAMES = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing: each piece's bin and its offset there, in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open bins by gap; full bins don't count
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        change = count[:capacity + 1 - size] - count[size:] + 1
        change[0] -= 1 if size < capacity else 0  # filling a bin leaves no open bin behind
        change[count[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = count[capacity - size] + 1 if size < capacity else 0  # a new bin
        gap = int(change.argmin()) + size
        if gap == capacity:
            bin_, n_bins = n_bins, n_bins + 1
        else:
            bin_ = bins_by_gap[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = bin_, capacity - gap
        if gap > size:
            bins_by_gap[gap - size].append(bin_)
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 4096, group_size: int = 50_000) -> DataFrame:
    """Place pieces (as from :func:`token_pieces`) into sequences of ``capacity`` tokens.

    Adds sequence_id and offset; offsets in a sequence run gapless from 0.
    Pieces are dealt to groups of about ``group_size`` by a hash of their
    content; long pieces go first, as short ones fit nearly anywhere.
    """
    pieces = checkpointed(pieces)
    groups = -(-pieces.count() // group_size) or 1

    def place_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                  ascending=[False, True, True, True])
        bins, offsets = place(group["length"].to_numpy(), capacity)
        return group.drop(columns="packing_group").assign(
            sequence_id=key[0] * (1 << 32) + bins, offset=offsets)

    # Equal rows must not meet in one group, so a number that rises along the
    # written table joins the hash.
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(
        "doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(place_group, PACKED_SCHEMA)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text. It travels with the tasks, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(token_pieces(read(spark, root, "documents", "doc_id", "text"), tokenizer))

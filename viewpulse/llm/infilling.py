"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A model learns to fill gaps from documents that are cut in three and put
together anew, with a mark before each part. Nothing is copied while a document
is cut and arranged: a *piece table* describes a text as a run of pieces, each
naming a buffer that never changes and a stretch of it. Cutting splits a piece,
arranging puts pieces in another order, the inverse order restores the text,
and hashes read the pieces one by one.

The cuts fall between words and depend only on a seed and the document's id, so
reruns agree. A null text counts as empty, a null id as an empty id, and rows
with the same id are cut by the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import read, slices, texts_of, unused_name

# The parts of a document, and the mark that goes before each in the output.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
# The order of the parts by form. A plain document stays as it is.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
FORM_SCHEMA = ("n long, form string, prefix_chars long, middle_chars long, output string, "
               "output_sha256 string")
RESTORED_SCHEMA = "restored string, restored_sha256 string"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes of a text that are looked at together.
_STRETCH = 4 << 20


class PieceTable:
    """A text as pieces (buffer, start, end) over buffers that never change."""

    def __init__(self, pieces: list[tuple[bytes, int, int]]):
        self.pieces = pieces

    @classmethod
    def over(cls, buffer: bytes) -> PieceTable:
        return cls([(buffer, 0, len(buffer))])

    def cut(self, *offsets: int) -> list[PieceTable]:
        """The parts between the rising ``offsets``, counted in bytes of this text."""
        parts, bounds, at = [PieceTable([])], list(offsets), 0
        for buffer, start, end in self.pieces:
            while bounds and bounds[0] - at <= end - start:
                split = start + bounds.pop(0) - at
                parts[-1].pieces.append((buffer, start, split))
                parts.append(PieceTable([]))
                at, start = at + split - start, split
            parts[-1].pieces.append((buffer, start, end))
            at += end - start
        return parts

    @classmethod
    def joined(cls, parts: list[PieceTable]) -> PieceTable:
        return cls([piece for part in parts for piece in part.pieces])

    def stretches(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield memoryview(buffer)[start:end]

    def text(self) -> bytes:
        return b"".join(self.stretches())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch)
        return digest.hexdigest()

    def characters(self) -> int:
        """Code points: the bytes that don't continue another one."""
        return sum(int(np.count_nonzero(np.frombuffer(view[i:i + _STRETCH], np.int8) >= -0x40))
                   for view in self.stretches() for i in range(0, len(view), _STRETCH))


def _word_ends(text: bytes, start: int) -> np.ndarray:
    """Where words end that have their last byte in the stretch from ``start``."""
    space = _SPACE[np.frombuffer(text[start:start + _STRETCH + 1], np.uint8)]
    if start + _STRETCH >= len(text):
        space = np.append(space, True)  # the text's end also ends a word
    return start + 1 + np.flatnonzero(space[1:] & ~space[:-1])


class Units:
    """The units a text can be cut between: words with the space before them, then any space left."""

    def __init__(self, text: bytes):
        self.text, self.last = text, (None, np.empty(0, np.int64))
        self.words = [len(self._ends(i)) for i in range(0, len(text), _STRETCH)]
        self.count = sum(self.words) + bool(text and _SPACE[text[-1]])

    def _ends(self, start: int) -> np.ndarray:
        if self.last[0] != start:
            self.last = (start, _word_ends(self.text, start))
        return self.last[1]

    def end(self, units: int) -> int:
        """The offset in bytes after the first ``units`` units."""
        if units == 0:
            return 0
        for i, words in enumerate(self.words):
            if units <= words:
                return int(self._ends(i * _STRETCH)[units - 1])
            units -= words
        return len(self.text)


def arranged(text: bytes, doc_id: int | None, seed: int = 42, percent: int = 50,
             suffix_first: int = 80) -> tuple[int, str, list[PieceTable], PieceTable]:
    """Cut and arrange one text: its units, form, parts and the output.

    ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent
    begin with the suffix. Texts that are empty or hold a mark stay plain.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    units, whole = Units(text), PieceTable.over(text)
    if not text or any(mark in text for mark in MARKS.values()) or h3 % 100 >= percent:
        return units.count, "plain", [], whole
    form = "spm" if h4 % 100 < suffix_first else "psm"
    cuts = sorted((h1 % (units.count + 1), h2 % (units.count + 1)))
    parts = dict(zip(("prefix", "middle", "suffix"), whole.cut(*map(units.end, cuts))))
    output = [part for name in FORMS[form] for part in (PieceTable.over(MARKS[name]), parts[name])]
    return units.count, form, [parts["prefix"], parts["middle"]], PieceTable.joined(output)


def restored(output: bytes, form: str) -> PieceTable:
    """The text that ``output`` was made from. The marks in it say where its parts are."""
    whole = PieceTable.over(output)
    if form == "plain":
        return whole
    cuts, at = [], 0
    for name in FORMS[form]:
        at = output.index(MARKS[name], at)
        cuts += [at, at + len(MARKS[name])]
        at = cuts[-1]
    parts = dict(zip(FORMS[form], whole.cut(*cuts)[2::2]))
    return PieceTable.joined([parts["prefix"], parts["middle"], parts["suffix"]])


def _with_columns(df: DataFrame, schema: str, inputs: list[str], row_of) -> DataFrame:
    """Add the columns of ``schema``, which ``row_of`` makes from the ``inputs`` of each row."""
    fields = [c.split() for c in schema.split(", ")]
    names, kinds = [unused_name(df, n) for n, _ in fields], [k for _, k in fields]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=inputs[0]):
            rows = [row_of(*values) for values in zip(
                texts_of(batch[inputs[0]]), batch[inputs[1]].to_pylist())]
            columns = [pa.array(c, pa.int64()) if k == "long" else pa.array(c, pa.binary()).cast(pa.string())
                       for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    return df.mapInArrow(add, df.select("*", *[F.lit(None).cast(k).alias(n) for n, k in zip(names, kinds)]).schema)


def infilled(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``docs`` (doc_id, text, any others) for fill-in-the-middle training.

    Adds n (units the text can be cut between), form (plain, psm or spm),
    prefix_chars and middle_chars (code points; null when plain), output (the
    rearranged text) and output_sha256. Every row is kept. A new column whose name is
    taken gets an underscore before it.
    """
    def row(text: bytes, doc_id: int | None) -> tuple:
        n, form, parts, output = arranged(text, doc_id, seed, percent, suffix_first)
        sizes = [part.characters() for part in parts] or [None, None]
        return n, form.encode(), *sizes, output.text(), output.sha256().encode()

    return _with_columns(docs, FORM_SCHEMA, ["text", "doc_id"], row)


def restore(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Rebuild each text from its output and form: adds restored and restored_sha256.

    A null output counts as empty, a null form as plain.
    """
    def row(text: bytes, form: str | None) -> tuple:
        text = restored(text, form or "plain")
        return text.text(), text.sha256().encode()

    return _with_columns(docs, RESTORED_SCHEMA, [output, form], row)


def infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and hashes of every document's rearranged text, and of the text restored from it."""
    docs = infilled(read(spark, root, "documents", "doc_id", "text"))
    return restore(docs.drop("text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")

"""What the corpus operators share: reading the tables and staging small results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.relational import flag_possible_match, unused_name

# A word is a run of characters other than ASCII white space. Python's
# bytes.split() cuts at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"
# Memory that a worker's table of words may take; beyond that it starts anew.
MAX_WORD_BYTES = 32 << 20
SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table below ``root``."""
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def fold(doc_id: Column, folds: int) -> Column:
    """A repeatable fold of a document: CRC-32 of its id as text, modulo ``folds``.

    A null id counts as an empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def word_count(text: Column) -> Column:
    """Words in a text; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key may be in ``keys``, a table of one column that ``df`` has too.

    No match is missing, but a few rows in excess are left, so a join still has to follow.
    It then needn't shuffle the large rows that have no partner.
    """
    found = unused_name(df, "key_found")
    return flag_possible_match(df, keys, found).where(found).select(*(F.col(f"`{c}`") for c in df.columns))


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null becomes an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20,
           column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        rows = max(1, min(batch.num_rows, int(
            batch.num_rows * max_bytes / max(1, batch.column(column).nbytes))))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class _WordHashes(dict):
    """64-bit hashes of frequent words; a full table is cleared."""

    taken = 0

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:  # longer ones hardly come again
            self.taken += len(word) + 150  # with the entry, its key and its value
            if self.taken > MAX_WORD_BYTES:
                self.clear()
                self.taken = len(word) + 150
            self[word] = value
        return value


word_hashes = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

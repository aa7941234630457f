"""Count the tokens of every document under a unigram model.

A pre-token (a word with the mark for the space before it) splits into the
vocabulary pieces whose log probabilities have the largest sum; of equal sums
the one with fewer pieces counts. Characters that no piece covers count one
token for each of their UTF-8 bytes.

The best score of a prefix doesn't depend on what follows. So the distinct
pre-tokens of a slice of the input go into a trie, and each node's score and
count are computed once for all words that share the prefix. The nodes where
words end give those words' counts. Walking the words in sorted order visits
the trie depth first, so only the path to the current node is kept. A worker
keeps the counts of words it has met, up to a bound.

Null and blank texts have no tokens. Repeated rows are counted each by itself.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import read, slices, texts_of

SPACE = "▁"
MAX_WORDS = 1_500_000


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary whose pieces are listed by frequency.

    The file holds ranks, not probabilities; by Zipf's law the piece of rank r
    has a probability in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


def trie_counts(words: Iterable[str], pieces: dict[str, float], longest: int | None = None) -> Iterator[int]:
    """Token counts of sorted words, each trie node computed once.

    ``path`` holds the characters from the root to the current node, and for
    each node on it the best score and the number of pieces that reach it.
    """
    longest = longest or max(map(len, pieces), default=1)
    uncovered = min(pieces.values(), default=0.0) - 10  # a byte costs more than any piece
    score_of, path, scores, counts = pieces.get, "", [0.0], [0]
    for word in words:
        shared, most = 0, min(len(path), len(word))
        if word.startswith(path):
            shared = len(path)
        else:
            while shared < most and path[shared] == word[shared]:
                shared += 1
        del scores[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "replace"))
            best, count = scores[end - 1] + uncovered * n_bytes, counts[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                piece = score_of(word[start:end])
                if piece is not None:
                    piece += scores[start]
                    if piece > best or piece == best and counts[start] < count:
                        best, count = piece, counts[start] + 1
            scores.append(best)
            counts.append(count)
        path = word
        yield counts[-1]


_known: tuple[int, dict[bytes, int]] = (0, {})


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of each row of ``docs`` (doc_id, text)."""
    vocabulary = hash(frozenset(pieces.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        global _known
        if _known[0] != vocabulary:
            _known = (vocabulary, {})
        known, longest = _known[1], max(map(len, pieces), default=1)
        for batch in slices(batches):
            texts = [text.split() for text in texts_of(batch["text"])]
            if len(known) > MAX_WORDS:
                known.clear()
            new = sorted(set().union(*texts).difference(known))
            known.update(zip(new, trie_counts(
                (SPACE + w.decode("utf-8", "replace") for w in new), pieces, longest)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, with a public vocabulary of 32,000 pieces."""
    pieces = ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, root, "documents", "doc_id", "text"), pieces)

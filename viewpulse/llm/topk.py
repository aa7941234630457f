"""Exact nearest neighbours by inner product: distributed histogram selection.

Queries are scored against all rows in blocks. For every query the tasks count
their scores in the buckets of a histogram; summed over all tasks, it shows
which bucket holds the k-th highest score. The next histogram divides that
bucket, until its buckets are single scores and the k-th score is known
exactly. A last pass keeps only scores from there on and breaks ties by id.
Nothing is estimated, and no task sends more than a few rows for a query and
block, however many rows there are or are tied.

Vectors that are null or hold null or non-finite components take no part; of
different lengths, only vectors as long as the query's are its candidates.
Rows that repeat an id are candidates of each other. Ties go to the smaller id,
a null id coming last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import read
from viewpulse.session import checkpointed

BUCKETS = 4096
BLOCK_SCHEMA = "block long, dim int, ids binary, row_nos binary, vectors binary"
NO_ID = np.iinfo(np.int64).max


def to_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, row_no and floor(scale * x) of each component x of ``embedding``."""
    x = F.col("embedding").cast("array<double>")
    sound = x.isNotNull() & ~F.exists(
        x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.monotonically_increasing_id().alias("row_no"),
        F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Gather the vectors of each partition in matrices of up to ``rows`` rows."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            flat = batch["vector"].flatten().to_numpy()
            ids = batch["vec_id"].fill_null(NO_ID).to_numpy()
            row_nos = batch["row_no"].to_numpy()
            starts = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                for k in range(0, len(at), rows):
                    own = at[k:k + rows]
                    matrix = flat[starts[own, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([row_nos[own[0]]], pa.int64()),
                        "dim": pa.array([dim], pa.int32()), "ids": [ids[own].tobytes()],
                        "row_nos": [row_nos[own].tobytes()], "vectors": [matrix.tobytes()]})

    return vectors.mapInArrow(gather, BLOCK_SCHEMA)


def _matrix(data: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, dim)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; as doubles, which is fast, where these are exact."""
    size = [int(np.abs(m).max(initial=0)) for m in (queries, rows)]
    if size[0] * size[1] * max(1, queries.shape[1]) < 2 ** 53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _scored(pairs: DataFrame, schema: str,
            pick: Callable[[np.ndarray, pd.Series], pd.DataFrame]) -> DataFrame:
    """Score each pair of a query block and a candidate block; ``pick`` keeps what matters."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                products = _products(_matrix(pair["q_vectors"], pair["dim"]),
                                     _matrix(pair["vectors"], pair["dim"]))
                own = np.frombuffer(pair["q_row_nos"], np.int64)[:, None] == \
                    np.frombuffer(pair["row_nos"], np.int64)
                yield pick(products, own, pair)

    return pairs.mapInPandas(score, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 1024,
          candidate_rows: int = 8192) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    ``vectors`` has vec_id and an integer array ``vector`` (see
    :func:`to_integers`); rows where ``is_query`` holds are the queries.
    Returns query_id, rank (from 1), vec_id and score.
    """
    vectors = checkpointed(vectors)
    candidates = checkpointed(blocks(vectors, candidate_rows))
    parts = max(1, min(candidates.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    candidates = candidates.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    queries = checkpointed(blocks(vectors.where(is_query).repartition(F.col("row_no") % 64), query_rows)
                           .select("dim", *(F.col(c).alias(f"q_{c}") for c in ("block", "ids", "row_nos", "vectors"))))
    # Norms bound all scores: |q . v| <= |q| |v|.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    bound = int((vectors.agg(F.max(norm)).first()[0] or 0) ** 2) + 1
    span = 2 * bound + 1
    width = -(-span // BUCKETS)
    state = queries.select("q_block", F.posexplode(F.sequence(
        F.lit(1), (F.length("q_row_nos") / 8).cast("int"))).alias("q", "_n")).select(
        "q_block", "q", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))

    def paired(state: DataFrame) -> DataFrame:
        """Query blocks with their queries' state, and every candidate block of the same length."""
        per_block = state.groupBy("q_block").agg(
            F.array_sort(F.collect_list(F.struct("q", "low", "need"))).alias("state"))
        known = queries.join(per_block, "q_block").select(
            "*", F.col("state.low").alias("low"), F.col("state.need").alias("need")).drop("state")
        # Every part of the candidates gets its own copy of the queries.
        known = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return candidates.join(known.hint("shuffle_hash"), ["dim", "part"])

    while True:
        def count(products: np.ndarray, own: np.ndarray, pair: pd.Series,
                  width: int = width, span: int = span) -> pd.DataFrame:
            over = products - np.asarray(pair["low"])[:, None]
            # Higher scores were counted before; lower ones can't be among the k.
            valid, bucket = (over >= 0) & (over < span) & ~own, over // width
            cell = np.arange(len(bucket))[:, None] * BUCKETS + (BUCKETS - 1 - bucket)
            counts = np.bincount(cell[valid], minlength=len(bucket) * BUCKETS).reshape(-1, BUCKETS)
            above = counts.cumsum(axis=1) - counts
            q, b = np.nonzero((counts > 0) & (above < np.asarray(pair["need"])[:, None]))
            return pd.DataFrame({"q_block": pair["q_block"], "q": q.astype(np.int32),
                                 "bucket": BUCKETS - 1 - b, "n": counts[q, b]})

        histogram = _scored(paired(state), "q_block long, q int, bucket long, n long", count) \
            .groupBy("q_block", "q", "bucket").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("q_block", "q").orderBy(F.col("bucket").desc())
        found = (histogram.withColumn("reached", F.sum("n").over(from_top))
                 .join(state, ["q_block", "q"])
                 .where((F.col("reached") >= F.col("need")) & (F.col("reached") - F.col("n") < F.col("need")))
                 .select("q_block", "q", (F.col("low") + F.col("bucket") * width).alias("low"),
                         (F.col("need") - F.col("reached") + F.col("n")).alias("need")))
        # Queries with fewer than k candidates keep all of them.
        state = checkpointed(state.select("q_block", "q").join(found, ["q_block", "q"], "left").select(
            "q_block", "q", F.coalesce("low", F.lit(-bound)).alias("low"), F.coalesce("need", F.lit(k)).alias("need")))
        if width == 1:
            break
        span, width = width, -(-width // BUCKETS)

    def keep(products: np.ndarray, own: np.ndarray, pair: pd.Series) -> pd.DataFrame:
        ids, query_ids = (np.frombuffer(pair[c], np.int64) for c in ("ids", "q_ids"))
        q, at = np.nonzero((products >= np.asarray(pair["low"])[:, None]) & ~own)
        rows = pd.DataFrame({"q_row_no": np.frombuffer(pair["q_row_nos"], np.int64)[q],
                             "query_id": query_ids[q], "vec_id": ids[at], "score": products[q, at]})
        return rows.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("q_row_no").head(k)

    best = Window.partitionBy("q_row_no").orderBy(F.col("score").desc(), "vec_id")
    unless_missing = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return (_scored(paired(state), "q_row_no long, query_id long, vec_id long, score long", keep)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(unless_missing("query_id"), "rank", unless_missing("vec_id"), "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th, by inner product of 8-bit fixed-point components."""
    vectors = to_integers(read(spark, root, "embeddings", "vec_id", "embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)

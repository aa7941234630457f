"""A trie of conversation prefixes: which turns do conversations begin with in common?

Every distinct run of first turns is a node, with the conversations that start with
it as members. Text that many conversations share has to be processed only once,
so the trie tells how many characters a prefix cache saves, below any node.

Totals over subtrees come from the *Euler tour* of the trie: each node has an arc
that enters it and one that leaves it, and every arc names the next one. Once the
sum of weights before each arc is known (list ranking), a subtree's total is the
difference between its two arcs. The list is ranked in three steps: blocks of nodes
join the arcs that follow each other inside a block, what remains is thinned out by
joining random neighbours until it is small, and the sums are carried back.

Nothing needs a whole conversation, node or family of siblings in one task, however
large: turns and nodes are sorted in ranges, and what a range needs from those before
it is one row each.

Turns are ordered by turn (null first), then role and text; null role and text
count as empty. Repeated rows are repeated turns. Rows without conv_id are left out,
and an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.operators.numbering import number_rows
from viewpulse.operators.relational import broadcast_if_small
from viewpulse.session import checkpointed

# Nodes whose arcs are joined together, and arcs that one task ranks in the end.
BLOCK_NODES, LAST_ARCS = 20_000, 20_000
# An odd number; a path's hash is the sum of its turns' hashes times its powers, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
PATH = ["path_a", "path_b"]
TURN_SCHEMA = ("conv_id long, depth long, path_a long, path_b long, up_a long, up_b long, "
               "chars long, place int, row long, opened boolean")
ARC_SCHEMA = "arc long, next long, leaves long, saved long"
SEGMENT_SCHEMA = "arc long, start long, next long, leaves long, saved long, before_leaves long, before_saved long"


def _powers(n: int) -> np.ndarray:
    """BASE to the power of 0 to n."""
    factors = np.full(n + 1, BASE, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def paths(turns: DataFrame) -> DataFrame:
    """Each turn's depth in its conversation, and the hashes of the turns up to it and before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ordered = (turns.where("conv_id is not null")
               .select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select("conv_id", F.length("text").cast("long").alias("chars"),
                       F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("hash"),
                       F.spark_partition_id().alias("place")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, depth, path, rows = None, None, 0, np.zeros(2, np.uint64), 0
        for batch in batches:
            if not (n := batch.num_rows):
                continue
            conv = batch["conv_id"].to_numpy()
            hashes = np.frombuffer(b"".join(batch["hash"].to_pylist()), np.uint64).reshape(n, 2)
            first = conv[0] if first is None else first
            starts = np.flatnonzero(np.insert(conv[1:] != conv[:-1], 0, True))
            at = np.repeat(starts, np.diff(np.append(starts, n)))
            depths = np.arange(1, n + 1) - at
            if conv[0] == last:  # goes on from the batch before
                depths[at == 0] += depth
            weighed = hashes * _powers(int(depths.max()))[depths][:, None]
            sums = np.cumsum(weighed, axis=0, dtype=np.uint64)
            sums -= (sums[at] - weighed[at])
            if conv[0] == last:
                sums[at == 0] += path
            last, depth, path = conv[-1], int(depths[-1]), sums[-1].copy()
            up = sums - weighed
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(depths), *(pa.array(np.ascontiguousarray(c).view(np.int64))
                                                       for c in (*sums.T, *up.T)),
                 batch["chars"], batch["place"], pa.array(np.arange(rows, rows + n)), pa.array(conv == first)],
                [c.split()[0] for c in TURN_SCHEMA.split(", ")])
            rows += n

    found = checkpointed(ordered.mapInArrow(walk, TURN_SCHEMA))
    # A conversation that goes on in the next range needs its depth and path there: one row a range.
    ends = found.groupBy("place").agg(
        F.min_by("conv_id", "row").alias("first"),
        F.max(F.struct("row", "conv_id", "depth", *PATH, "opened")).alias("end")).orderBy("place").collect()
    carried, last, state = {}, None, (0, 0, 0)
    for place, first, end in ends:
        if first == last:
            carried[place] = state
        depth, path = end["depth"], (end["path_a"] % 2**64, end["path_b"] % 2**64)
        if end["opened"] and place in carried:
            before = carried[place]
            power = pow(BASE, before[0], 2**64)
            depth, path = depth + before[0], tuple((b + power * p) % 2**64 for b, p in zip(before[1:], path))
        last, state = end["conv_id"], (depth, *path)
    columns = ["conv_id", "depth", *PATH, "up_a", "up_b", "chars"]
    if not carried:
        return found.select(*columns)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for place in frame.loc[frame["opened"], "place"].unique():
                if place in carried:
                    depth, *path = carried[place]
                    rows = (frame["opened"] & (frame["place"] == place)).to_numpy()
                    frame.loc[rows, "depth"] += depth
                    for names in (PATH, ["up_a", "up_b"]):
                        for name, before in zip(names, path):
                            old = frame.loc[rows, name].to_numpy().view(np.uint64)
                            frame.loc[rows, name] = (old * np.uint64(pow(BASE, depth, 2**64))
                                                     + np.uint64(before)).view(np.int64)
            yield pa.RecordBatch.from_pandas(frame[columns], preserve_index=False)

    return found.mapInArrow(carry, found.select(*columns).schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of conversations that end there, in order.

    Ids are first joined in stretches of the id range, which any task can do. One task
    then reads a node's stretches in order, without holding them.
    """
    key = ["depth", *PATH]
    stretches = ends.groupBy(*key, F.floor(F.col("conv_id") / 4096).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total, rows = None, None, []
        for batch in batches:
            for *key_, ids in zip(*(batch[c].to_pylist() for c in (*key, "ids"))):
                if key_ == node:
                    total.update(b"," + ids.encode())
                else:
                    if node:
                        rows.append((*node, total.hexdigest()))
                    node, total = key_, hashlib.sha256(ids.encode())
            yield _batch(rows)
            rows = []
        yield _batch([(*node, total.hexdigest())] if node else [])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            [*key, "ends_sha256"])

    return (stretches.repartition(*key).sortWithinPartitions(*key, "stretch")
            .mapInArrow(digest, "depth long, path_a long, path_b long, ends_sha256 string"))


def _nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node, numbered from 0 by smallest member and depth, with the way to its parent."""
    walked = paths(turns)
    zero = F.lit(0).cast("long")
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", *[zero.alias(c) for c in ("depth", *PATH, "up_a", "up_b", "chars")])
    steps = walked.unionByName(roots)
    nodes = steps.groupBy("depth", *PATH).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"))
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *PATH)).alias("end")).select("conv_id", "end.*")
    nodes = nodes.join(_end_digests(ends), ["depth", *PATH], "left")
    return number_rows(nodes, ["conv_id", "depth"], "node", start=0)


def _with_family(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Add each node's parent, first child, number of children, and first sibling in a later block.

    Siblings are counted per parent and block, so a parent of very many is never one group.
    """
    block = F.floor(F.col("node") / block_nodes).alias("block")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path_a").alias("up_a"),
                           F.col("path_b").alias("up_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    placed = checkpointed(nodes.select("*", block).join(parents, ["depth", "up_a", "up_b"], "left")
                          .drop("up_a", "up_b", *PATH))
    by_block = placed.where("parent is not null").groupBy("parent", "block").agg(
        F.min("node").alias("first_child"), F.count("*").alias("n_children"))
    later = by_block.select("parent", "block", F.lead("first_child").over(
        Window.partitionBy("parent").orderBy("block")).alias("later")).where("later is not null")
    children = by_block.groupBy(F.col("parent").alias("node")).agg(
        F.min("first_child").alias("first_child"), F.sum("n_children").alias("n_children"))
    return checkpointed(placed.join(later, ["parent", "block"], "left").join(children, "node", "left"))


def joined_arcs(arcs: pd.DataFrame) -> pd.DataFrame:
    """Join the arcs that follow each other among ``arcs`` to segments.

    Returns for each arc the first arc of its segment and the weights between the two,
    and, for the first arc, the segment's weights and the arc that comes after it.
    """
    arcs = arcs.sort_values("arc", ignore_index=True)
    ids, next_, n = arcs["arc"].to_numpy(), arcs["next"].to_numpy(), len(arcs)
    weights = arcs[["leaves", "saved"]].to_numpy()
    found = np.minimum(np.searchsorted(ids, next_), n - 1)
    inside = ids[found] == next_
    start, before = np.arange(n), np.zeros((n, 2), np.int64)
    start[found[inside]], before[found[inside]] = np.flatnonzero(inside), weights[inside]
    while (start[start] != start).any():  # pointer jumping: each round doubles the way back
        before, start = before + before[start], start[start]
    last = np.flatnonzero(~inside)
    total, after = np.zeros((n, 2), np.int64), np.full(n, -1, np.int64)
    total[start[last]], after[start[last]] = before[last] + weights[last], next_[last]
    return pd.DataFrame({"arc": ids, "start": ids[start], "next": after, "leaves": total[:, 0],
                         "saved": total[:, 1], "before_leaves": before[:, 0], "before_saved": before[:, 1]})


def _block_arcs(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    """The Euler tour's arcs of a block of nodes: 2 * node enters it, 2 * node + 1 leaves it."""
    nodes = nodes.sort_values(["parent", "node"], ignore_index=True)
    node, parent = nodes["node"].to_numpy(), nodes["parent"].to_numpy()
    sibling = nodes["later"].to_numpy().copy()
    same = parent[1:] == parent[:-1]
    sibling[:-1][same] = node[1:][same]
    leaf = nodes["first_child"].to_numpy() < 0
    enters = pd.DataFrame({"arc": 2 * node, "next": np.where(leaf, 2 * node + 1, 2 * nodes["first_child"]),
                           "leaves": leaf.astype(np.int64), "saved": (nodes["n_convs"] - 1) * nodes["chars"]})
    up = np.where(parent < 0, -1, 2 * parent + 1)
    leaves = pd.DataFrame({"arc": 2 * node + 1, "next": np.where(sibling < 0, up, 2 * sibling),
                           "leaves": 0, "saved": 0})
    return joined_arcs(pd.concat([enters, leaves]))


def ranked(arcs: DataFrame, last_arcs: int = LAST_ARCS) -> DataFrame:
    """List ranking: the weights of all arcs before each one (before_leaves, before_saved).

    While there are more than ``last_arcs``, each round tosses a coin for every arc, and
    arcs with heads take in a next one with tails: about a quarter of them. One task
    ranks the rest. The arcs taken in get their sums in reverse order.
    """
    arcs, taken = checkpointed(arcs.select("arc", "next", "leaves", "saved")), []
    while arcs.count() > last_arcs:
        def coin(name: str, turn: int = len(taken)):
            return F.xxhash64(F.lit(turn), name) % 2 == 0
        takes = coin("arc") & ~coin("next") & (F.col("next") >= 0)
        heads = arcs.where(takes).select(F.col("next").alias("arc"), F.col("arc").alias("into"),
                                         F.col("leaves").alias("into_leaves"), F.col("saved").alias("into_saved"))
        tails = checkpointed(arcs.where(~coin("arc")).join(heads, "arc", "left"))
        taken.append(tails.where("into is not null").select("arc", "into", "into_leaves", "into_saved"))
        arcs = checkpointed(tails.select(
            F.coalesce("into", "arc").alias("arc"), "next",
            (F.col("leaves") + F.coalesce("into_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("into_saved", F.lit(0))).alias("saved"),
        ).unionByName(arcs.where(coin("arc") & ~takes)))
    ranks = arcs.groupBy(F.lit("all")).applyInPandas(joined_arcs, SEGMENT_SCHEMA).select(
        "arc", "before_leaves", "before_saved")
    for step in reversed(taken):
        ranks = checkpointed(ranks)
        into = ranks.withColumnRenamed("arc", "into")
        ranks = ranks.unionByName(step.join(into, "into").select(
            "arc", (F.col("before_leaves") + F.col("into_leaves")).alias("before_leaves"),
            (F.col("before_saved") + F.col("into_saved")).alias("before_saved")))
    return checkpointed(ranks)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_nodes: int = BLOCK_NODES, last_arcs: int = LAST_ARCS) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), one row per node.

    ``conversations`` (conv_id) also lists conversations without turns, if there are any.

    Returns conv_id (smallest member; with depth it names the node), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (of the subtree),
    saved_tokens (characters of shared turns in the subtree that needn't be processed
    again) and ends_sha256 (of the ids of members that end here, joined by commas).
    """
    nodes = _with_family(_nodes(turns, turns if conversations is None else conversations), block_nodes)
    filled = nodes.select("block", "node", "n_convs", "chars", *[
        F.coalesce(c, F.lit(-1)).cast("long").alias(c) for c in ("parent", "later", "first_child")])
    segments = checkpointed(filled.groupBy("block").applyInPandas(_block_arcs, SEGMENT_SCHEMA))
    starts = broadcast_if_small(ranked(segments.where("arc = start"), last_arcs).select(
        F.col("arc").alias("start"), F.col("before_leaves").alias("l"), F.col("before_saved").alias("s")))
    # A subtree's total is what lies between entering and leaving its top.
    sign = F.when(F.col("arc") % 2 == 0, -1).otherwise(1)
    totals = segments.join(starts, "start").groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        F.sum(sign * (F.col("before_leaves") + F.col("l"))).alias("n_leaves"),
        F.sum(sign * (F.col("before_saved") + F.col("s"))).alias("saved_tokens"))
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))

"""Connected components of a graph given as pairs of ids.

Each round joins every node's neighbours to the smallest id among them, first
those with larger ids, then those with smaller ones. Trees flatten to stars in
a number of rounds that grows with the logarithm of their depth. A node's
smallest neighbour is a partial aggregate, and the joins may be split, so a
node with a large share of all edges needs no task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.session import Steps

# Pairs that are left for each node at which they are compared one by one.
PAIRS_PER_NODE = 4


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of them and itself."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for every node but the roots.

    ``edges`` has two columns of ids that aren't null, in either order;
    repeated edges and loops do no harm.
    """
    a, b = edges.columns
    steps = Steps()
    state = steps.put("state", edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while _unfinished(state):
        state = steps.put("state", _small_star(_large_star(state)).distinct())
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _unfinished(edges: DataFrame) -> int:
    """Nodes tied to several smaller ones, or to one that is tied to a smaller one itself.

    Without any, the edges are stars around each component's smallest node.
    """
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("centre")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre")) \
        .where("tied + centre > 1 and tied > 0").count()


def linked_groups(members: DataFrame, measured: Callable[[DataFrame], DataFrame],
                  close: Callable[[Column, Column], Column], reach: Callable[[Column, Column], Column],
                  partners: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of the similar pairs among nodes that share a bucket: ``node`` and ``root``.

    ``members`` has bucket, node and ``trait``, a value that ``close`` compares
    to leave out pairs that can't be similar. ``measured`` adds to the pairs
    (a, b) given to it their ``distance``, which must be a metric, and whether they
    are ``linked``. ``reach`` is the largest distance of linked nodes with two traits.

    In each round every node is compared with one leader of each of its buckets,
    so a bucket costs as many comparisons as it has nodes. The node that shares
    buckets with most others leads: in a group of altered copies that is the
    original or close to it, and most copies are linked at once. A leader has met
    its whole bucket and leaves it; buckets whose nodes are all linked are done.
    Once a leader no longer halves the pairs that are left, or these are few, they
    are compared one by one, so no link between groups is missed. Two nodes whose distances to
    their bucket's first leader differ by more than their reach can't be linked.
    ``partners``, if given, finds the pairs instead where many are left: from nodes
    (node, trait, root) it makes all pairs (node, root, node_b, root_b) that may be linked.
    """
    spark, steps = members.sparkSession, Steps()
    met = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket")
    weights = met.groupBy("node").agg(F.sum("n").alias("weight"))
    open_ = steps.put("open", members.join(weights, "node").select(
        "bucket", "node", "trait", "weight", F.col("node").alias("root"), F.lit(None).cast("double").alias("far")))
    roots, first, before = None, True, float("inf")
    while True:
        apart, nodes = _pairs_apart(open_)
        if not apart:
            break
        # Leaders are worth a round while the last one at least halved the pairs.
        by_leader = apart > PAIRS_PER_NODE * nodes and apart <= before / 2
        before = apart
        other = [F.col(c).alias(f"{c}_b") for c in ("bucket", "node", "trait", "root", "far")]
        others = open_.select(*other)
        if by_leader:
            others = steps.put("leaders", open_.groupBy("bucket").agg(
                F.max_by(F.struct("node", "trait", "root", "far"), F.struct("weight", "node")).alias("l"))
                .select("bucket", "l.*").select(*other))
        meet = (F.col("bucket") == F.col("bucket_b")) & (F.col("root") != F.col("root_b")) & close(F.col("trait"), F.col("trait_b"))
        if not by_leader:
            meet &= (F.col("node") < F.col("node_b")) & F.coalesce(
                F.abs(F.col("far") - F.col("far_b")) <= reach(F.col("trait"), F.col("trait_b")) + 1e-9, F.lit(True))
        if by_leader or partners is None or apart <= PAIRS_PER_NODE * nodes:
            met = open_.join(others, meet)
        else:
            met = partners(open_.select("node", "trait", "root").dropDuplicates(["node"]))
        ahead = F.col("node") < F.col("node_b")
        pairs = steps.put("pairs", met.select(
            F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"),
            F.when(ahead, F.col("root")).otherwise(F.col("root_b")).alias("root_a"),
            F.when(ahead, F.col("root_b")).otherwise(F.col("root")).alias("root_b")).distinct())
        found = steps.put("found", measured(pairs))
        links = found.where("linked").select("root_a", "root_b")
        linked = not links.isEmpty()
        if linked:
            merged = steps.put("merged", components(links))
            moved = merged.select(F.col("node").alias("old"), F.col("root").alias("new"))
            roots = steps.put("roots", merged if roots is None else merged.union(
                roots.join(moved, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))))
        if not by_leader:
            break
        left = open_.join(others.select("bucket_b", "node_b"), F.col("bucket") == F.col("bucket_b")).where("node != node_b")
        if first:
            left = left.drop("far").join(
                found.select("a", "b", F.col("distance").alias("far")),
                (F.least("node", "node_b") == F.col("a")) & (F.greatest("node", "node_b") == F.col("b")), "left")
        if linked:
            left = left.join(moved, F.col("root") == F.col("old"), "left").withColumn("root", F.coalesce("new", "root"))
        open_ = steps.put("open", _with_several_roots(left.select("bucket", "node", "trait", "weight", "root", "far")))
        first = False
    if roots is None:
        return members.select("node", F.col("node").alias("root")).limit(0)
    steps.drop(spark, "open", "leaders", "pairs", "found", "merged")
    return roots


def _with_several_roots(members: DataFrame) -> DataFrame:
    """The members of buckets whose nodes aren't all in one group yet."""
    mixed = members.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    return members.join(mixed.select("bucket"), "bucket")


def _pairs_apart(members: DataFrame) -> tuple[int, int]:
    """Pairs within buckets whose nodes are in different groups, and the members of all buckets."""
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
    row = groups.agg(F.sum((F.col("n").cast("double") * F.col("n") - F.col("same")) / 2), F.sum("n")).first()
    return int(row[0] or 0), int(row[1] or 0)

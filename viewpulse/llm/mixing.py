"""Mix sources to target weights, along a curriculum that changes over time.

**How much.** Sources share a budget of words by weight. None gives more than
``MOST`` times its own words; what it can't give goes to the others by weight.

**Which documents.** A source gives each document as often as its target holds
the whole source. The rest is taken from its documents in a repeatable random
order up to the first that doesn't fit, then smaller ones that do. Documents are
never cut.

**When.** Each source has a weight schedule over training time from 0 to 1:
sources with large weights start strong and fade, those with small weights
grow. The schedule's integral tells how many of the source's words are
demanded up to a time. Inverted, it gives each document, by the words of its
source before it, its position in training. Sorting by position makes the mix.

A null text has no words. Documents without words are taken as often as the
whole source is. Rows equal in doc_id, source and text are taken equally often.
A null source is a source. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import read, unused_name, word_count
from viewpulse.session import checkpointed

BUDGET, MOST = 1.5, 2.0
WEIGHTS = (5, 2, 1)
#: Start and end of the linear weight schedule, for each of WEIGHTS.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
PARTS = 1024  # a source's documents are summed up in so many parts, none of which is hot


def source_targets(sized: DataFrame) -> DataFrame:
    """source, source_size, target and schedule for each source of ``sized`` (source, size).

    All windows here run over one row per source.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("turn"))
    # Sources fill up in order of how much a weight of 1 may cost them at most.
    in_order = everywhere.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    shares = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("turn", turn).withColumn("weight", pick(WEIGHTS))
              .withColumn("fills_at", MOST * F.col("source_size") / F.col("weight"))
              .withColumn("budget", BUDGET * F.sum("source_size").over(everywhere))
              .withColumn("per_weight", (F.col("budget") - F.coalesce(MOST * F.sum("source_size").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              # The first source that isn't full settles what a weight of 1 gets.
              .withColumn("per_weight", F.min(F.when(
                  F.col("fills_at") >= F.col("per_weight"), F.struct("fills_at", "source", "per_weight"))).over(everywhere)["per_weight"]))
    return shares.select(
        "source", "source_size", F.least(MOST * F.col("source_size"), F.col("weight") * F.col("per_weight")).alias("target"),
        pick([s[0] for s in SCHEDULES]).alias("start"), pick([s[1] for s in SCHEDULES]).alias("end"))


def training_time(share: Column, start: Column, end: Column) -> Column:
    """When a linear weight schedule from ``start`` to ``end`` has asked for ``share`` of its total."""
    slope = end - start
    root = F.sqrt(start * start + slope * (start + end) * F.least(share, F.lit(1.0)))
    return F.when(slope == 0, F.least(share, F.lit(1.0))).otherwise((root - start) / slope)


def document_key(docs: DataFrame) -> Column:
    """A repeatable random number for what a row holds."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("source", "doc_id", "text")))


def mixed(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text), and from which position on.

    Returns key, doc_id, source, size, source_size, target, copies, offset (the
    source's words before it) and position, for distinct documents, with ``n``,
    the number of equal rows.
    """
    sized = docs.select(document_key(docs).alias("key"), F.col("doc_id").cast("long"), "source",
                        word_count(F.col("text")).alias("size"))
    items = checkpointed(sized.groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("n"))
                         .withColumn("part", F.shiftrightunsigned("key", 54).cast("int")))
    words = F.col("size") * F.col("n")
    targets = source_targets(items.select("source", words.alias("size")))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    # Words before each part of a source, then before each document of the part.
    parts = items.groupBy("source", "part").agg(F.sum(words).alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    parts = parts.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (items.withColumn("offset", F.coalesce(F.sum(words).over(within), F.lit(0)))
              .join(parts, F.col("s").eqNullSafe(F.col("source")) & (F.col("p") == F.col("part"))).drop("s", "p")
              .withColumn("offset", F.col("offset") + F.col("words_before"))
              .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                          .otherwise(1).cast("int"))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumn("extra", ((words > 0) & (F.col("offset") + words <= F.col("rest"))).cast("int")))
    placed = checkpointed(placed)

    # What is missing is less than the document that didn't fit. Smaller ones
    # soon after it fill most of that, and the largest that still fits the rest.
    gaps = placed.groupBy(F.col("source").alias("g")).agg((F.first("rest") - F.sum(words * F.col("extra"))).alias("gap"))
    fits = (placed.join(gaps, F.col("g").eqNullSafe(F.col("source"))).where((F.col("extra") == 0) & (words > 0) & (words <= F.col("gap")))
            .select("g", "gap", "key", words.alias("words"), (F.col("offset") - F.col("rest")).alias("beyond")))
    so_far = F.sum("words").over(Window.partitionBy("g").orderBy("key"))
    small = checkpointed(fits.where("2 * words <= gap and beyond <= 8 * gap").withColumn("so_far", so_far).where("so_far <= gap"))
    filled = small.groupBy(F.col("g").alias("f")).agg(F.sum("words").alias("filled"))
    last = (fits.join(small.select("key"), "key", "left_anti").join(filled, F.col("f").eqNullSafe(F.col("g")), "left")
            .where(F.col("words") <= F.col("gap") - F.coalesce("filled", F.lit(0)))
            .groupBy("g").agg(F.max(F.struct("words", "key"))["key"].alias("key")))
    added = small.select("key").union(last.select("key")).select("key", F.lit(1).alias("added"))
    share = F.when(F.col("target") > 0, F.col("offset") / F.col("target")).otherwise(0.0)
    return (placed.join(added, "key", "left")
            .withColumn("copies", F.col("whole") + F.col("extra") + F.coalesce("added", F.lit(0)))
            .withColumn("position", training_time(share, F.col("start"), F.col("end")))
            .select("key", "doc_id", "source", "size", "source_size", "target", "copies", "offset", "position",
                    "start", "end", "n"))


def by_position(df: DataFrame) -> DataFrame:
    """Range-sort rows by their position in training."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "position", "doc_id").sortWithinPartitions("position", "doc_id")


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, in order of their first position in training."""
    rows = mixed(read(spark, root, "documents", "doc_id", "source", "text"))
    each = rows.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return by_position(each.select(
        "doc_id", "size", "source_size", F.col("target").cast("double"),
        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "position"))


def training_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in training order."""
    key, position = unused_name(docs, "mix_key"), unused_name(docs, "position")
    plan = mixed(docs).where("copies > 0")
    # A later copy comes when the whole source has been through once more.
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: training_time(
        F.when(F.col("target") > 0, (F.col("offset") + i * F.col("source_size")) / F.col("target")).otherwise(0.0),
        F.col("start"), F.col("end")))
    plan = plan.select(F.col("key").alias(key), F.col("doc_id").alias(f"{key}_id"), times.alias(position))
    keyed = docs.withColumn(key, document_key(docs))
    copies = (keyed.join(plan, (keyed[key] == plan[key]) & keyed["doc_id"].cast("long").eqNullSafe(plan[f"{key}_id"]))
              .select(*(keyed[c] for c in docs.columns), F.explode(position).alias(position)))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartitionByRange(n, position, "doc_id").sortWithinPartitions(position, "doc_id").select(*docs.columns)

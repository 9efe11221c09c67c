"""Mixing sources to target weights, in blocks of equal size.

How much each source gives is settled first, on totals alone.  Sources share the
mix by weight, but none gives more than a few times what it holds; the excess
goes to the others by weight.  Sainte-Laguë's highest quotients then turn the
targets into whole numbers of blocks, for every shard of the mix.

The blocks themselves need no list.  A source's documents lie in a seeded random
order along a line of words, and its quota is taken from a seeded starting block
on, going round as often as needed.  So each document's share follows from its
place on the line alone.

All of this is DataFrame expressions.  Places come from running sums in two
steps, within and over about sqrt(n) buckets for a source of n documents, so a
source that holds most of the corpus is spread over the cluster like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, written
from reelhouse.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARDS = 16


def n_words(text: str = "text") -> Column:
    """Words of a text; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """A row for each source with its size, weight and target in words.

    Sources in code point order, the missing one last, take the weights in turn.
    A source stops at most_repeats times its size.  With sources ordered by how
    soon they stop, one is stopped if the mix still has words left when all
    those before it have stopped and the others have as much for their weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_stop = Window.orderBy("stop_level", "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    upto = by_stop.rowsBetween(Window.unboundedPreceding, 0)
    stopped = F.col("stopped")
    level = (F.col("total") - F.sum(F.when(stopped, F.col("most")).otherwise(0)).over(everything)) / F.sum(
        F.when(~stopped, F.col("weight"))
    ).over(everything)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", (F.col("source_size") * most_repeats).cast("double"))
        .withColumn("stop_level", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("later_weight", F.sum("weight").over(everything) - F.sum("weight").over(upto))
        .withColumn(
            "stopped",
            F.sum("most").over(upto) + F.col("stop_level") * F.col("later_weight") <= F.col("total"),
        )
        .withColumn("target", F.when(stopped, F.col("most")).otherwise(F.col("weight") * level))
        .select("source", "source_no", "source_size", "rows", "weight", "target", "total")
    )


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Adds `shard_ends`: the blocks a source has given when each shard is full.

    The first k shards together follow the targets, so rounding never adds up.
    A quotient is target / (2 * blocks given + 1) and the next block goes to the
    highest.  Blocks far above the deciding quotient are given without listing
    them: with s sources, no source ends further than its share of s / 2 blocks
    from its exact part, so about four quotients a source decide.
    """
    everything = Window.partitionBy("shard")
    share = F.col("target") / F.sum("target").over(everything)
    n_sources = F.count("*").over(everything)
    sure = F.greatest(F.lit(0), F.ceil(share * (F.col("blocks") - n_sources / 2) - 0.5) - 1)
    last = F.floor(share * (F.col("blocks") + n_sources / 2) + 0.5) + 1
    highest = Window.partitionBy("shard").orderBy(F.desc("quotient"), "source_no")
    given = (
        targets.filter("target > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("blocks", F.floor(F.round(F.col("total") / block_words) * F.col("shard") / shards))
        .withColumns({"sure": sure, "last": last})
        .withColumn("open", F.col("blocks") - F.sum("sure").over(everything))
        .withColumn("k", F.explode(F.sequence("sure", "last")))
        .withColumn("quotient", F.col("target") / (2 * F.col("k") + 1))
        .withColumn("won", F.row_number().over(highest) <= F.col("open"))
        .groupBy("source_no", "shard")
        .agg((F.min("sure") + F.sum(F.col("won").cast("long"))).alias("given"))
        .groupBy("source_no")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "given"))), lambda x: x.given).alias("shard_ends"))
    )
    return targets.join(given, "source_no", "left")


def mix(
    spark: SparkSession,
    docs: DataFrame,
    seed: int = 0,
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
) -> DataFrame:
    """What the mix takes of each row of docs (doc_id, source, size in words, and doc, any value to carry along).

    Returns doc_id, doc, size, source_size, target (the source's words in the
    mix), taken (this document's words in the mix, repeats counted) and shard
    (where its first word goes; missing when nothing is taken).  Every row comes
    back, repeated ones too.  Documents without a source form one of their own;
    texts without words take no part.  A source's taken words come within about
    block_words of its target.
    """
    docs = docs.select("doc_id", "doc", "source", "size").withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sizes = written(spark, docs.select("source", "size", "place"), "sizes")
    plan = shard_quotas(source_targets(sizes, weights, most_repeats), block_words, shards)
    plan = written(spark, plan, "targets").withColumnRenamed("source", "name")
    of_source = F.col("source").eqNullSafe(F.col("name"))
    bucket = F.pmod("place", F.ceil(F.sqrt("rows")))

    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        sizes.join(plan, of_source)
        .groupBy("source_no", bucket.alias("bucket"))
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )

    # A source's line is a circle of source_size words; its quota covers it from a seeded block on.
    size, held = F.col("size"), F.greatest("source_size", F.lit(1))
    origin = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.ceil(held / block_words)) * block_words
    quota = F.coalesce(F.element_at("shard_ends", -1) * block_words, F.lit(0))
    quota = F.least(quota, F.col("source_size") * most_repeats)
    within = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start, part = F.col("start"), quota % held
    reached = F.greatest(F.least(start + size, part) - start, F.lit(0))
    around = F.greatest(F.least(start + size - held, part), F.lit(0))
    taken = (F.floor(quota / held) * size + reached + around).cast("long")
    full = F.size(F.filter("shard_ends", lambda end: end * block_words <= start))
    return (
        docs.join(plan, of_source)
        .withColumn("bucket", bucket)
        .join(buckets, ["source_no", "bucket"])
        .withColumn("start", F.pmod(F.col("before") + F.sum("size").over(within) - size - origin, held))
        .withColumn("taken", taken)
        .withColumn("shard", F.when(F.col("taken") > 0, F.least(full, F.lit(shards - 1))))
        .select("doc_id", "doc", "size", "source_size", "target", "taken", "shard")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: whole documents, repeated as often as it takes them, with their columns as they were.

    The one or two documents of a source where its quota begins or ends come in
    whole when at least half of their words are taken, else not at all.
    """
    whole = F.struct(*docs.columns).alias("doc")
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return (
        mix(spark, docs.select("doc_id", whole, "source", n_words().alias("size")), seed)
        .withColumn("copies", copies)
        .filter("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", F.lit(None).cast("int").alias("doc"), "source", n_words().alias("size"))
    return mix(spark, sized).drop("doc")

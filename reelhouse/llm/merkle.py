"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one binary tree for each group (such as a language), in
the order of their ids, and the roots of these trees are the leaves of a last
one.  Where a level has an odd number of nodes, the last one gets a parent of
its own.

Trees are built in aligned parts of 2**HEIGHT neighbouring leaves.  A builder
appends each node to its part's log once the node's last leaf is in, which is
postorder.  With j leaves before the last leaf of a node, its place in the log is

    2 * j - (ones in the binary form of j) + (height of the node)

since j leaves complete 2 * j minus that many nodes.  So a sibling is read from
the log by its number alone, without links between nodes.  The roots of the
parts are the leaves of the next, much smaller stratum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.common import written

HEIGHT = 12
STEPS = "array<struct<left:string,right:string>>"
NODES = "tree bigint, place bigint, total bigint, digest string"


def field(column: Column) -> Column:
    """A value as text that cannot run into the next one: its length in bytes, a colon and itself; - if missing."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's to the root's."""
    siblings = F.transform(steps, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def in_order(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """rows with `at`, their place from 0 in the given order, missing values first.  No task sees more than its share."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # The number holds the partition above bit 33 and the place in it below; written once, neither can change.
    numbered = written(spark, dealt.withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    # A row for each partition, whatever the number of rows.
    sizes = sorted(tuple(r) for r in numbered.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = spark.createDataFrame([(p, s - (p << 33)) for (p, _), s in zip(sizes, starts)], "part bigint, offset bigint")
    placed = numbered.join(F.broadcast(offsets), part == F.col("part"))
    return placed.withColumn("at", F.col("at") + F.col("offset")).drop("part", "offset")


def postorder(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes over up to 2**height leaves, each after its last leaf is in; the root of that height comes last."""
    log: list[bytes] = []
    waiting = [b""] * (height + 1)
    node, level = b"", 0
    for count, node in enumerate(leaves, 1):
        log.append(node)
        level = 0
        while not count >> level & 1:
            node = sha256(waiting[level] + node).hexdigest().encode()
            log.append(node)
            level += 1
        waiting[level] = node
    for h in range(level, height):
        left = waiting[h] if (len(leaves) - 1) >> h & 1 else b""
        node = sha256(left + node).hexdigest().encode()
        log.append(node)
    return log


def height_of(total: int) -> int:
    """The height of a part in a tree with so many leaves in this stratum."""
    return min(HEIGHT, (total - 1).bit_length())


def build_part(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["place"].to_numpy())
    digests = rows["digest"].take(pa.array(order)).to_pylist()
    total = rows["total"][0].as_py()
    log = postorder([d.encode() for d in digests], height_of(total))
    return pa.table(
        {
            "tree": rows["tree"][:1],
            "part": rows["part"][:1],
            "parts": pa.array([-(-total >> HEIGHT)]),
            "digest": pa.array([log[-1].decode()]),
            "log": pa.array([b"".join(log).decode()]),
        }
    )


def siblings(log: np.ndarray, places: np.ndarray, leaves: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands left and right of each node on the way up from the given leaves; empty where nothing does."""
    left = np.zeros((len(places), height), "S64")
    right = left.copy()
    for h in range(height):
        own = places >> h
        other = own ^ 1
        there = other << h < leaves
        last = np.where(there, np.minimum((other + 1) << h, leaves) - 1, 0)
        found = np.where(there, log[2 * last - np.bitwise_count(last) + np.where(there, h, 0)], b"")
        left[:, h] = np.where(own & 1, found, b"")
        right[:, h] = np.where(own & 1, b"", found)
    return left, right


def prove_part(rows: pa.Table, part: pa.Table) -> pa.Table:
    """rows with their tree's root and the steps up to the root of all."""
    log = np.frombuffer(part["log"][0].as_py().encode(), "S64")
    above = part["above"][0].as_py()
    places = rows["place"].to_numpy() & ((1 << HEIGHT) - 1)
    n, height = len(places), height_of(rows["total"][0].as_py())
    sides = []
    for name, below in zip(("left", "right"), siblings(log, places, n, height)):
        rest = np.array([step[name].encode() for step in above], "S64")
        sides.append(pa.array(np.hstack([below, np.tile(rest, (n, 1))]).ravel()).cast(pa.string()))
    steps = pa.StructArray.from_arrays(sides, names=["left", "right"])
    offsets = pa.array(np.arange(n + 1) * (height + len(above)), pa.int32())
    out = rows.drop_columns(["part"]).append_column("root", pa.array([part["root"][0].as_py()] * n, pa.string()))
    return out.append_column("steps", pa.ListArray.from_arrays(offsets, steps))


@dataclass
class Stratum:
    """nodes: tree, place, total, digest and what else they carry; parts: the logs over them."""

    nodes: DataFrame
    parts: DataFrame


def build(spark: SparkSession, nodes: DataFrame) -> list[Stratum]:
    """The logs of all trees over nodes, from the leaves' stratum up to one part for each tree."""
    strata = []
    while True:
        nodes = nodes.withColumn("part", F.shiftright("place", HEIGHT))
        logs = nodes.select("tree", "part", "place", "total", "digest").groupBy("tree", "part")
        parts = logs.applyInArrow(build_part, "tree bigint, part bigint, parts bigint, digest string, log string")
        parts = written(spark, parts, "tree-logs")
        strata.append(Stratum(nodes, parts))
        if parts.filter("parts > 1").isEmpty():
            return strata
        nodes = parts.select("tree", F.col("part").alias("place"), F.col("parts").alias("total"), "digest")


def prove(strata: list[Stratum], roots: DataFrame) -> DataFrame:
    """The nodes of the lowest stratum with `root` and `steps`, given roots (tree, root, steps above it)."""
    above = roots.withColumn("place", F.lit(0).cast("bigint"))
    for stratum in reversed(strata):
        known = above.select("tree", F.col("place").alias("part"), "root", F.col("steps").alias("above"))
        logs = stratum.parts.select("tree", "part", "log").join(known, ["tree", "part"])
        kept = [f for f in stratum.nodes.schema.fields if f.name != "part"]
        shape = T.StructType([*kept, T.StructField("root", T.StringType()), T.StructField("steps", T._parse_datatype_string(STEPS))])
        above = stratum.nodes.groupBy("tree", "part").cogroup(logs.groupBy("tree", "part")).applyInArrow(prove_part, shape)
    return above


def proofs(
    spark: SparkSession,
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    order: str = "doc_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """A row for each row of docs: the columns order and carry, leaf, subroot, root and steps.

    leaf is the digest of the fields, subroot the root of the row's group and
    root that of all groups.  steps, from the leaf up, hold the sibling to the
    left or right of each node on the way; `folded` checks a leaf with them.

    A missing group is a group, and comes first; so does a missing id in its
    group.  Rows with equal ids follow each other by leaf, so repeated rows have
    leaves of their own.  Other columns play no part.  No rows give none.
    """
    leaves = docs.select(
        F.struct(F.col(order), *map(F.col, carry)).alias("row"),
        F.col(group).alias("group"),
        F.col(order).alias("id"),
        leaf_digest(*map(F.col, fields)).alias("digest"),
    )
    # Texts are hashed once; what is sorted and joined from here on is small.
    leaves = in_order(spark, written(spark, leaves, "leaves"), "group", "id", "digest")
    trees = written(spark, leaves.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("total")), "trees")
    own = trees.withColumnRenamed("group", "name")
    nodes = leaves.join(own, F.col("group").eqNullSafe(F.col("name"))).withColumn("place", F.col("at") - F.col("tree"))
    strata = build(spark, written(spark, nodes.select("row", "tree", "place", "total", "digest"), "tree-leaves"))

    subroots = strata[-1].parts.select("tree", "digest")
    n_trees = trees.count()
    ordered = in_order(spark, subroots, "tree").select(
        F.col("tree").alias("below"), F.lit(0).cast("bigint").alias("tree"), F.col("at").alias("place"),
        F.lit(n_trees).cast("bigint").alias("total"), "digest",
    )
    top = build(spark, ordered)
    root = top[-1].parts.select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    proven = prove(top, root).select(F.col("below").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
    paths = written(spark, proven, "subroots")

    found = prove(strata, paths.select("tree", F.concat_ws(",", "subroot", "root").alias("root"), "steps"))
    both = F.split("root", ",")
    return found.select("row.*", F.col("digest").alias("leaf"), both[0].alias("subroot"), both[1].alias("root"), "steps")

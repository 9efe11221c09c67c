"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

Documents with equal sets are collapsed first.  Small sets are then grouped by
what is left of them without each one or two shingles, which finds all pairs.
The rest are grouped by identical prefixes: shingles are put in several random
orders, the same for all documents, and the prefix of a set in an order is its
first few shingles.  Two sets above the threshold have a common prefix in at
least one order, but for a chance below one in ten million.  Groups that share
documents are merged; their members, and only they, are expanded to whole sets
and compared exactly, in blocks of bounded size.

Texts that merely share a passage seldom agree on a whole prefix, and common
words weigh no more than rare ones, so no frequencies have to be counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WordHashes, mix64, shingle_hashes, small_batches, split_by_ids, written
from reelhouse.llm.components import LINKS, as_links, components, contracted, stars
from reelhouse.sources.tables import read_table

MISSED = 1e-7
BLOCK = 512
COLUMNS_AT_ONCE = 4096
SETS = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"


def left_out(size: int, percent: int) -> int:
    """How many shingles a set of this size can hold that a similar one lacks."""
    return (100 - percent) * size // 100


@cache
def small_size(percent: int) -> int:
    """The largest size of sets that are grouped by what they leave out: one shingle, or two below 90 percent."""
    most = 1 if percent >= 90 else 2
    return -(-100 * (most + 1) // max(100 - percent, 1)) - 1


def least_common(union: int, percent: int) -> int:
    return -(-percent * union // 100)


@cache
def prefix_length(percent: int) -> int:
    return min(8 if percent >= 90 else 6, least_common(small_size(percent) + 1, percent))


@cache
def n_orders(percent: int) -> int:
    """How many orders leave a pair at the threshold without a common prefix with a chance of at most MISSED.

    The chance that one order gives a common prefix is lowest for some small
    union of the two sets, and nears a power of the threshold for large ones.
    """
    length, low = prefix_length(percent), small_size(percent) + 1
    chance = min(math.comb(least_common(n, percent), length) / math.comb(n, length) for n in range(low, low + 1000))
    return math.ceil(math.log(MISSED) / math.log1p(-chance)) if chance < 1 else 1


def shingle_set(hashes: WordHashes, text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z taken as a-z."""
    return np.unique(shingle_hashes(hashes.of((text or "").encode().lower().split()), words))


def remainders(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A number for each subset that a similar set may have in common with this one."""
    marks = mix64(shingles)
    total = marks.sum(dtype=np.uint64)
    sums = [np.array([total])]
    for n in range(1, left_out(len(shingles), percent) + 1):
        gone = np.array(list(combinations(range(len(shingles)), n)))
        sums.append(total - marks[gone].sum(1, dtype=np.uint64))
    return mix64(np.concatenate(sums)).view(np.int64)


def prefixes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A number for the prefix of a set in each order."""
    length = prefix_length(percent)
    factors = mix64(np.arange(1, n_orders(percent) + 1, dtype=np.uint64)) | np.uint64(1)
    places = shingles[:, None] * factors
    if length < len(shingles):
        places = np.partition(places, length - 1, axis=0)[:length]
    total = factors.copy()
    for row in np.sort(places, axis=0):
        total = mix64(total + row)
    return total.view(np.int64)


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which two similar sets have one in common.

    Sets a little below the limit for small ones have both kinds, since a
    similar set may lie above it.
    """
    small, size = small_size(percent), len(shingles)
    keys = [np.zeros(0, np.int64)]
    if size <= small:
        keys.append(remainders(shingles, percent))
    if size >= least_common(small + 1, percent):
        keys.append(prefixes(shingles, percent))
    return np.concatenate(keys)


def set_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = shingle_set(hashes, text.as_py(), words)
                sums = np.array([own.sum(), mix64(own).sum()], np.uint64).view(np.int64).tolist()
                rows.append((doc_id, len(own), *sums, group_keys(own, percent) if len(own) else None))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(build, SETS)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles for each set of left and right."""
    line = np.concatenate(left + right)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    _, column, counts = np.unique(line, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        i, j = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        held = np.zeros((len(left) + len(right), COLUMNS_AT_ONCE), np.float32)
        held[row[i:j], column[i:j] - low] = 1
        common += held[: len(left)] @ held[len(left) :].T
    return common


def verified(percent: int):
    """Links between the members of a block whose sets are similar enough."""

    def compare(rows: pa.Table) -> pa.Table:
        group, part, ids = (rows[c].to_numpy() for c in ("component", "part", "doc_id"))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
        i = rows["i"][0].as_py()
        order = np.argsort(group, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(group[order])) + 1).tolist(), len(order)]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in zip(cuts, cuts[1:]):
            own = order[low:high]
            first = part[own] == i
            left, right = (own, own) if first.all() else (own[first], own[~first])
            if not len(left) or not len(right):
                continue
            common = overlaps([sets[r] for r in left], [sets[r] for r in right]).astype(np.int64)
            sizes = lambda some: np.array([len(sets[r]) for r in some])
            union = sizes(left)[:, None] + sizes(right) - common
            x, y = np.nonzero(100 * common >= percent * union)
            a.append(ids[left[x]])
            b.append(ids[right[y]])
        return pa.Table.from_batches([as_links(*stars(np.concatenate(a), np.concatenate(b)))])

    return compare


def similar_links(spark: SparkSession, docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links among the documents of each candidate group (node, component)."""

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([shingle_set(hashes, t.as_py(), words).tobytes() for t in texts], pa.binary())

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = candidates.join(parts, "component")
    # Texts stay where they are read: only the sets of candidates are shuffled.
    members, _ = split_by_ids(docs.select("doc_id", "text"), candidates.select(F.col("node").alias("doc_id")), "doc_id")
    sets = members.select("doc_id", shingles("text").alias("shingles")).join(placed, F.col("doc_id") == F.col("node")).drop("node")
    several = F.col("parts") > 1
    blocks = (
        sets.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .withColumn("alone", several)
        .withColumn("block", F.when(several, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(8 * tasks))))
        .drop("parts", "other")
    )
    return blocks.groupBy("block", "alone", "i", "j").applyInArrow(verified(percent), LINKS)


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of docs (doc_id, text).

    Two documents link when their sets of `words`-word shingles have a Jaccard
    similarity of at least percent / 100.  A text with fewer words is one
    shingle; one without words, or a missing one, links with nothing.
    component_id is the smallest doc_id reachable by links, itself included.
    Rows with the same doc_id count as one document.
    """
    small_batches(spark)
    sets = written(spark, set_table(docs, words, percent), "shingle-sets")
    same = ["n_shingles", "set_a", "set_b"]
    distinct = written(
        spark,
        sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys")),
        "distinct-sets",
    )
    keyed = distinct.select("first", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("last")).filter("a < last")
    shared = keyed.join(groups, "key").select("a", F.col("first").alias("b"))
    candidates = written(spark, components(spark, contracted(shared)), "candidates")
    found = components(spark, similar_links(spark, docs, candidates, words, percent))
    merged = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(merged, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with its columns as they were.

    Of rows with the same doc_id and text one stays.  Rows without a doc_id are
    compared only with each other, and only for equal texts, of which one stays.
    """
    groups = similar_documents(spark, docs, words, percent)
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    marked = written(spark, ids.filter("component_id < doc_id OR n > 1 OR doc_id IS NULL"), "marked-ids")
    # Whole texts are shuffled only for the marked ids and few others.
    near, alone = split_by_ids(docs, marked, "doc_id")
    once = near.filter("doc_id IS NOT NULL").join(marked, "doc_id", "left_anti").select(*docs.columns)
    several = marked.filter("doc_id IS NULL OR component_id = doc_id").select(F.col("doc_id").alias("several_id"))
    again = near.join(several, F.col("doc_id").eqNullSafe(F.col("several_id")), "left_semi")
    return alone.union(once).union(again.dropDuplicates(["doc_id", "text"]))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_documents(spark, docs, words=3, percent=90)

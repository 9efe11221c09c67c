"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import written

LINKS = "a bigint, b bigint"


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links a-b, as links from each node to its component's smallest."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new[new], new):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


def as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def contracted(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: each batch of rows keeps one per node.

    For links that come from a join.  Those found by a Python step are better
    reduced there, since another step would keep a second worker busy.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_links(*stars(batch["a"].to_numpy(), batch["b"].to_numpy()))

    return links.mapInArrow(contract, LINKS)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node that has a link (columns a and b).

    Each round hangs all larger neighbours of a node on its smallest one, then
    does the same with the smaller neighbours, until every component is a star.
    The smallest neighbours are aggregates, so a node with many links sends one
    row per task, and each round starts from a table in the shared folder.
    """
    state = None
    links = written(spark, links.filter("a != b").distinct(), "links")
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("a", F.col("m").alias("b")))
        links = written(spark, small.filter("a != b").distinct(), "links")
    inner = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.union(links.select("b", "b").distinct())


def with_components(nodes: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """nodes with component_id; a node without links is a component of its own."""
    return (
        nodes.join(found, nodes[key] == found["node"], "left")
        .withColumn("component_id", F.coalesce("component", key))
        .drop("node", "component")
    )

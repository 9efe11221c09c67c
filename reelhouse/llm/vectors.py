"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of 64 random projections and sorts by
them, first sign first, so vectors that lie close together mostly end up close
in the order.  Each is compared with the next few.  Passes use their own
projections, and pairs found in any of them are joined into candidate groups.
All passes share one range-sorted shuffle, in which vectors travel with half
precision; the margin that this needs lets no pair slip.  Equal vectors are
collapsed first, so that copies take no places in the order.

How many passes it takes depends on how the vectors lie: text embeddings share
a common direction, so that their signs agree and tell little.  A sample of the
vectors therefore gets partners at the threshold, and the share of them that a
pass would find, measured against all vectors, gives the number.

The members of each group are then compared exactly, in blocks of bounded size,
so large groups lose no link to the width of the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.llm.components import LINKS, as_links, components, stars, with_components
from reelhouse.sources.tables import read_table

PASSES = 16
RECALL = 0.999
WINDOW = 12
BLOCK = 1024
# What rounding to half precision can take from a cosine, twice over.
MARGIN = 0.002
# The sample that sets the number of passes.
PAIRS = 512
TRIALS = 16
GROUPS = 8


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codes(vectors: np.ndarray, k: int) -> np.ndarray:
    """The signs of 64 projections of each vector in pass k, as numbers in the order of the signs."""
    dims = vectors.shape[1]
    planes = np.random.default_rng([dims, k]).standard_normal((dims, 64))
    bits = np.packbits(vectors @ planes > 0, axis=1)
    return (bits.view(">u8").astype(np.uint64)[:, 0] ^ np.uint64(1 << 63)).view(np.int64)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, for each length that occurs."""
    lengths = batch["dims"].to_numpy()
    for dims in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dims)
        data = b"".join(v.as_py() for v in batch["vector"].take(pa.array(rows)))
        yield rows, np.frombuffer(data, np.float64).reshape(-1, dims)


def passes_for(gaps: np.ndarray, window: int) -> int:
    """Passes that find a pair with a chance of RECALL, PASSES at least, given the gaps of sampled pairs (rows) in trial passes (columns).

    Pairs in crowded places are harder to find.  They are told apart by half of
    the trials, and counted in the other half.
    """
    order = np.argsort(np.log1p(gaps[:, ::2]).mean(1))
    found = [(gaps[part, 1::2] <= window).mean() for part in np.array_split(order, min(GROUPS, len(order)))]
    shares = np.maximum(found, 1 / (2 * gaps.size))
    passes = PASSES
    while ((1 - shares) ** passes).mean() > 1 - RECALL:
        passes += max(1, passes // 16)
    return passes


def n_passes(vectors: DataFrame, least: float, window: int) -> int:
    """How many passes these different vectors (vec_id, dims, vector) need, the hardest length counting."""
    # A bounded sample, whatever the size of the table.
    sample = vectors.orderBy(F.xxhash64("vec_id")).select("dims", "vector").limit(PAIRS).toArrow()
    pairs: dict[int, list[np.ndarray]] = {}
    for batch in sample.to_batches():
        for _, own in by_length(batch):
            pairs.setdefault(own.shape[1], []).append(own)
    ends, bounds = {}, {}
    for dims, parts in pairs.items():
        own = np.concatenate(parts)
        away = np.random.default_rng(dims).standard_normal(own.shape)
        away -= (away * own).sum(1, keepdims=True) * own
        partner = least * own + math.sqrt(1 - least**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        for k in range(TRIALS):
            ends[dims, k] = np.sort([codes(own, k), codes(partner, k)], axis=0)
            bounds[dims, k] = np.unique(ends[dims, k])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {key: np.zeros(len(bound) + 1, np.int64) for key, bound in bounds.items()}
        for batch in batches:
            for _, own in by_length(batch):
                for k in range(TRIALS if (own.shape[1], 0) in bounds else 0):
                    at = np.searchsorted(bounds[own.shape[1], k], codes(own, k), "right")
                    totals[own.shape[1], k] += np.bincount(at, minlength=len(totals[own.shape[1], k]))
        for (dims, k), total in totals.items():
            n = len(total)
            columns = [np.full(n, dims), np.full(n, k), np.arange(n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["dims", "pass", "at", "n"])

    kind = "dims bigint, pass bigint, at bigint, n bigint"
    counted = vectors.mapInArrow(count, kind).groupBy("dims", "pass", "at").agg(F.sum("n").alias("n")).toPandas()
    below = {key: np.cumsum(rows.sort_values("at")["n"].to_numpy()) for key, rows in counted.groupby(["dims", "pass"])}
    passes = PASSES
    for dims in pairs:
        gaps = []
        for k in range(TRIALS):
            low, high = (np.searchsorted(bounds[dims, k], end) for end in ends[dims, k])
            gaps.append(below[dims, k][high] - below[dims, k][low])
        passes = max(passes, passes_for(np.stack(gaps, 1), window))
    return passes


def projected(vectors: DataFrame, passes: int) -> DataFrame:
    """A row for each vector and pass with its code and the vector in half precision."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in by_length(batch):
                n, dims = own.shape
                ids = batch["vec_id"].take(pa.array(rows))
                half = pa.array([row.tobytes() for row in own.astype(np.float16)], pa.binary())
                for k in range(passes):
                    columns = [pa.array(np.full(n, k)), pa.array(np.full(n, dims)), pa.array(codes(own, k)), ids, half]
                    yield pa.RecordBatch.from_arrays(columns, names=["pass", "dims", "code", "vec_id", "vector"])

    return vectors.mapInArrow(project, "pass bigint, dims bigint, code bigint, vec_id bigint, vector binary")


def neighbours(least: float, window: int):
    """Candidate links between vectors at most `window` places apart in one pass's order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            group = np.stack([batch["pass"].to_numpy(), batch["dims"].to_numpy()], 1)
            cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1).tolist(), len(group)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                key = (int(group[i, 0]), int(group[i, 1]))
                part = batch.slice(i, j - i)
                ids = part["vec_id"].to_numpy()
                rows = np.frombuffer(b"".join(v.as_py() for v in part["vector"]), np.float16).reshape(-1, key[1]).astype(np.float32)
                if key in tail:
                    ids, rows = np.concatenate([tail[key][0], ids]), np.concatenate([tail[key][1], rows])
                a, b = [], []
                for step in range(1, min(window, len(ids) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= least - MARGIN)
                    a.append(ids[near])
                    b.append(ids[near + step])
                if a:
                    yield as_links(*stars(np.concatenate(a), np.concatenate(b)))
                tail = {key: (ids[-window:], rows[-window:])}

    return compare


def exact_links(spark: SparkSession, members: DataFrame, least: float) -> DataFrame:
    """Rows (a, n, b) for the members (component, vec_id, vector, copies) of candidate groups.

    The n of a member's rows add up to its number of links.  Where b is not
    missing, a and b are connected; these rows give the components.  A member
    stands for as many equal vectors as it has copies, itself included.

    A group of more than BLOCK members is cut into parts, and each pair of parts
    is a block of its own.  Small groups share blocks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    blocks = (
        members.join(sizes, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.least("part", "other").alias("i"),
            F.greatest("part", "other").alias("j"),
            "part",
            "component",
            "vec_id",
            "vector",
            "copies",
            F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("block"),
            (F.col("parts") > 1).alias("alone"),
        )
    )

    def count(rows: pa.Table) -> pa.Table:
        component, part = rows["component"].to_numpy(), rows["part"].to_numpy()
        i = rows["i"][0].as_py()
        order = np.argsort(component, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(component[order])) + 1).tolist(), len(order)]
        ids, counts = rows["vec_id"].to_numpy(), np.zeros(len(order), np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        vectors, copies = rows["vector"].to_pylist(), rows["copies"].to_numpy()
        for low, high in zip(cuts, cuts[1:]):
            own = order[low:high]
            data = np.frombuffer(b"".join(vectors[r] for r in own), np.float64).reshape(len(own), -1)
            first = part[own] == i
            left, right = (own, own) if first.all() else (own[first], own[~first])
            if first.all():
                near = data @ data.T >= least
                # A vector links with its own copies, but not with itself.
                np.fill_diagonal(near, True)
                counts[own] = near @ copies[own] - 1
            else:
                near = data[first] @ data[~first].T >= least
                counts[left], counts[right] = near @ copies[right], copies[left] @ near
            x, y = np.nonzero(near)
            x, y = stars(ids[left[x]], ids[right[y]])
            a.append(x)
            b.append(y)
        a, b = np.concatenate(a), np.concatenate(b)
        none = pa.nulls(len(ids), pa.int64())
        return pa.table(
            {"a": np.concatenate([ids, a]), "n": np.concatenate([counts, np.zeros(len(a), np.int64)]), "b": pa.concat_arrays([none, pa.array(b)])}
        )

    return blocks.groupBy("block", "alone", "i", "j").applyInArrow(count, "a bigint, n bigint, b bigint")


def near_vectors(
    spark: SparkSession, vectors: DataFrame, least: float = 0.95, passes: int | None = None, window: int = WINDOW
) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of vectors (vec_id, embedding).

    Two vectors link when their cosine, in double precision, is at least `least`.
    Vectors that are missing, empty, zero or hold missing or non-finite numbers
    link with nothing, nor do vectors of different length.  kept marks one
    vector of each component, the one with the smallest id.  Without `passes`,
    their number is measured.
    """
    all_rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                values = np.array(vector.as_py() or [], float)
                largest = np.abs(values).max(initial=0)
                if vec_id is not None and 0 < largest < np.inf:
                    ids.append(vec_id)
                    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
                    rows.append(unit((values / largest)[None])[0] + 0.0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(r) for r in rows], pa.int64()), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["vec_id", "dims", "vector"],
            )

    valid = written(spark, all_rows.mapInArrow(check, "vec_id bigint, dims bigint, vector binary"), "vectors")
    same = ["hash_a", "hash_b"]
    hashed = valid.withColumn("hash_a", F.xxhash64("vector")).withColumn("hash_b", F.xxhash64(F.lit(1), "vector"))
    distinct = written(
        spark,
        hashed.groupBy(*same).agg(
            F.min("vec_id").alias("vec_id"),
            F.count_distinct("vec_id").alias("copies"),
            F.first("dims").alias("dims"),
            F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    passes = passes or n_passes(distinct, least, window)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["pass", "dims", "code", "vec_id"]
    links = (
        projected(distinct, passes)
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(neighbours(least, window), LINKS)
    )
    found = written(spark, components(spark, links), "candidate-groups")
    near = distinct.join(found, distinct.vec_id == found.node, "left").filter("node IS NOT NULL OR copies > 1")
    near = near.select(F.coalesce("component", "vec_id").alias("component"), "vec_id", "vector", "copies")
    exact = written(spark, exact_links(spark, near, least), "links")
    groups = components(spark, exact.filter("b IS NOT NULL").select("a", "b"))
    counts = exact.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = with_components(counts, groups, "vec_id").join(distinct.select("vec_id", *same), "vec_id").drop("vec_id")
    # An id that comes with several vectors has the links of all of them.
    by_id = hashed.select("vec_id", *same).distinct().join(groups, same).groupBy("vec_id")
    return (
        all_rows.select("vec_id")
        .join(by_id.agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component")), "vec_id", "left")
        .withColumn("component_id", F.coalesce("component", "vec_id"))
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            (F.col("vec_id") == F.col("component_id")).alias("kept"),
        )
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict for every embedding."""
    return near_vectors(spark, read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))

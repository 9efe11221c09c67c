"""Whitening embeddings: uncorrelated components of equal variance, fitted exactly.

Numbers are put on an integer grid.  For each batch of vectors every dimension,
shifted so that its smallest value is zero, is cut into bit planes, and each
plane is packed across the rows into 64-bit words.  The sum of products of two
dimensions is then the number of common bits of their planes, weighted by the
planes' powers of two: exact, whatever the order in which tasks finish.  The
covariance is centred in whole numbers too, and becomes floating only for its
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import read_table

STEPS_PER_UNIT = 1024
OFFSET = 100_000
COMPONENTS = 8
ROWS_AT_ONCE = 8192
# Grid values stay below this, so that sums over a batch fit into 64 bits.
LARGEST = 1 << 46

SUMS = "dims int, i int, j int, total decimal(38,0)"
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def on_grid(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid values of the usable vectors, for each length that occurs."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for dims in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dims)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
        with np.errstate(invalid="ignore", over="ignore"):
            scaled = np.floor(values * STEPS_PER_UNIT)
            good = (np.abs(scaled) < LARGEST).all(1)
        if good.any():
            yield rows[good], scaled[good].astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """The sum over rows of x_i * x_j for all i <= j, for whole numbers of at least zero, in exact arithmetic."""
    rows, dims = x.shape
    bits = max(int(x.max()).bit_length(), 1)
    # Python's own integers where 64 bits might not do.
    kind = np.int64 if 2 * bits + rows.bit_length() < 62 else object
    weights = np.array([1 << p for p in range(bits)], kind)
    padded = np.zeros((-(-rows // 64) * 64, dims), np.int64)
    padded[:rows] = x
    planes = np.stack([np.packbits((padded >> p & 1).astype(bool), axis=0).T for p in range(bits)], 1)
    words = np.ascontiguousarray(planes).view(np.uint64)
    out = np.zeros((dims, dims), kind)
    for i in range(dims):
        for p in range(bits):
            common = np.bitwise_count(words[i:] & words[i, p]).sum(2, dtype=np.int64)
            out[i, i:] += (common.astype(kind) @ weights) * weights[p]
    return out


class Sums:
    """Row count, sums and sums of products of vectors of one length, exact."""

    def __init__(self, dims: int):
        self.n, self.first, self.second = 0, np.zeros(dims, object), np.zeros((dims, dims), object)

    def add(self, x: np.ndarray) -> None:
        low = x.min(0)
        shifted = x - low
        n, part, low = len(x), shifted.sum(0).astype(object), low.astype(object)
        self.n += n
        self.first += part + n * low
        self.second += np.triu(cross_products(shifted) + np.outer(low, part) + np.outer(part, low) + n * np.outer(low, low))


def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a task's vectors: row count (i and j -1), sums (j -1) and sums of products."""
    sums: dict[int, Sums] = {}
    for batch in batches:
        for _, x in on_grid(batch["embedding"]):
            own = sums.setdefault(x.shape[1], Sums(x.shape[1]))
            for at in range(0, len(x), ROWS_AT_ONCE):
                own.add(x[at : at + ROWS_AT_ONCE])
    rows = []
    for dims, own in sums.items():
        rows.append((dims, -1, -1, own.n))
        rows += [(dims, i, -1, value) for i, value in enumerate(own.first)]
        rows += [(dims, i, j, own.second[i, j]) for i in range(dims) for j in range(i, dims)]
    columns = list(zip(*rows)) or [[], [], [], []]
    totals = pa.array([Decimal(int(v)) for v in columns[3]], pa.decimal128(38, 0))
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int32()) for c in columns[:3]), totals], names=["dims", "i", "j", "total"]
    )


@dataclass
class Model:
    """How vectors of one length are whitened: a column of `projection` for each component, by falling variance."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def solve(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Model:
    """The model from exact sums; directions along which nothing varies are no components."""
    products = np.triu(products) + np.triu(products, 1).T
    # n * n times the covariance, in whole numbers; the division rounds once.
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > len(sums) * np.finfo(float).eps * trace]
    projection = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(order))).max(initial=0)
    return Model(n, sums.tolist(), projection, values[order] / trace if trace else values[order], float(error))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Model]:
    """A model for each vector length; what is gathered grows with the square of the length, not with the rows."""
    totals = vectors.select("embedding").mapInArrow(sum_batches, SUMS).groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))
    found: dict[int, dict[tuple[int, int], int]] = {}
    for row in totals.collect():
        found.setdefault(row.dims, {})[row.i, row.j] = int(row.total)
    models = {}
    for dims, own in found.items():
        first = np.array([own[i, -1] for i in range(dims)], object)
        second = np.zeros((dims, dims), object)
        for (i, j), value in own.items():
            if j >= 0:
                second[i, j] = value
        models[dims] = solve(own[-1, -1], first, second, components)
    return models


def whitened_rows(model: Model, ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
    k = model.projection.shape[1]
    sums = np.array(model.sums, object)
    largest = model.n * int(np.abs(x).max()) + max(abs(s) for s in model.sums)
    kind = np.int64 if x.shape[1] * largest**2 < 1 << 62 else object
    if kind is object and largest < 1 << 62:
        gaps = model.n * x - sums.astype(np.int64)
        kind = np.int64 if x.shape[1] * int(np.abs(gaps).max()) ** 2 < 1 << 62 else object
        gaps = gaps.astype(kind)
    else:
        gaps = model.n * x.astype(kind) - sums.astype(kind)
    deviation = [Decimal(int(d)) for d in (gaps * gaps).sum(1)]
    whitened = (gaps / model.n).astype(float) @ model.projection
    rows = pa.array(np.repeat(np.arange(len(x)), k))
    n = len(x) * k
    return pa.RecordBatch.from_arrays(
        [
            ids.take(rows),
            pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
            pa.array(np.full(n, model.n)),
            pa.array(deviation, pa.decimal128(38, 0)).take(rows),
            pa.array(whitened.ravel()),
            pa.array(np.tile(model.explained, len(x))),
            pa.array(np.full(n, model.identity_error)),
        ],
        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
    )


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector (vec_id, embedding) and component, from 1 on by falling variance.

    whitened: the vector's coordinate; over all vectors each component has mean
    0 and variance 1, and no two are correlated.  explained: the component's share
    of the variance.  deviation: the squared distance from the mean on the grid,
    times n squared.  identity_error: how far the covariance of the components
    is from the identity at most.

    Missing vectors give no rows, nor do empty ones and those that hold missing,
    non-finite or absurdly large numbers (2**36 and more).  Vectors of different
    lengths are whitened apart.  Where fewer dimensions vary there are fewer
    components, none for a single vector.  Repeated rows count and come back as
    often as they occur.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    shared = spark.sparkContext.broadcast(fit(rows, components))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in on_grid(batch["embedding"]):
                yield whitened_rows(shared.value[x.shape[1]], batch["vec_id"].take(pa.array(places)), x)

    return rows.mapInArrow(apply, WHITENED)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest components of every embedding."""
    found = whiten(spark, read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))

"""Whitened vectors against exact integers and numpy's own covariance."""

from __future__ import annotations

import numpy as np
import pytest

from reelhouse.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, component string"


@pytest.mark.parametrize("largest", [1, 700, 1 << 40])
def test_products_from_bit_planes(largest):
    x = np.random.default_rng(0).integers(0, largest, (130, 5), endpoint=True)
    exact = x.astype(object).T @ x.astype(object)
    assert (np.triu(exact) == np.triu(whitening.cross_products(x))).all()


def test_against_numpy(spark):
    pick = np.random.default_rng(1)
    vectors = (pick.standard_normal((900, 12)) @ pick.standard_normal((12, 12)) + 0.3).astype(np.float32)
    rows = [(i, v.tolist(), 0, "c") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1e30] * 12]
    docs = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(7)
    found = whitening.whiten(spark, docs, components=5).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    assert len(found) == 5 * n and set(found["n"]) == {n}
    assert found["deviation"].iloc[::5].astype(int).tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    whitened = found["whitened"].to_numpy().reshape(n, 5)
    own = (x - sums / n) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(whitened), np.abs(own), atol=1e-9)
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"].iloc[:5], values[::-1][:5] / np.trace(covariance))


def test_lengths_apart_and_flat_dimensions(spark):
    rows = [(i, [float(i), 1.0, -float(i)], 0, "c") for i in range(20)] + [(i, [float(i % 3)], 0, "c") for i in range(9)] * 2
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert found.groupby("n").size().to_dict() == {20: 20, 18: 18}
    assert np.allclose(found.groupby("n")["whitened"].var(ddof=0), 1)


def test_nothing_to_fit(spark):
    rows = [(1, [1.0, 2.0], 0, "c"), (2, None, 0, "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(spark, docs).collect() == []
    assert whitening.whiten(spark, docs.limit(0)).collect() == []

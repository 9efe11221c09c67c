"""A learned quality score: naive Bayes log-count ratios inside a linear support vector machine.

A text is the set of its byte trigrams, with marks for how much of it repeats.
The log-count ratio of each feature scales it in a hinge-loss model, fitted by
dual coordinate descent; a logistic curve over the margins turns them into
scores.  Ratios and weights are learned from a bounded sample of labelled texts.

Features are hashed into a fixed number of places, so neither the counts nor the
model grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.samples import labelled_sample
from reelhouse.sources.tables import read_table

BITS = 16
REPEAT_MARKS = 16
N_FEATURES = (1 << BITS) + REPEAT_MARKS
SAMPLE_ROWS = 8_000


def features(text: str | None) -> np.ndarray:
    """The places of a text's features, in order; an empty or missing text has the first repeat mark alone."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    seen = np.zeros(N_FEATURES, bool)
    if len(data) > 2:
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        seen[(grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
    # Repetition: the share of 8-byte strings that the text holds already.
    repeated = 0.0
    if len(raw) > 7:
        strings = np.sort(np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)))
        repeated = float((strings[1:] == strings[:-1]).mean()) if len(strings) > 1 else 0.0
    seen[(1 << BITS) + min(int(repeated * REPEAT_MARKS), REPEAT_MARKS - 1)] = True
    return np.flatnonzero(seen).astype(np.int32)


def class_counts(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each class, how many of its texts have each feature."""
    totals = np.zeros((2, N_FEATURES))
    for row, label in zip(rows, labels):
        totals[label, row] += 1
    return totals


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log of how much likelier a feature is in good texts than in bad ones, smoothed by one."""
    shares = (counts + 1) / (counts + 1).sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 10) -> np.ndarray:
    """Weights of the scaled features by dual coordinate descent on the squared hinge loss; y is -1 or 1."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    norms = [1 / np.sqrt(max(float(scale[r] @ scale[r]), 1e-12)) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            x = scale[rows[i]] * norms[i]
            gradient = y[i] * (w[rows[i]] @ x) - 1 + alpha[i] / (2 * cost)
            new = max(alpha[i] - gradient / (1 + 1 / (2 * cost)), 0.0)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * x
                alpha[i] = new
    return w


def fit_curve(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of label 1, by Newton's method."""
    n1, n0 = (y > 0).sum(), (y <= 0).sum()
    goal = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    beta = np.array([1.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (goal - p))
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


@dataclass
class Model:
    """scale: log-count ratios; weights: of the scaled features, the ratio included."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: np.ndarray) -> float:
        x = self.scale[row]
        return float(self.weights[row] @ x / np.sqrt(max(x @ x, 1e-12)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def train(labelled: DataFrame) -> Model:
    """Fit on labelled (doc_id, text, label 0 or 1), a sample that fits on one machine.

    Without rows of both classes every text gets the same score.
    """
    rows = labelled.select("doc_id", "text", "label").mapInArrow(feature_rows, "doc_id bigint, label int, places binary")
    sample = rows.toPandas().sort_values(["doc_id", "label", "places"])
    rows, labels = [np.frombuffer(p, np.int32) for p in sample["places"]], sample["label"].to_numpy(int)
    model = Model(log_ratios(class_counts(rows, labels)), np.zeros(N_FEATURES))
    if len(set(labels.tolist())) == 2:
        y = np.where(labels == 1, 1, -1)
        model.weights = fit_hinge(rows, y, model.scale)
        model.slope, model.offset = fit_curve(np.array([model.margin(r) for r in rows]), y)
    return model


def feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [features(text.as_py()).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"].cast(pa.int32()), pa.array(places, pa.binary())],
            names=["doc_id", "label", "places"],
        )


def scored(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; a missing text scores like an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(labelled_sample(docs, labels.filter(~held_out), SAMPLE_ROWS))
    return docs.select("doc_id", held_out.alias("held_out"), scored(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )

"""A learned toxicity score: logistic regression by FTRL-proximal over word n-grams and skip-grams.

A text is the set of its words, pairs of neighbouring words and pairs with one
word between them, each hashed to 32 bits.  Every feature has a learning rate of
its own, which falls with the gradients it has seen, and the L1 penalty keeps
the weight of all but telling features at zero.  What is left is a short list of
hashes and weights that every task can hold, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import WordHashes, mix64
from reelhouse.llm.samples import labelled_sample
from reelhouse.sources.tables import read_table

SAMPLE_ROWS = 8_000
# Features of fewer sampled texts are not learned from.
LEAST_TEXTS = 3
BIAS = np.uint32(0)
# Bytes that are no part of a word: everything in ASCII but letters and digits.
BREAKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features(hashes: WordHashes, text: str | None) -> np.ndarray:
    """The distinct features of a text, in order; an empty or missing one has the bias alone."""
    words = hashes.of((text or "").encode().lower().translate(BREAKS).split())
    pair, skip = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    grams = np.concatenate([words, words[:-1] * pair + words[1:], words[:-2] * skip + words[2:]])
    found = (mix64(grams) >> np.uint64(32)).astype(np.uint32)
    return np.unique(np.append(found, BIAS))


def places_in(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where those of the features stand that are among the keys (in order, not empty)."""
    places = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return places[keys[places] == found]


def fit_ftrl(
    rows: list[np.ndarray], y: np.ndarray, size: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1, rounds: int = 6
) -> np.ndarray:
    """Weights of features 0 to size - 1 after some rounds over the rows; y is 0 or 1."""
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y[i]
            seen = n[at]
            z[at] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / alpha * w
            n[at] = seen + gradient**2
    return weights(slice(None))


@dataclass
class Model:
    """keys: feature hashes in order; weights: theirs.  All other features weigh nothing."""

    keys: np.ndarray
    weights: np.ndarray

    def score(self, hashes: WordHashes, text: str | None) -> float:
        total = self.weights[places_in(self.keys, features(hashes, text))].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(labelled: DataFrame) -> Model:
    """Fit on labelled (doc_id, text, label 0 or 1), a sample that fits on one machine.

    Without rows every text scores 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [features(hashes, text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"].cast(pa.int32()), pa.array(found, pa.binary())], names=["doc_id", "label", "found"]
            )

    sample = labelled.select("doc_id", "text", "label").mapInArrow(extract, "doc_id bigint, label int, found binary").toPandas()
    sample = sample.sort_values(["doc_id", "label", "found"])
    rows = [np.frombuffer(f, np.uint32) for f in sample["found"]]
    keys, counts = np.unique(np.concatenate([np.array([BIAS]), *rows]), return_counts=True)
    keys = keys[(counts >= LEAST_TEXTS) | (keys == BIAS)]
    known = [places_in(keys, row) for row in rows]
    weights = fit_ftrl(known, sample["label"].to_numpy(float), len(keys))
    kept = weights != 0
    kept[0] = True
    return Model(keys[kept], weights[kept])


def scored(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; a missing text scores like an empty one."""
    shared, hashes = spark.sparkContext.broadcast(model), WordHashes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(hashes, t.as_py()) for t in texts], pa.float64())

    return score(F.col(text))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labels of four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out)
    model = train(labelled_sample(docs, labels, SAMPLE_ROWS))
    return docs.select("doc_id", held_out.alias("held_out"), scored(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )

"""Labelled texts to learn from, a bounded number of them, found without shuffling the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """doc_id, text and label of at most `rows` labelled documents, chosen by a hash of their id.

    docs has doc_id and text, labels doc_id and label (0 or 1; other values do
    not count).  Of several labels of one id the larger one counts.  The ids are
    chosen from the labels first.  They are few enough to go to every task, so
    texts are filtered where they are read.  An id with several texts gives each.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

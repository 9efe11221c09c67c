"""From raw documents to token ids: the corpus operators in their working order.

Each stage takes what the one before it left, and all but the last return the
columns of documents.  Between stages the rows lie in the shared folder, so a
lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import bpe, mixing, quality_rules, repeats, similar_sets
from reelhouse.llm.common import written
from reelhouse.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return similar_sets.one_of_each(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repeats.without_repeats(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(spark, docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

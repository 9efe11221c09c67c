"""Documents dealt to a fixed number of shards that weigh the same.

Bytes, words and rows are balanced together.  Equal texts form a group and
groups are gathered by hash into a few thousand units, whose totals are all
that the driver sees.  Packing takes the heaviest unit first and puts it where
the dot product of its vector with the shards' free capacity is highest.

A large group of copies has units of its own, which are packed as one.  Only a
group that fits in no shard is split, into as few parts as the free room allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.llm.mixing import n_words
from reelhouse.sources.tables import read_table

SHARDS = 16
UNITS = 8192
SLACK = 0.01
DIMENSIONS = ["size", "words", "rows"]


def pack(loads: np.ndarray, shards: int, bundles: np.ndarray | None = None) -> np.ndarray:
    """The shard of each unit (a row of loads), by vector bin packing.

    Units with the same number in bundles stay together if any shard has room
    for them, give or take SLACK of its capacity.  Otherwise each shard in turn,
    the emptiest first, takes as many of them as fit.
    """
    shares = loads / np.maximum(loads.sum(0), 1)
    free = np.full((shards, shares.shape[1]), 1 / shards)
    out = np.zeros(len(shares), np.int64)
    _, bundle = np.unique(np.arange(len(shares)) if bundles is None else bundles, return_inverse=True)
    members = np.split(np.argsort(bundle, kind="stable"), np.cumsum(np.bincount(bundle))[:-1]) if len(shares) else []
    heaviest = np.array([shares[own].sum(0).max() for own in members])
    for i in np.argsort(-heaviest, kind="stable"):
        own = members[i]
        while len(own):
            sums = np.cumsum(shares[own], 0)
            fits = (free + SLACK / shards >= sums[-1]).all(1)
            scores = free @ sums[-1]
            shard = int(np.argmax(np.where(fits, scores, -np.inf) if fits.any() else scores))
            n = len(own) if fits.any() else max(int((sums <= free[shard] + SLACK / shards).all(1).sum()), 1)
            out[own[:n]] = shard
            free[shard] -= sums[n - 1]
            own = own[n:]
    return out


def deal(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, units: int = UNITS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for each row of docs (doc_id, text).

    size is the text's UTF-8 bytes plus one; a missing text counts as empty.
    Slots number a shard's documents from 0 without gaps.  Every row comes
    back, repeated rows in slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            n_words().alias("words"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.lit(1).cast("long").alias("rows"),
        ),
        "sizes",
    )
    total = rows.agg(*[F.coalesce(F.sum(d), F.lit(0)).alias(d) for d in DIMENSIONS]).first()
    group = ["text_hash", "text_crc32"]
    share = F.greatest(*[F.col(d) / max(total[d], 1) for d in DIMENSIONS])
    # At most 16 * shards groups for each dimension can hold so large a share.
    large = (
        rows.groupBy(*group)
        .agg(*[F.sum(d).alias(d) for d in DIMENSIONS])
        .filter((F.col("rows") > 1) & (share > 1 / (16 * shards)))
        .select(*group, F.ceil(share * units).alias("pieces"))
        .toPandas()
        .sort_values(group)
    )
    # Units of large groups are numbered after the common ones; several a group keep the numbering of slots parallel.
    large["first_unit"] = units + large["pieces"].cumsum() - large["pieces"]
    own_units = spark.createDataFrame(
        [tuple(map(int, row)) for row in large.itertuples(index=False)],
        "text_hash bigint, text_crc32 bigint, pieces bigint, first_unit bigint",
    )
    piece = F.col("first_unit") + F.pmod(F.xxhash64("doc_id", "text_hash"), F.col("pieces"))
    placed = rows.join(F.broadcast(own_units), group, "left").withColumn(
        "unit", F.coalesce(piece, F.pmod("text_hash", F.lit(units)))
    )
    loads = placed.groupBy("unit").agg(*[F.sum(d).alias(d) for d in DIMENSIONS]).toPandas().sort_values("unit")
    unit = loads["unit"].to_numpy(np.int64)
    starts = large["first_unit"].to_numpy(np.int64)
    bundles = np.where(unit < units, unit, units + np.searchsorted(starts, unit, "right"))
    loads["shard"] = pack(loads[DIMENSIONS].to_numpy(float), shards, bundles)
    loads["first_slot"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    # One row for each unit, of which there are a fixed number.
    plan = spark.createDataFrame(
        list(loads[["unit", "shard", "first_slot"]].itertuples(index=False, name=None)),
        "unit bigint, shard int, first_slot bigint",
    )
    place = F.row_number().over(Window.partitionBy("unit").orderBy("doc_id", "text_hash")) - 1
    return (
        placed.withColumn("place", place)
        .join(F.broadcast(plan), "unit")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are near equal in bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return deal(spark, docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Maintaining the daily fact continuously, including records that arrive late.

The stream keeps, per run date, the surviving silver row of every media (a
date-partitioned Parquet table).  Each micro-batch merges its rows into the
dates it touches with the same max(struct) rule the batch build uses, and only
those date partitions are rewritten; the fact is derived from the survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.config import Settings
from reelhouse.operators import gold
from reelhouse.operators.silver import build_silver
from reelhouse.schemas import FACT, SILVER
from reelhouse.sources.swap import finish_swaps, swap_in
from reelhouse.sources.tables import path_exists


def _survivors(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """Stored survivors of the given run dates (None stands for the NULL date).

    The dates are literals on the partition column, so only their folders are
    listed and read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER)
    known = [d for d in dates if d is not None]
    wanted = F.col("run_date").isin(known)
    if None in dates:
        wanted = wanted | F.col("run_date").isNull()
    return spark.read.schema(SILVER).parquet(path).filter(wanted).select(*SILVER.fieldNames())


def start_fact_stream(
    spark: SparkSession, bronze: DataFrame, state_path: str, checkpoint: str, settings: Settings
) -> StreamingQuery:
    """Upsert each (media, run date) as newer bronze records arrive."""
    staging = f"{state_path}_staging"

    def swap(staged: DataFrame) -> None:
        (
            staged.repartitionByRange("run_date", "media_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(state_path)
        )

    def upsert(batch: DataFrame, epoch: int) -> None:
        finish_swaps(spark, staging, swap)
        silver = build_silver(batch, settings.clock_col()).persist()
        # The dates one micro-batch touches are bounded by the days it spans.
        dates = [r[0] for r in silver.select("run_date").distinct().collect()]
        merged = gold.latest_per_key(_survivors(spark, state_path, dates).unionByName(silver))
        swap_in(spark, merged.select(*SILVER.fieldNames()), staging, swap)
        silver.unpersist()

    return (
        bronze.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fact_from_survivors(spark: SparkSession, state_path: str, settings: Settings) -> DataFrame:
    """The fact rows of the maintained survivors, in declared column order."""
    survivors = spark.read.schema(SILVER).parquet(state_path)
    return gold.build_fact(survivors, settings).select(*FACT.fieldNames())

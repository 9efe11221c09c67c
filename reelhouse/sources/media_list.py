"""Where the ids to fetch come from: the configured lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ids_from_config(spark: SparkSession, path: str) -> DataFrame:
    """Ids from JSON config documents of the form {"media_ids": ["...", ...]}, one row per entry."""
    return (
        spark.read.schema("media_ids array<string>")
        .option("multiLine", "true")
        .json(path)
        .select(F.explode("media_ids").alias("media_id"))
    )


def ids_to_fetch(tracked: DataFrame) -> DataFrame:
    """Distinct ids (exact text) over all lists, without NULL and empty entries."""
    return tracked.filter(F.col("media_id").isNotNull() & (F.col("media_id") != "")).select("media_id").distinct()

"""Parquet layers: full replacement with row counts observed during the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_replace(df: DataFrame, path: str, name: str) -> int:
    """Replace the layer at `path` with `df` and return the rows written.

    The count is an Observation on the write itself, so the layer is not read
    a second time just to be counted.
    """
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

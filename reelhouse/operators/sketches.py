"""Approximate summaries with fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_media_by_date(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records per run date (exact) and distinct media (HyperLogLog++ sketch).

    The sketch has a fixed number of registers per date, so a date's state does
    not grow with its media; a media polled many times adds nothing to it.
    """
    return (
        silver.filter(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("media_id", rsd).alias("approx_media"),
        )
    )


def heavy_media(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Media holding at least `share` of the records with a media id.

    Counts are exact: the per-media count is a partial aggregate, so each task
    ships one row per media it saw and the skewed media costs no more than any
    other; the total is a scalar subquery over the same scan.
    """
    ids = bronze.select("media_id").filter(F.col("media_id").isNotNull())
    total = ids.agg(F.count(F.lit(1))).scalar()
    return (
        ids.groupBy("media_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .filter(F.col("approx_rows") >= F.lit(share) * total)
    )


def play_rate_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of play rate per engagement date (rank error <= n / accuracy)."""
    q = F.percentile_approx("play_rate", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("engagement_date").isNotNull() & F.col("play_rate").isNotNull())
        .groupBy("engagement_date")
        .agg(F.count("play_rate").alias("n"), q.alias("q"))
        .select("engagement_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )

"""Per-media views of the daily snapshot fact.

The measures are snapshots, so these views pick rows (latest, weekly last,
previous) and take differences; nothing is summed across dates.  Picking uses
max(struct) aggregates, which reduce per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitor_count"]


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("media_id").isNotNull() & F.col("engagement_date").isNotNull())


def latest_snapshot(fact: DataFrame) -> DataFrame:
    """Each media's row with the greatest engagement date."""
    best = F.max(F.struct("engagement_date", *SNAPSHOT_COLUMNS)).alias("best")
    return _dated(fact).groupBy("media_id").agg(best).select(
        "media_id", "best.engagement_date", *[F.col(f"best.{c}").alias(c) for c in SNAPSHOT_COLUMNS]
    )


def weekly_snapshot(fact: DataFrame) -> DataFrame:
    """Each media's last row in every Monday-started week."""
    cols = ["load_count", "play_count", "hours_watched", "visitor_count"]
    best = F.max(F.struct("engagement_date", *cols)).alias("best")
    return (
        _dated(fact)
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("engagement_date").cast("timestamp"))))
        .groupBy("media_id", "week_start")
        .agg(best)
        .select("media_id", "week_start", "best.engagement_date", *[F.col(f"best.{c}").alias(c) for c in cols])
    )


def day_over_day(fact: DataFrame) -> DataFrame:
    """Each snapshot against the media's previous available snapshot.

    The window is per media over the fact, which holds one row per media and
    date, so a partition is bounded by the number of dates, not by how often
    a media was polled.
    """
    w = Window.partitionBy("media_id").orderBy("engagement_date")

    def prev(c: str):
        return F.lag(c).over(w)

    return _dated(fact).select(
        "media_id",
        "engagement_date",
        prev("engagement_date").alias("prev_date"),
        # Counts are kept as supplied, so two of them can lie further apart than a bigint holds.
        F.try_subtract("load_count", prev("load_count")).alias("load_delta"),
        F.try_subtract("play_count", prev("play_count")).alias("play_delta"),
        F.try_subtract("visitor_count", prev("visitor_count")).alias("visitor_delta"),
        (F.col("hours_watched") - prev("hours_watched")).alias("hours_delta"),
    )


def day_gaps(fact: DataFrame) -> DataFrame:
    """Dates strictly between a media's first and last rows on which it has no row."""
    dated = _dated(fact).select("media_id", "engagement_date")
    bounds = dated.groupBy("media_id").agg(F.min("engagement_date").alias("lo"), F.max("engagement_date").alias("hi"))
    inside = bounds.filter(F.datediff("hi", "lo") > 1).select(
        "media_id",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"),
    )
    present = dated.select("media_id", F.col("engagement_date").alias("missing_date"))
    return inside.join(present, ["media_id", "missing_date"], "left_anti")


def top_by_hours_watched(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k media with the most hours watched on each engagement date.

    row_number with a limit lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most k rows per date.
    """
    w = Window.partitionBy("engagement_date").orderBy(F.desc_nulls_last("hours_watched"), F.asc("media_id"))
    return (
        _dated(fact)
        .filter(F.col("hours_watched").isNotNull())
        .withColumn("rank_no", F.row_number().over(w))
        .filter(F.col("rank_no") <= k)
        .select("engagement_date", "rank_no", "media_id", "hours_watched")
    )

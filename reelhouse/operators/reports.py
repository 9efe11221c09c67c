"""The runbook reports over gold: counts by date, listings and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "engagement_date",
    "media_name",
    "load_count",
    "play_count",
    "play_rate",
    "hours_watched",
    "visitor_count",
]


def join_fact_media(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Inner equi-join of fact to dim_media on media_id; NULL ids never match.

    No join hint: the dimension grows with the number of media, so the planner
    (and AQE, from runtime sizes) chooses broadcast or sort-merge.
    """
    f = fact.select("media_id", "engagement_date", "load_count", "play_count", "play_rate", "hours_watched", "visitor_count")
    d = dim_media.select("media_id", "media_name")
    return f.join(d, "media_id", "inner").select(*REPORT_COLUMNS)


def sort_engagement_report(report: DataFrame) -> DataFrame:
    """Newest engagement date first, then media name by code point; NULLs last."""
    return report.orderBy(F.desc_nulls_last("engagement_date"), F.asc_nulls_last("media_name"))


def list_engagement_by_date(fact: DataFrame, tracked: DataFrame) -> DataFrame:
    """Totals of each configured list's media per engagement date.

    An id entered twice in a list counts once, one in two lists counts in both.
    Snapshots are added across the media of one date only.  Counts are added as
    decimals, since a sum of 64-bit counts may not fit 64 bits.
    """
    members = tracked.filter("media_id IS NOT NULL").select("list_name", "media_id").distinct()
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("load_count", "play_count")]
    return (
        fact.filter("engagement_date IS NOT NULL")
        .join(members, "media_id")
        .groupBy("list_name", "engagement_date")
        .agg(F.count(F.lit(1)).alias("media_count"), *exact, F.sum("hours_watched").alias("hours_watched"))
    )


def rows_by_date(fact: DataFrame) -> DataFrame:
    """Fact rows per engagement date (a NULL date is its own group)."""
    return fact.groupBy("engagement_date").agg(F.count(F.lit(1)).alias("row_count"))


def sort_rows_by_date(counts: DataFrame) -> DataFrame:
    """Per-date counts, oldest date first, the NULL date last."""
    return counts.orderBy(F.asc_nulls_last("engagement_date"))


def sort_fact_listing(fact: DataFrame) -> DataFrame:
    """The whole fact, newest date first, then media id by code point; NULLs last."""
    return fact.orderBy(F.desc_nulls_last("engagement_date"), F.asc_nulls_last("media_id"))

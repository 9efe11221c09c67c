"""Silver to the gold star schema: media dimension, visitor dimension, daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.functions.values import media_name


class EmptySilverError(RuntimeError):
    """Raised instead of rebuilding gold from a silver layer with no rows."""


# Survivor order for one (media_id, run_date): latest ingested_at, then the
# greatest source_file, then the greatest measures; NULL sorts lowest.  The
# remaining silver columns follow only to make the choice total.
SURVIVOR_ORDER = [
    "ingested_at",
    "source_file",
    "load_count",
    "play_count",
    "visitors",
    "play_rate",
    "hours_watched",
    "engagement",
    "status_code",
    "run_date_string",
    "processed_at",
]

FACT_MEASURES = ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitor_count"]


def guard_non_empty(silver: DataFrame) -> DataFrame:
    """Fail before any gold write when silver has no rows; else pass it through."""
    if silver.isEmpty():
        raise EmptySilverError("silver has no rows; gold tables are left as they were")
    return silver


def latest_per_key(silver: DataFrame) -> DataFrame:
    """One silver row per (media_id, run_date), NULL counting as a value.

    Written as max(struct) so the choice is a declarative aggregate: each task
    reduces its rows per key before the shuffle, so a media polled many times a
    day sends one row per task instead of all of them, and the result does not
    depend on input order or partitioning.
    """
    best = F.max(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("best")
    return silver.groupBy("media_id", "run_date").agg(best).select(
        "media_id", "run_date", *[F.col(f"best.{c}").alias(c) for c in SURVIVOR_ORDER]
    )


def fact_columns(silver: DataFrame) -> DataFrame:
    """The ten silver columns the fact keeps, under fact names (no dedup)."""
    return silver.select(
        "media_id",
        F.col("run_date").alias("engagement_date"),
        "load_count",
        "play_count",
        "play_rate",
        "hours_watched",
        "engagement",
        F.col("visitors").alias("visitor_count"),
        "ingested_at",
        F.col("processed_at").alias("silver_processed_at"),
    )


def dedup_fact_grain(silver: DataFrame) -> DataFrame:
    """The surviving record of each media and run date, in fact column names."""
    return latest_per_key(silver).select(
        "media_id",
        F.col("run_date").alias("engagement_date"),
        "load_count",
        "play_count",
        "play_rate",
        "hours_watched",
        "engagement",
        F.col("visitors").alias("visitor_count"),
        "ingested_at",
    )


def build_fact(silver: DataFrame, settings: Settings) -> DataFrame:
    """Daily snapshot fact: one row per media and run date, measures passed through."""
    return latest_per_key(silver).select(
        "media_id",
        F.col("run_date").alias("engagement_date"),
        "load_count",
        "play_count",
        "play_rate",
        "hours_watched",
        "engagement",
        F.col("visitors").alias("visitor_count"),
        "ingested_at",
        F.col("processed_at").alias("silver_processed_at"),
        settings.clock_col().alias("gold_processed_at"),
        F.lit(settings.source_system).alias("source_system"),
    )


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows of `after` that `before` lacks ('insert') or holds with other measures ('update').

    Keys match as exact text with NULL as a value.  Times do not count as a
    difference, so a refetch that brought the same measures gives no row.
    """
    keys = ["media_id", "engagement_date"]
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.struct(*FACT_MEASURES).alias("old"))
    same_key = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys]
    change = F.when(F.col("old").isNull(), "insert").when(~F.col("old").eqNullSafe(F.struct(*FACT_MEASURES)), "update")
    return (
        after.select(*keys, *FACT_MEASURES)
        .join(old, same_key, "left")
        .select(*keys, change.alias("change"), *FACT_MEASURES)
        .filter("change IS NOT NULL")
    )


def build_dim_media(silver: DataFrame, settings: Settings) -> DataFrame:
    """One row per distinct media id seen in silver (all NULL ids form one row)."""
    clock = settings.clock_col()
    return (
        silver.select("media_id")
        .distinct()
        .select(
            "media_id",
            media_name("media_id", settings.name_prefix).alias("media_name"),
            F.lit(settings.source_system).alias("source_system"),
            clock.alias("created_at"),
            clock.alias("updated_at"),
        )
    )


def merged_members(stored: DataFrame, current: DataFrame) -> DataFrame:
    """The media dimension after an upsert, with `changed` for members that are new or have another name or source.

    created_at stays, and updated_at moves for changed members only.  A NULL id
    is a member like any other.
    """
    old = stored.select(F.col("media_id").alias("old_id"), F.struct("media_name", "source_system", "created_at", "updated_at").alias("old"))
    both = current.join(old.withColumn("known", F.lit(True)), F.col("media_id").eqNullSafe(F.col("old_id")), "full")
    seen, known = F.col("source_system").isNotNull(), F.coalesce("known", F.lit(False))
    same = known & (~seen | (F.col("media_name").eqNullSafe(F.col("old.media_name")) & (F.col("source_system") == F.col("old.source_system"))))
    return both.select(
        F.when(seen, F.col("media_id")).otherwise(F.col("old_id")).alias("media_id"),
        *[F.when(seen, F.col(c)).otherwise(F.col(f"old.{c}")).alias(c) for c in ("media_name", "source_system")],
        F.when(known, F.col("old.created_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(same, F.col("old.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        (~same).alias("changed"),
    )


def build_dim_media_first_seen(silver: DataFrame, settings: Settings) -> DataFrame:
    """Media dimension whose created/updated times are the first/last ingestion of each media."""
    return (
        silver.groupBy("media_id")
        .agg(F.min("ingested_at").alias("created_at"), F.max("ingested_at").alias("updated_at"))
        .select(
            "media_id",
            media_name("media_id", settings.name_prefix).alias("media_name"),
            F.lit(settings.source_system).alias("source_system"),
            "created_at",
            "updated_at",
        )
    )


def build_dim_visitor(spark: SparkSession, settings: Settings) -> DataFrame:
    """The visitor dimension: only the default member, as the source has no visitor rows."""
    clock = settings.clock_col()
    return spark.range(1).select(
        F.lit(settings.visitor_default_id).alias("visitor_id"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(settings.visitor_default_country).alias("country"),
        F.lit(settings.source_system).alias("source_system"),
        clock.alias("created_at"),
        clock.alias("updated_at"),
    )

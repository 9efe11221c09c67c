"""Data-quality checks over silver and gold, each returned as a small table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.functions.values import parse_instant, run_date_from_text, run_date_text
from reelhouse.operators.silver import typed_measure
from reelhouse.schemas import MEASURE_FIELDS


def daily_completeness(fact: DataFrame, dim_media: DataFrame) -> DataFrame:
    """Every calendar date between the first and last fact date, with its count of media rows.

    expected is the number of distinct non-NULL media in dim_media; the spine
    is generated from the two bounds, so dates with no rows appear with 0.
    """
    expected = dim_media.filter(F.col("media_id").isNotNull()).agg(F.count_distinct("media_id")).scalar()
    counts = (
        fact.filter(F.col("engagement_date").isNotNull())
        .groupBy("engagement_date")
        .agg(F.count_if(F.col("media_id").isNotNull()).alias("row_count"))
    )
    # The spine comes from the per-date counts (one row per date), so the fact
    # is aggregated once and the spine's bounds cost nothing extra.
    spine = counts.agg(
        F.explode(F.sequence(F.min("engagement_date"), F.max("engagement_date"))).alias("engagement_date")
    )
    return (
        spine.join(counts, "engagement_date", "left")
        .select(
            "engagement_date",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            expected.cast("bigint").alias("expected"),
        )
        .withColumn("is_complete", F.col("row_count") == F.col("expected"))
    )


def _duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), key_text.alias("key_text"), "row_count")
    )


def grain_unique(dim_media: DataFrame, dim_visitor: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys held by more than one row in any gold table (empty for correct gold)."""
    return (
        _duplicates(dim_media, "dim_media", ["media_id"])
        .unionByName(_duplicates(dim_visitor, "dim_visitor", ["visitor_id"]))
        .unionByName(_duplicates(fact, "fact_media_engagement", ["media_id", "engagement_date"]))
    )


def default_visitor(dim_visitor: DataFrame, settings: Settings) -> DataFrame:
    """How many rows equal the expected default member, out of how many."""
    member = (
        F.col("visitor_id").eqNullSafe(F.lit(settings.visitor_default_id))
        & F.col("ip_address").eqNullSafe(F.lit(None).cast("string"))
        & F.col("country").eqNullSafe(F.lit(settings.visitor_default_country))
        & F.col("source_system").eqNullSafe(F.lit(settings.source_system))
    )
    return dim_visitor.agg(
        F.count_if(member).alias("matches"), F.count(F.lit(1)).alias("total_rows")
    ).withColumn("is_valid", (F.col("matches") == 1) & (F.col("total_rows") == 1))


FACT_MEASURES = ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitor_count"]


def measure_sanity(fact: DataFrame) -> DataFrame:
    """One row per fact row and broken rule; a NULL operand breaks only missing_measure."""
    missing = F.greatest(*[F.col(c).isNull() for c in FACT_MEASURES])
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in FACT_MEASURES])
    rules = F.array(
        F.when(missing, F.lit("missing_measure")),
        F.when(negative, F.lit("negative")),
        F.when(F.col("play_count") > F.col("load_count"), F.lit("plays_exceed_loads")),
        F.when((F.col("play_rate") < 0) | (F.col("play_rate") > 1), F.lit("rate_out_of_range")),
    )
    return fact.select(
        "media_id", "engagement_date", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )


def play_rate_consistency(fact: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Fact rows whose supplied play rate differs from plays / loads by more than the tolerance."""
    implied = F.col("play_count").cast("double") / F.col("load_count").cast("double")
    return (
        fact.filter(
            (F.col("load_count") > 0) & F.col("play_count").isNotNull() & F.col("play_rate").isNotNull()
        )
        .withColumn("implied_rate", implied)
        .filter(F.abs(F.col("play_rate") - F.col("implied_rate")) > tolerance)
        .select("media_id", "engagement_date", "load_count", "play_count", "play_rate", "implied_rate")
    )


def quarantine(bronze: DataFrame) -> DataFrame:
    """Records that cannot give a clean fact row, with their reasons.

    Takes bronze rows (raw leaves) and types them in the same pass; silver and
    gold still receive every record.
    """
    bad_value = F.greatest(
        *[(F.col("response_json")[m].isNotNull() & typed_measure(m).isNull()) for m in MEASURE_FIELDS]
    )
    readable = F.col("media_id").isNotNull()
    status = F.col("status_code").cast("int")
    reasons = F.array(
        F.when(~readable, F.lit("unreadable")),
        F.when(readable & F.col("response_json").isNull(), F.lit("no_body")),
        F.when(readable & F.coalesce(bad_value, F.lit(False)), F.lit("bad_value")),
        F.when(readable & run_date_from_text(run_date_text("source_file")).isNull(), F.lit("no_run_date")),
        F.when(readable & parse_instant("ingested_at").isNull(), F.lit("bad_time")),
        F.when(readable & ~status.eqNullSafe(F.lit(200)), F.lit("not_200")),
    )
    kept = F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))
    return (
        bronze.select("source_file", F.col("media_id").cast("string").alias("media_id"), kept.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )

"""Reports and checks over silver and the fact, computed lazily from the bronze records.

Apart from the quarantine, which is kept as its own table, none of these
writes a layer: each is one Spark plan from the bronze scan to the answer, so
Catalyst prunes every column the report does not use.  On a registered
warehouse, call the operators on the gold tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.functions.json_text import REPEATED_NAMES_CONF
from reelhouse.operators import bronze_stats, checks, forecast, gold, reports, sketches, snapshots
from reelhouse.operators.silver import typed_measures
from reelhouse.schemas import MEASURE_FIELDS
from reelhouse.plans.warehouse import bronze_records, dim_media_of, fact_of, silver_of
from reelhouse.sources.tables import new_run_folder, read_table, use_utc


def _settings(spark: SparkSession) -> Settings:
    use_utc(spark)
    return Settings().resolve(spark)


def join_fact_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily engagement by media name: the fact joined to its media dimension row."""
    s = _settings(spark)
    return reports.join_fact_media(fact_of(spark, tables_dir, s), dim_media_of(spark, tables_dir, s))


def sort_engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star-join report, newest date first, then by media name."""
    return reports.sort_engagement_report(join_fact_media(spark, tables_dir))


def agg_rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per engagement date."""
    return reports.rows_by_date(fact_of(spark, tables_dir, _settings(spark)))


def sort_rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per engagement date, oldest first."""
    return reports.sort_rows_by_date(agg_rows_by_date(spark, tables_dir))


def sort_fact_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fact, newest date first, then by media id."""
    return reports.sort_fact_listing(fact_of(spark, tables_dir, _settings(spark)))


def build_fact_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshot fact."""
    return fact_of(spark, tables_dir, _settings(spark))


def build_dim_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media dimension."""
    return dim_media_of(spark, tables_dir, _settings(spark))


def dim_media_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media dimension stamped with each media's first and last ingestion."""
    s = _settings(spark)
    return gold.build_dim_media_first_seen(silver_of(spark, tables_dir, s), s)


def dedup_fact_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per media and run date, the latest ingested."""
    return gold.dedup_fact_grain(silver_of(spark, tables_dir, _settings(spark)))


def guard_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, after refusing an empty one."""
    return gold.guard_non_empty(silver_of(spark, tables_dir, _settings(spark)))


def distinct_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct media ids in bronze."""
    use_utc(spark)
    return bronze_stats.distinct_media(bronze_records(spark, tables_dir))


def project_typed_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures of each bronze record, typed."""
    use_utc(spark)
    return typed_measures(bronze_records(spark, tables_dir))


def check_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar date, whether the fact has one row per media."""
    s = _settings(spark)
    return checks.daily_completeness(fact_of(spark, tables_dir, s), dim_media_of(spark, tables_dir, s))


def check_grain_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold keys held by more than one row."""
    s = _settings(spark)
    silver = silver_of(spark, tables_dir, s)
    return checks.grain_unique(
        gold.build_dim_media(silver, s), gold.build_dim_visitor(spark, s), gold.build_fact(silver, s)
    )


def check_measure_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with missing, negative or contradictory measures."""
    return checks.measure_sanity(fact_of(spark, tables_dir, _settings(spark)))


def check_play_rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose supplied play rate disagrees with plays / loads."""
    return checks.play_rate_consistency(fact_of(spark, tables_dir, _settings(spark)))


def media_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each media's most recent snapshot."""
    return snapshots.latest_snapshot(fact_of(spark, tables_dir, _settings(spark)))


def media_weekly_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each media's last snapshot of every week."""
    return snapshots.weekly_snapshot(fact_of(spark, tables_dir, _settings(spark)))


def media_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot against the media's previous one."""
    return snapshots.day_over_day(fact_of(spark, tables_dir, _settings(spark)))


def media_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates missing between each media's first and last fact rows."""
    return snapshots.day_gaps(fact_of(spark, tables_dir, _settings(spark)))


def top_media_by_hours_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten media with the most hours watched on each engagement date."""
    s = _settings(spark)
    return snapshots.top_by_hours_watched(fact_of(spark, tables_dir, s))


def approx_distinct_media_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct media per run date."""
    return sketches.approx_distinct_media_by_date(silver_of(spark, tables_dir, _settings(spark)))


def approx_heavy_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media holding at least 1% of bronze records."""
    use_utc(spark)
    return sketches.heavy_media(bronze_records(spark, tables_dir))


def approx_play_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of play rate per engagement date."""
    return sketches.play_rate_quantiles(fact_of(spark, tables_dir, _settings(spark)))


def duplicate_bronze_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media and run dates held more than once in bronze."""
    return bronze_stats.duplicate_keys(silver_of(spark, tables_dir, _settings(spark)))


def cross_midnight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, records fetched on another UTC date."""
    return bronze_stats.cross_midnight(silver_of(spark, tables_dir, _settings(spark)))


def untracked_bronze_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media in bronze that no configured list tracks."""
    use_utc(spark)
    return bronze_stats.untracked_media(bronze_records(spark, tables_dir), read_table(spark, tables_dir, "tracked_media"))


def stale_tracked_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked media with no landed record in the last seven run dates of bronze."""
    s = _settings(spark)
    return bronze_stats.stale_tracked_media(
        silver_of(spark, tables_dir, s), read_table(spark, tables_dir, "tracked_media")
    )


def quarantine_bad_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records that cannot give a clean fact row, with reasons, written as their own table.

    Silver and gold are unaffected: they still receive every record.
    """
    use_utc(spark)
    path = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    checks.quarantine(bronze_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each media's loads forecast for the next seven run dates."""
    return forecast.forecast_loads(fact_of(spark, tables_dir, _settings(spark)))


def flag_anomalous_media_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media-days whose loads or plays are far from the media's usual values."""
    return forecast.anomalous_days(fact_of(spark, tables_dir, _settings(spark)))


def project_nested_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six payload fields lifted to top-level text columns, with the record's id and file."""
    use_utc(spark)
    leaves = [F.col(f"response_json.{m}").alias(m) for m in MEASURE_FIELDS]
    return bronze_records(spark, tables_dir).select("media_id", "source_file", *leaves)


def project_fact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver narrowed and renamed to the fact's columns, before one row per key is kept."""
    s = _settings(spark)
    return gold.fact_columns(silver_of(spark, tables_dir, s))


def bronze_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, records and one-record documents per run date of bronze."""
    use_utc(spark)
    return bronze_stats.file_inventory(bronze_records(spark, tables_dir))


def check_tracked_media_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured list entries with ids that are NULL, empty, padded, upper case or listed twice."""
    use_utc(spark)
    return bronze_stats.tracked_id_issues(read_table(spark, tables_dir, "tracked_media"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the load forecast on each media's last seven days, held out from the fit."""
    return forecast.backtest_forecast(fact_of(spark, tables_dir, _settings(spark)))


def bronze_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the API bodies have carried, and when."""
    use_utc(spark)
    spark.conf.set(REPEATED_NAMES_CONF, "true")
    return bronze_stats.field_drift(bronze_records(spark, tables_dir))


def list_engagement_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily engagement of each configured media list."""
    fact = fact_of(spark, tables_dir, _settings(spark))
    return reports.list_engagement_by_date(fact, read_table(spark, tables_dir, "tracked_media"))

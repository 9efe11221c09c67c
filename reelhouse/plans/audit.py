"""Audit jobs over the newest fetch batch (api_responses, ingestion_runs) and the run logs."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json_text import body_measures, envelope_json
from reelhouse.config import Settings
from reelhouse.functions.values import media_name, parse_instant, run_date_from_text, run_date_text, utc_date
from reelhouse.operators import fetch_audit
from reelhouse.plans.ingestion import advance_state, read_logs, write_logs
from reelhouse.plans.warehouse import bronze_records
from reelhouse.sources.media_list import ids_to_fetch
from reelhouse.sources.tables import new_run_folder, read_table, shared_root, use_utc


def _batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    runs = read_table(spark, tables_dir, "ingestion_runs")
    reqs = fetch_audit.requests(read_table(spark, tables_dir, "api_responses"), runs)
    return reqs, runs


def _logged(spark: SparkSession, logs: DataFrame, outcome: str) -> DataFrame:
    """Write one log per run and read the logs back."""
    path = f"{new_run_folder(spark, 'logs')}/{outcome}"
    write_logs(logs, path)
    return read_logs(spark, path, logs)


def agg_run_success_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the success log of every run whose requests all returned 200."""
    reqs, runs = _batch(spark, tables_dir)
    return _logged(spark, fetch_audit.success_log(fetch_audit.run_outcomes(reqs, runs)), "success")


def agg_run_failure_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the failure log of every run with a request that did not return 200."""
    reqs, runs = _batch(spark, tables_dir)
    return _logged(spark, fetch_audit.failure_log(fetch_audit.run_outcomes(reqs, runs)), "failed")


def guard_http_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests set aside because their status was not exactly 200."""
    reqs, _ = _batch(spark, tables_dir)
    return fetch_audit.rejected(reqs)


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, media and runs per run date and status."""
    reqs, _ = _batch(spark, tables_dir)
    return fetch_audit.status_summary(reqs)


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and seconds to the last answer, per run."""
    reqs, runs = _batch(spark, tables_dir)
    return fetch_audit.run_durations(fetch_audit.run_outcomes(reqs, runs))


def repeatedly_failing_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media with failed fetches on three or more run dates."""
    reqs, _ = _batch(spark, tables_dir)
    return fetch_audit.repeatedly_failing(reqs)


def fn_utc_run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's start instant, UTC run date and uniform start-time text."""
    use_utc(spark)
    return fetch_audit.run_stamps(read_table(spark, tables_dir, "ingestion_runs"))


def fn_parse_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request's body parsed into the six measure texts."""
    use_utc(spark)
    api = read_table(spark, tables_dir, "api_responses").dropDuplicates(["request_id"])
    return api.select("request_id", "response_text", body_measures("response_text").alias("response_json"))


def fn_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request serialised as one bronze envelope JSON text."""
    use_utc(spark)
    api = read_table(spark, tables_dir, "api_responses").dropDuplicates(["request_id"])
    env = envelope_json(F.col("media_id"), F.col("endpoint"), F.col("status_code"), F.col("fetched_at"), F.col("response_text"))
    return api.select("request_id", env.alias("envelope"))


def fn_parse_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fetch-time texts of bronze as instants and UTC dates."""
    use_utc(spark)
    ts = parse_instant("ingested_at")
    return (
        bronze_records(spark, tables_dir)
        .select("ingested_at")
        .distinct()
        .select("ingested_at", ts.alias("ingested_at_ts"), utc_date(ts).alias("ingested_date"))
    )


def fn_extract_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bronze paths with the run date they name, as text and as a date."""
    use_utc(spark)
    text = run_date_text("source_file")
    return (
        bronze_records(spark, tables_dir)
        .select("source_file")
        .distinct()
        .select("source_file", text.alias("run_date_string"), run_date_from_text(text).alias("run_date"))
    )


def fn_media_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracked media ids with their display names."""
    use_utc(spark)
    prefix = Settings().name_prefix
    return (
        read_table(spark, tables_dir, "tracked_media")
        .select("media_id")
        .distinct()
        .select("media_id", media_name("media_id", prefix).alias("media_name"))
    )


def state_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the ingestion state of a folder of tables is kept from run to run."""
    return f"{shared_root(spark)}/reelhouse/ingestion-state/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def agg_ingestion_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion high-water mark (last run date with a success log), kept where the next run finds it."""
    use_utc(spark)
    state = fetch_audit.ingestion_state(read_table(spark, tables_dir, "run_logs"))
    return advance_state(spark, state, state_path(spark, tables_dir))


def list_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list, run dates that succeeded or stayed failed, from the run logs."""
    use_utc(spark)
    return fetch_audit.list_health(read_table(spark, tables_dir, "run_logs"))


def resume_failed_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stopped run, the tracked media still without a landed record."""
    use_utc(spark)
    return fetch_audit.media_to_resume(
        read_table(spark, tables_dir, "run_logs"), read_table(spark, tables_dir, "tracked_media")
    )


def reconcile_logs_with_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that logs say were written but bronze does not hold."""
    use_utc(spark)
    return fetch_audit.logged_keys_missing(read_table(spark, tables_dir, "run_logs"), bronze_records(spark, tables_dir))


def source_media_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct media ids to fetch from the configured lists (exact text, no NULL or empty ids)."""
    use_utc(spark)
    return ids_to_fetch(read_table(spark, tables_dir, "tracked_media"))


def project_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct answer wrapped as a bronze envelope: id, URL, status, fetch time, raw and parsed body."""
    use_utc(spark)
    api = read_table(spark, tables_dir, "api_responses").dropDuplicates(["request_id"])
    return api.select(
        "request_id",
        "media_id",
        "endpoint",
        "status_code",
        F.col("fetched_at").alias("ingested_at"),
        "response_text",
        body_measures("response_text").alias("response_json"),
    )

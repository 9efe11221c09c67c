"""Audits of a fetch batch: per-request outcomes, run logs, state and health.

A request fails unless its status is exactly 200 (a NULL status, i.e. no
answer, fails).  A request's run date is the UTC date of its run's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timekeeping import iso_utc_text
from reelhouse.functions.values import parse_instant, utc_date

JOB_NAME = "media_stats_ingestion"


def accepted(status: Column | str = "status_code") -> Column:
    """True only for status exactly 200."""
    c = F.col(status) if isinstance(status, str) else status
    return c.eqNullSafe(F.lit(200))


def run_stamps(runs: DataFrame) -> DataFrame:
    """run_id, started_at as an instant, its UTC run date and a uniform start-time text."""
    started = parse_instant("started_at")
    return runs.select(
        "run_id",
        started.alias("started_at"),
        utc_date(started).alias("run_date"),
        iso_utc_text(started).alias("started_at_text"),
    )


def requests(api_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct requests with their run's date, parsed fetch time and outcome."""
    stamps = run_stamps(runs).select("run_id", "run_date")
    return (
        api_responses.dropDuplicates(["request_id"])
        .join(stamps, "run_id", "left")
        .withColumn("fetched_ts", parse_instant("fetched_at"))
        .withColumn("ok", accepted())
    )


def landing_key(run_date: Column | str, media_id: Column | str) -> Column:
    """Logical bronze key 'run_date=YYYY-MM-DD/media_id=ID'."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    m = F.col(media_id) if isinstance(media_id, str) else media_id
    return F.concat(F.lit("run_date="), F.date_format(d, "yyyy-MM-dd"), F.lit("/media_id="), m)


def run_outcomes(reqs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run (runs without requests included) with everything both logs need."""
    key = landing_key("run_date", "media_id")
    first_failure = F.min(
        F.when(~F.col("ok") & F.col("fetched_ts").isNotNull(), F.struct("fetched_ts", "request_id", "media_id", "status_code"))
    )
    per_run = reqs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed_requests"),
        F.max("fetched_ts").alias("last_fetched"),
        first_failure.alias("first_failure"),
        F.array_sort(F.collect_list("media_id")).alias("media_ids"),
        F.array_sort(F.collect_set(F.when(F.col("ok"), key))).alias("files_written"),
    )
    stamps = run_stamps(runs)
    return runs.select("run_id", "job_name", "list_name").join(stamps, "run_id").join(per_run, "run_id", "left")


def success_log(outcomes: DataFrame) -> DataFrame:
    """Log record of every run whose requests all returned 200 (or that made none)."""
    empty = F.array().cast("array<string>")
    files = F.coalesce("files_written", empty)
    return outcomes.filter(F.coalesce(F.col("failed_requests"), F.lit(0)) == 0).select(
        "run_id",
        "job_name",
        F.lit("success").alias("status"),
        "run_date",
        "started_at",
        F.col("last_fetched").alias("completed_at"),
        F.coalesce("media_ids", empty).alias("media_ids"),
        files.alias("files_written"),
        F.size(files).alias("file_count"),
    )


def failure_log(outcomes: DataFrame) -> DataFrame:
    """Log record of every run with at least one request that did not return 200."""
    files = F.coalesce("files_written", F.array().cast("array<string>"))
    return outcomes.filter(F.col("failed_requests") > 0).select(
        "run_id",
        "job_name",
        F.lit("failed").alias("status"),
        "run_date",
        "started_at",
        F.col("first_failure.fetched_ts").alias("failed_at"),
        F.col("first_failure.media_id").alias("first_failed_media"),
        F.col("first_failure.status_code").alias("first_failed_status"),
        F.col("failed_requests").cast("bigint").alias("failed_requests"),
        files.alias("files_written"),
        F.size(files).alias("file_count"),
    )


def rejected(reqs: DataFrame) -> DataFrame:
    """Every request whose status is not exactly 200, with what the API returned."""
    return reqs.filter(~F.col("ok")).select("request_id", "run_id", "media_id", "status_code", "response_text", "error")


def status_summary(reqs: DataFrame) -> DataFrame:
    """Requests, media and runs per run date and status (NULL status is its own group)."""
    return reqs.groupBy("run_date", "status_code").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("media_id").alias("media"),
        F.count_distinct("run_id").alias("runs"),
    )


def run_durations(outcomes: DataFrame) -> DataFrame:
    """Requests per run and seconds from its start to its last answer."""
    seconds = (F.unix_micros("last_fetched") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return outcomes.select(
        "run_id",
        "list_name",
        "started_at",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        seconds.cast("double").alias("duration_seconds"),
    )


def repeatedly_failing(reqs: DataFrame, min_days: int = 3) -> DataFrame:
    """Media (exact text) with failed requests on at least `min_days` run dates."""
    last = F.max(F.struct("fetched_ts", "request_id", "status_code"))
    return (
        reqs.filter(~F.col("ok"))
        .groupBy("media_id")
        .agg(
            F.count_distinct("run_date").alias("failed_days"),
            F.count(F.lit(1)).alias("failed_requests"),
            last.alias("last"),
        )
        .filter(F.col("failed_days") >= min_days)
        .select(
            "media_id",
            "failed_days",
            "failed_requests",
            F.col("last.fetched_ts").alias("last_failed_at"),
            F.col("last.status_code").alias("last_status"),
        )
    )


def ingestion_state(logs: DataFrame) -> DataFrame:
    """High-water mark: the latest run date with a success log; failed runs never advance it."""
    ok = logs.dropDuplicates(["log_path"]).filter(F.col("status") == "success")
    best = F.max(F.struct(F.try_to_date("run_date").alias("d"), parse_instant("completed_at").alias("t")))
    return ok.agg(best.alias("best")).select(
        F.col("best.d").alias("last_successful_run"),
        F.lit("active").alias("status"),
        F.col("best.t").alias("updated_at"),
    )


def log_list_name(log_path: Column | str = "log_path") -> Column:
    """The list a log belongs to: the text between 'list=' and the next '/'."""
    p = F.col(log_path) if isinstance(log_path, str) else log_path
    return F.when(p.contains("list="), F.regexp_extract(p, r"list=([^/]*)", 1))


def list_health(logs: DataFrame) -> DataFrame:
    """Per list: run dates that succeeded, run dates that stayed failed, last failure."""
    days = (
        logs.dropDuplicates(["log_path"])
        .select(log_list_name().alias("list_name"), F.try_to_date("run_date").alias("run_date"), "status")
        .groupBy("list_name", "run_date")
        .agg(
            F.count_if(F.col("status") == "success").alias("ok"),
            F.count_if(F.col("status") == "failed").alias("bad"),
        )
    )
    return days.groupBy("list_name").agg(
        F.count_if((F.col("ok") > 0) & F.col("run_date").isNotNull()).alias("success_days"),
        F.count_if((F.col("bad") > 0) & (F.col("ok") == 0) & F.col("run_date").isNotNull()).alias("failed_days"),
        F.max(F.when(F.col("bad") > 0, F.col("run_date"))).alias("last_failed_date"),
    )


def bronze_object_key(run_date: Column, media_id: Column) -> Column:
    """Object key a per-record bronze document is written under."""
    return F.concat(
        F.lit("bronze/media_stats/run_date="), F.date_format(run_date, "yyyy-MM-dd"),
        F.lit("/media_id="), media_id, F.lit("/data.json"),
    )


def stopped_runs(logs: DataFrame) -> DataFrame:
    """(run_date, list_name) with a failed log and no success log, and the keys already written."""
    dedup = logs.dropDuplicates(["log_path"]).select(
        F.try_to_date("run_date").alias("run_date"),
        log_list_name().alias("list_name"),
        "status",
        "files_written_before_failure",
    )
    return (
        dedup.groupBy("run_date", "list_name")
        .agg(
            F.count_if(F.col("status") == "success").alias("ok"),
            F.count_if(F.col("status") == "failed").alias("bad"),
        )
        .filter((F.col("bad") > 0) & (F.col("ok") == 0))
        .select("run_date", "list_name"),
        dedup.filter(F.col("status") == "failed").select(
            "run_date", "list_name", F.explode("files_written_before_failure").alias("key")
        ),
    )


def media_to_resume(logs: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per stopped run: tracked media of its list, listed by then, still without a landed record."""
    stopped, written = stopped_runs(logs)
    entries = (
        tracked.filter(F.col("media_id").isNotNull() & (F.col("media_id") != ""))
        .groupBy("list_name", "media_id")
        .agg(F.min("added_at").alias("added_at"))
    )
    due = stopped.join(entries, "list_name").filter(
        F.col("added_at") < F.date_add("run_date", 1).cast("timestamp")
    )
    due = due.withColumn("key", bronze_object_key(F.col("run_date"), F.col("media_id")))
    return due.join(written.distinct(), ["run_date", "list_name", "key"], "left_anti").select(
        "run_date", "list_name", "media_id"
    )


def logged_keys_missing(logs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keys that logs say were written but no readable bronze file holds.

    A key is held when a bronze path ends in '/' + key.  Each distinct path is
    expanded to its suffixes after every '/', turning the suffix test into an
    equi-join (anti join) that shuffles by key instead of comparing all pairs.
    """
    dedup = logs.dropDuplicates(["log_path"])
    keys = dedup.select(
        "log_path",
        F.try_to_date("run_date").alias("run_date"),
        F.explode(
            F.when(F.col("status") == "success", F.col("files_written")).otherwise(
                F.when(F.col("status") == "failed", F.col("files_written_before_failure"))
            )
        ).alias("file_key"),
    ).distinct()
    paths = (
        bronze.filter(F.col("media_id").isNotNull() & F.col("source_file").contains("/"))
        .select("source_file")
        .distinct()
    )
    suffixes = paths.select(
        F.explode(
            F.expr("transform(sequence(1, size(split(source_file, '/')) - 1), i -> substring_index(source_file, '/', -i))")
        ).alias("file_key")
    ).distinct()
    return keys.join(suffixes, "file_key", "left_anti").select("log_path", "run_date", "file_key")

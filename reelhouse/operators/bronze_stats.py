"""Profiles of landed bronze: ids, duplicates, late fetches and tracking coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json_text import body_fields
from reelhouse.functions.values import run_date_from_text, run_date_text, utc_date
from reelhouse.schemas import MEASURE_FIELDS
from reelhouse.sources.media_list import ids_to_fetch


def distinct_media(bronze: DataFrame) -> DataFrame:
    """Distinct media ids as exact text; all NULL ids give one NULL row."""
    return bronze.select(F.col("media_id").cast("string").alias("media_id")).distinct()


def duplicate_keys(silver: DataFrame) -> DataFrame:
    """(media_id, run_date) groups held more than once, with how many rows are exact copies.

    Two aggregation stages: first collapse identical rows (every silver column
    but processed_at), then count per key.  Both stages pre-aggregate per task,
    so a media polled many times a day does not pile up in one task.
    """
    row_cols = [c for c in silver.columns if c != "processed_at"]
    distinct_rows = silver.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("media_id", "run_date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .filter(F.col("row_count") >= 2)
        .select(
            "media_id",
            "run_date",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("file_count").cast("bigint").alias("file_count"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("identical_rows"),
        )
    )


def cross_midnight(silver: DataFrame) -> DataFrame:
    """Per run date: records, and those fetched on a later or earlier UTC date."""
    fetched = utc_date("ingested_at")
    return (
        silver.filter(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(fetched > F.col("run_date")).alias("late_records"),
            F.count_if(fetched < F.col("run_date")).alias("early_records"),
        )
    )


def tracked_ids(tracked: DataFrame) -> DataFrame:
    """Distinct configured media ids (exact text), without NULL and empty entries."""
    return ids_to_fetch(tracked)


def untracked_media(bronze: DataFrame, tracked: DataFrame) -> DataFrame:
    """Media that bronze holds although no configured list tracks them."""
    landed = (
        bronze.filter(F.col("media_id").isNotNull())
        .withColumn("run_date", run_date_from_text(run_date_text("source_file")))
        .groupBy("media_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )
    return landed.join(tracked.select("media_id").distinct(), "media_id", "left_anti")


def stale_tracked_media(silver: DataFrame, tracked: DataFrame, days: int = 7) -> DataFrame:
    """Tracked media with no landed record in the last `days` run dates of bronze, or none at all.

    The window ends at the newest run date in bronze; last_run_date is NULL for
    media never landed.
    """
    dated = silver.filter(F.col("media_id").isNotNull() & F.col("run_date").isNotNull())
    last = dated.groupBy("media_id").agg(F.max("run_date").alias("last_run_date"))
    # The newest run date is the maximum of the per-media maxima: the same
    # aggregate serves both, so bronze is scanned once.
    newest = last.agg(F.max("last_run_date")).scalar()
    return (
        tracked_ids(tracked)
        .join(last, "media_id", "left")
        .filter(F.col("last_run_date").isNull() | (F.col("last_run_date") <= F.date_sub(newest, days)))
        .select("media_id", "last_run_date")
    )


def file_inventory(bronze: DataFrame) -> DataFrame:
    """Per run-date text of the path: files, records and how many files are one-record documents.

    Tells where compaction still has work: document files cost one open per
    record.  Paths without a run date form the '' group.
    """
    per_file = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.count("media_id").alias("readable")
    )
    return (
        per_file.withColumn("run_date_string", run_date_text("source_file"))
        .withColumn("is_document", F.col("source_file").endswith("/data.json"))
        .groupBy("run_date_string")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").alias("records"),
            F.sum("readable").alias("readable_records"),
            F.count_if("is_document").alias("document_files"),
            F.count_if(~F.col("is_document")).alias("lines_files"),
        )
    )


def tracked_id_issues(tracked: DataFrame) -> DataFrame:
    """Configured list entries whose id will not fetch cleanly, one row per entry and issue.

    Issues: 'null_id', 'empty_id', 'padded' (leading or trailing white space),
    'upper_case', and 'listed_twice' (the same exact id more than once in one
    list).  Ids are compared as exact text.
    """
    per_entry = tracked.groupBy("list_name", "media_id").agg(F.count(F.lit(1)).alias("entries"))
    m = F.col("media_id")
    issues = F.array(
        F.when(m.isNull(), F.lit("null_id")),
        F.when(m == "", F.lit("empty_id")),
        F.when(m != F.regexp_replace(m, r"^\s+|\s+$", ""), F.lit("padded")),
        F.when(m != F.lower(m), F.lit("upper_case")),
        F.when(F.col("entries") > 1, F.lit("listed_twice")),
    )
    return per_entry.select(
        "list_name", "media_id", "entries", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue")
    )


def field_drift(bronze: DataFrame) -> DataFrame:
    """Top-level fields of the API bodies by JSON type: how many records had them, and over which run dates.

    Bodies that are not one JSON object are left out.  Fields outside the fixed
    schema show up here although the bronze reader drops them.
    """
    found = bronze.select(
        run_date_from_text(run_date_text("source_file")).alias("run_date"),
        F.explode(body_fields(F.col("response_text"))).alias("f"),
    )
    return (
        found.groupBy("f.field_name", "f.json_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .withColumn("is_measure", F.col("field_name").isin(MEASURE_FIELDS))
    )

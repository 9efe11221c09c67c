"""Landing API answers continuously, with the same bronze result as the batch landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators import fetch_audit, landing
from reelhouse.plans.ingestion import land_records

ANSWERS_DDL = (
    "request_id bigint, run_id bigint, media_id string, endpoint string, status_code int, "
    "fetched_at string, response_text string, error string"
)


def answer_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """HTTP answers (one row per request) read as their files arrive."""
    reader = spark.readStream.schema(ANSWERS_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_landing_stream(
    spark: SparkSession, answers: DataFrame, runs: DataFrame, lake_root: str, checkpoint: str
) -> StreamingQuery:
    """Merge each micro-batch's accepted answers into bronze by landing key.

    The merge keeps, per key, the newest fetch seen so far, so the order in
    which answers arrive does not matter, and replaying a micro-batch after a
    restart writes the same records again.  Rejected answers are set aside under
    `<lake>/rejected`.
    """
    bronze_root = f"{lake_root}/bronze/media_stats"

    def land(batch: DataFrame, epoch: int) -> None:
        reqs = fetch_audit.requests(batch, runs)
        land_records(spark, landing.winners(reqs), bronze_root, f"{lake_root}/_staging/landed")
        fetch_audit.rejected(reqs).write.mode("overwrite").parquet(f"{lake_root}/rejected/epoch={epoch}")

    return (
        answers.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

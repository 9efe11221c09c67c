"""Alerts on media that fail repeatedly within an hour, from the stream of API answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.values import parse_instant
from reelhouse.operators.fetch_audit import accepted


def failure_windows(answers: DataFrame, min_failures: int = 2) -> DataFrame:
    """Per media and UTC clock hour, its failed requests, once there are at least `min_failures`.

    The state holds the ids of an hour's failed requests, so repeated copies of
    a request count once and a failure that arrives days late still counts.
    """
    return (
        answers.filter(~accepted("status_code"))
        .withColumn("window_start", F.date_trunc("hour", parse_instant("fetched_at")))
        .groupBy("media_id", "window_start")
        .agg(F.size(F.collect_set("request_id")).cast("long").alias("failures"))
        .filter(F.col("failures") >= min_failures)
    )


def start_alert_stream(answers: DataFrame, alerts_path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Write each micro-batch's new or grown alerts; a replayed batch rewrites its own folder."""

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch}")

    return (
        failure_windows(answers, **kwargs)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The latest state of every alert (counts only grow between updates)."""
    return spark.read.parquet(alerts_path).groupBy("media_id", "window_start").agg(F.max("failures").alias("failures"))

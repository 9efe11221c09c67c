"""Refetching failed requests in rounds with exponential back-off."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.fetch_audit import accepted


def failed_keys(reqs: DataFrame) -> DataFrame:
    """(run_date, media_id) keys of a batch with no accepted request, with their attempts so far."""
    return (
        reqs.filter(F.col("run_date").isNotNull())
        .groupBy("run_date", "media_id")
        .agg(F.count_if(F.col("ok")).alias("accepted"), F.count(F.lit(1)).alias("attempts"))
        .filter(F.col("accepted") == 0)
        .select("run_date", "media_id", "attempts")
    )


def answer_rounds(
    spark: SparkSession,
    pending: DataFrame,
    fetch: Callable[[DataFrame, int], DataFrame],
    work_dir: str,
    max_rounds: int = 3,
    backoff_seconds: float = 1.0,
) -> list[DataFrame]:
    """The answers of each round, with `round` and `ok`; only what failed goes to the next round.

    `fetch(pending, round)` returns the pending rows, their columns included,
    with status_code, response_text and error of that round's answer.  Each
    round is written to a table under work_dir, which cuts the lineage so later
    rounds do not recompute (and re-request) earlier ones.  Between rounds the
    driver waits backoff_seconds * 2**(round - 1).
    """
    outcomes = []
    current = pending
    for rnd in range(1, max_rounds + 1):
        answers = fetch(current, rnd).withColumn("round", F.lit(rnd)).withColumn("ok", accepted())
        path = f"{work_dir}/round={rnd}"
        answers.write.mode("overwrite").parquet(path)
        written = spark.read.schema(answers.schema).parquet(path)
        outcomes.append(written)
        current = written.filter(~F.col("ok")).select(*pending.columns)
        if current.isEmpty():
            break
        if rnd < max_rounds and backoff_seconds > 0:
            time.sleep(backoff_seconds * 2 ** (rnd - 1))
    return outcomes


def last_answers(rounds: list[DataFrame]) -> DataFrame:
    """One answer for each pending row: the accepted one, else that of the last round."""
    return reduce(DataFrame.unionByName, rounds).filter(F.col("ok") | (F.col("round") == len(rounds))).drop("round", "ok")


def retry_rounds(
    spark: SparkSession,
    pending: DataFrame,
    fetch: Callable[[DataFrame, int], DataFrame],
    work_dir: str,
    max_rounds: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """How each pending key (run_date, media_id) fared: rounds taken, whether it landed, and its last answer."""
    every = reduce(DataFrame.unionByName, answer_rounds(spark, pending, fetch, work_dir, max_rounds, backoff_seconds))
    last = F.max(F.struct("round", "status_code", "error")).alias("last")
    return every.groupBy("run_date", "media_id").agg(
        F.max("round").alias("rounds"),
        F.max(F.col("ok").cast("int")).cast("boolean").alias("landed"),
        last,
    ).select(
        "run_date", "media_id", "rounds", "landed",
        F.col("last.status_code").alias("last_status"), F.col("last.error").alias("last_error"),
    )

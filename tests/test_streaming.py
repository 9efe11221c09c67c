"""Streams over small made-up arrivals: restart without loss or repeats, same result as batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators import gold
from reelhouse.operators.silver import build_silver
from reelhouse.schemas import BRONZE
from reelhouse.streaming import alerts, fact, landing, silver
from tests.compare import same_multiset, spark_rows

SETTINGS = Settings(clock=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))


def _records(spark, start, n):
    # Made-up bronze records for the test: media m0..m4, three run dates, rising fetch times.
    rows = []
    for i in range(start, start + n):
        day = 1 + i % 3
        body = tuple(str(i) for _ in range(6))
        rows.append((f"m{i % 5}", "u", 200, f"2024-01-0{day}T{6 + i % 12:02d}:00:00+00:00", "{}", body,
                     f"file:///lake/run_date=2024-01-0{day}/part-{i:05d}.json"))
    return spark.createDataFrame(rows, BRONZE)


def test_silver_stream_restarts_without_loss_or_repeats(spark, scratch_dir):
    arrivals, out, ckpt = f"{scratch_dir}/arrivals", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt"
    parts = [_records(spark, k * 10, 10).repartition(2) for k in range(3)]
    for k, part in enumerate(parts):
        part.write.mode("append").parquet(arrivals)
        if k == 1:  # a run that stops after one file
            silver.start_silver_stream(silver.bronze_record_stream(spark, arrivals, max_files=1), out, ckpt, SETTINGS, once=True).awaitTermination()
        silver.start_silver_stream(silver.bronze_record_stream(spark, arrivals), out, ckpt, SETTINGS).awaitTermination()
    got = spark_rows(silver.read_silver(spark, out))
    want = spark_rows(build_silver(_records(spark, 0, 30), SETTINGS.clock_col()))
    assert same_multiset(got, want)


def test_fact_stream_takes_late_records(spark, scratch_dir):
    arrivals, state, ckpt = f"{scratch_dir}/arrivals", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    # The late part holds older fetches of the same keys and a new key; order must not matter.
    late = _records(spark, 30, 5).withColumn(
        "ingested_at", F.concat(F.substring("ingested_at", 1, 10), F.lit("T00:00:00+00:00"))
    )
    for part in (_records(spark, 0, 15), late, _records(spark, 15, 15)):
        part.write.mode("append").parquet(arrivals)
        fact.start_fact_stream(spark, silver.bronze_record_stream(spark, arrivals), state, ckpt, SETTINGS).awaitTermination()
    everything = _records(spark, 0, 15).unionByName(late).unionByName(_records(spark, 15, 15))
    want = spark_rows(gold.build_fact(build_silver(everything, SETTINGS.clock_col()), SETTINGS))
    assert same_multiset(spark_rows(fact.fact_from_survivors(spark, state, SETTINGS)), want)


def test_alert_stream_counts_failures_in_an_hour(spark, scratch_dir):
    # Made-up answers for the test: three failures of one media within an hour, one elsewhere.
    answers = spark.createDataFrame(
        [(1, 1, "a", "u", 503, "2024-03-21T06:00:00+00:00", "busy", None),
         (2, 1, "a", "u", None, "2024-03-21T06:20:00+00:00", None, "timeout"),
         (3, 1, "a", "u", 500, "2024-03-21T06:40:00+00:00", "oops", None),
         (3, 1, "a", "u", 500, "2024-03-21T06:40:00+00:00", "oops", None),
         (4, 1, "b", "u", 503, "2024-03-21T06:00:00+00:00", "busy", None),
         (5, 1, "b", "u", 200, "2024-03-21T06:10:00+00:00", "{}", None)],
        landing.ANSWERS_DDL,
    )
    folder, out, ckpt = f"{scratch_dir}/answers", f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt"
    answers.write.mode("append").parquet(folder)
    alerts.start_alert_stream(landing.answer_stream(spark, folder), out, ckpt).awaitTermination()
    got = alerts.current_alerts(spark, out).collect()
    assert {r.media_id for r in got} == {"a"}
    assert max(r.failures for r in got) == 3
    assert same_multiset(spark_rows(alerts.current_alerts(spark, out)), spark_rows(alerts.failure_windows(answers)))


def test_files_stream_reads_both_layouts_once(spark, scratch_dir):
    import json
    import os

    root, out, ckpt = f"{scratch_dir}/lake", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt"
    # Made-up bronze files for the test: two documents, then a JSON Lines file with three records.
    for m in ("a", "b"):
        os.makedirs(f"{root}/run_date=2024-01-01/media_id={m}")
        with open(f"{root}/run_date=2024-01-01/media_id={m}/data.json", "w") as fh:
            json.dump({"media_id": m, "status_code": 200, "response_json": {"load_count": "1"}}, fh, indent=2)
    silver.start_silver_stream(silver.bronze_files_stream(spark, root), out, ckpt, SETTINGS).awaitTermination()
    os.makedirs(f"{root}/run_date=2024-01-02")
    with open(f"{root}/run_date=2024-01-02/part-00000.json", "w") as fh:
        for m in ("c", "d", "e"):
            fh.write(json.dumps({"media_id": m, "status_code": 200, "response_json": {"load_count": "2"}}) + "\n")
    silver.start_silver_stream(silver.bronze_files_stream(spark, root), out, ckpt, SETTINGS).awaitTermination()
    rows = silver.read_silver(spark, out).collect()
    assert sorted(r.media_id for r in rows) == ["a", "b", "c", "d", "e"]
    assert {r.media_id: r.run_date.day for r in rows} == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 2}

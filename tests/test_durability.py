"""What must not get lost: late failures, earlier logs, the stored state, packed files, odd bodies."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.functions.json_text import body_measures, envelope_json
from reelhouse.functions.values import parse_count, parse_instant
from reelhouse.operators.snapshots import day_over_day
from reelhouse.plans.warehouse import catalog_create_database, register_warehouse_catalog
from reelhouse.sources.http import fetch_media_stats
from reelhouse.streaming import alerts, landing

RUNS = "run_id bigint, job_name string, list_name string, run_trigger string, started_at string, worker string"


def batch(spark, run_id: int, day: str, status: int):
    """One made-up run with one answer."""
    runs = spark.createDataFrame([(run_id, "job", "l", "scheduled", f"{day}T05:00:00Z", "w")], RUNS)
    row = (run_id, run_id, f"m{run_id}", "u", status, f"{day}T05:01:00+00:00", '{"load_count":1}', None)
    return spark.createDataFrame([row], landing.ANSWERS_DDL), runs


def test_failures_that_arrive_days_late_still_raise_an_alert(spark, scratch_dir):
    folder, out, ckpt = f"{scratch_dir}/answers", f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt"
    # Made-up answers: one hour's second failure comes after answers of a later week.
    for rows in ([(1, "a", "2024-03-01T06:10:00Z")], [(2, "b", "2024-03-09T06:00:00Z")], [(3, "a", "2024-03-01T06:50:00Z")]):
        full = [(i, 1, m, "u", 503, t, None, None) for i, m, t in rows]
        spark.createDataFrame(full, landing.ANSWERS_DDL).write.mode("append").parquet(folder)
        alerts.start_alert_stream(landing.answer_stream(spark, folder), out, ckpt).awaitTermination()
    found = alerts.current_alerts(spark, out).collect()
    assert [(r.media_id, r.window_start, r.failures) for r in found] == [("a", dt.datetime(2024, 3, 1, 6), 2)]


def test_only_one_whole_json_object_is_a_body(spark):
    bodies = {
        '{"load_count":1}': "1",
        '{"load_count":2}\n': "2",
        "{'load_count':1}": None,
        '{"load_count":1}{"b":2}': None,
        '{"load_count":1},{"b":2}': None,
        '[{"load_count":1}]': None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    null = F.lit(None).cast("string")
    rows = df.select("t", body_measures("t").alias("b"), envelope_json(null, null, F.lit(200), null, F.col("t")).alias("e"))
    for r in rows.collect():
        assert (r.b.load_count if r.b else None) == bodies[r.t]
        envelope = json.loads(r.e)
        assert "\n" not in r.e and (envelope["response_json"] is None) == (bodies[r.t] is None)


def test_values_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12", "2024-01-01T00:00:00+00"), ("12\n", "2024-01-01T00:00:00Z\n")], "n string, t string")
    rows = df.select(parse_count("n").alias("n"), parse_instant("t").alias("t")).collect()
    assert rows[0] == (12, dt.datetime(2024, 1, 1)) and rows[1] == (None, None)


def test_differences_beyond_a_bigint_are_missing(spark):
    rows = [("a", dt.date(2024, 1, d), v, v, 0.5, 1.0, 1.0, v) for d, v in ((1, -5), (2, 2**63 - 1))]
    fact = spark.createDataFrame(
        rows, "media_id string, engagement_date date, load_count bigint, play_count bigint, play_rate double, "
        "hours_watched double, engagement double, visitor_count bigint",
    )
    assert [r.load_delta for r in day_over_day(fact).orderBy("engagement_date").collect()] == [None, None]


def test_ids_are_escaped_in_urls(spark):
    ids = spark.createDataFrame([(" a/b",)], "media_id string")
    answer = fetch_media_stats(ids, "https://x.invalid/{media_id}.json", "made-up", transport=lambda url, *_: (200, url))
    assert answer.first().response_text == "https://x.invalid/%20a%2Fb.json"


def test_creating_the_database_again_leaves_its_tables(spark, sf001, sf0001):
    before = register_warehouse_catalog(spark, sf001).collect()
    assert catalog_create_database(spark, sf0001).first().existed
    database = Settings().database
    assert spark.table(f"{database}.fact_media_engagement").count() == max(r.row_count for r in before)

"""A media holding a third of all records: survivors are reduced before any shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators import gold
from reelhouse.operators.silver import build_silver
from reelhouse.schemas import BRONZE


def _skewed(spark, n=30000):
    # Made-up records for the test: one hot media polled every time, plus 2,000 others.
    ids = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hotmedia00")).otherwise(F.concat(F.lit("m"), (F.col("id") % 2000).cast("string"))).alias("media_id"),
        F.lit("u").alias("endpoint"),
        F.lit(200).cast("int").alias("status_code"),
        F.format_string("2024-01-%02dT%02d:%02d:00+00:00", (F.col("id") % 7 + 1).cast("int"), (F.col("id") % 24).cast("int"), (F.col("id") % 60).cast("int")).alias("ingested_at"),
        F.lit("{}").alias("response_text"),
        F.struct(*[F.col("id").cast("string").alias(m) for m in ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors"]]).alias("response_json"),
        F.format_string("file:///lake/run_date=2024-01-%02d/part-%05d.json", (F.col("id") % 7 + 1).cast("int"), (F.col("id") % 50).cast("int")).alias("source_file"),
    )
    return spark.createDataFrame(ids.rdd, BRONZE)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivor_choice_aggregates_partially_before_the_shuffle(spark):
    settings = Settings(clock=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    silver = build_silver(_skewed(spark), settings.clock_col())
    fact = gold.build_fact(silver, settings)
    plan = _plan(fact)
    assert "partial_max" in plan and plan.index("partial_max") > plan.index("Exchange")
    rows = fact.filter(F.col("media_id") == "hotmedia00").collect()
    assert len(rows) == 7
    # The survivor of each day is the latest fetch of that day.
    best = {r.engagement_date: r.ingested_at for r in rows}
    want = (
        silver.filter(F.col("media_id") == "hotmedia00").groupBy("run_date").agg(F.max("ingested_at").alias("t")).collect()
    )
    assert best == {r.run_date: r.t for r in want}

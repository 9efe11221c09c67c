"""Gold tables that change together, wherever a refresh stops."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.config import Settings
from reelhouse.plans.versions import restore_gold_version
from reelhouse.plans.warehouse import build_gold_layer, refresh_warehouse
from reelhouse.schemas import BRONZE, GOLD_TABLES

DATABASE = "published_together"


def refresh(spark, root: str, day: int) -> None:
    """Made-up bronze with as many media as the day's number."""
    clock = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    rows = [
        (f"m{i}", "u", 200, f"2024-01-0{day}T06:00:00Z", "{}", (str(day),) * 6, f"file:///lake/run_date=2024-01-0{day}/part-{i}.json")
        for i in range(day)
    ]
    refresh_warehouse(spark, spark.createDataFrame(rows, BRONZE), f"{root}/day={day}", Settings(database=DATABASE, clock=clock))


def shown(spark) -> list[set]:
    """The clocks that each gold table shows."""
    clocks = {"fact_media_engagement": "gold_processed_at"}
    return [{r[0].day for r in spark.table(f"{DATABASE}.{t}").select(clocks.get(t, "created_at")).collect()} for t in GOLD_TABLES]


def test_views_take_the_place_of_plain_external_tables(spark, scratch_dir):
    refresh(spark, scratch_dir, 1)
    folder = f"{scratch_dir}/day=1/warehouse-before/dim_media"
    spark.table(f"{DATABASE}.dim_media").write.parquet(folder)
    spark.sql(f"DROP VIEW {DATABASE}.dim_media")
    spark.sql(f"CREATE TABLE {DATABASE}.dim_media USING parquet LOCATION '{folder}'")
    refresh(spark, scratch_dir, 2)
    assert shown(spark) == [{2}] * 3 and spark.read.parquet(folder).count() == 1


def test_restore_over_the_source_tables(spark, sf0001):
    got = sorted(restore_gold_version(spark, sf0001).collect())
    assert [(r.version, r.table_name, r.is_current) for r in got] == [(v, t, v == 1) for v in (1, 2) for t in sorted(GOLD_TABLES)]
    rows = {(r.version, r.table_name): r.row_count for r in got}
    assert rows[1, "fact_media_engagement"] == build_gold_layer(spark, sf0001).count() < rows[2, "fact_media_engagement"]

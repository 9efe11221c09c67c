"""The media dimension kept up to date member by member."""

from __future__ import annotations

import datetime as dt
import os

from reelhouse.config import Settings
from reelhouse.plans.dimension import MEMBERS_BY_MONTH_SQL, maintain_dim_media, read_members, upsert_dim_media
from tests.compare import diff, duck, duck_rows, same_multiset, spark_rows


def clock(day: int, **more) -> Settings:
    return Settings(clock=dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), **more)


def test_only_changed_members_are_touched(spark, scratch_dir):
    path = f"{scratch_dir}/dim_media"
    media = lambda *ids: spark.createDataFrame([(i,) for i in ids], "media_id string")
    state = lambda: {r.media_id: (r.media_name, r.created_at.day, r.updated_at.day) for r in read_members(spark, path).collect()}
    assert upsert_dim_media(spark, media("a", "b", "b", None), path, clock(1))
    first = {"a": ("Media a", 1, 1), "b": ("Media b", 1, 1), None: (None, 1, 1)}
    assert state() == first

    files = {f: os.stat(f"{root}/{f}").st_mtime_ns for root, _, names in os.walk(path) for f in names}
    assert upsert_dim_media(spark, media("a", None), path, clock(2)) == []
    assert files == {f: os.stat(f"{root}/{f}").st_mtime_ns for root, _, names in os.walk(path) for f in names}

    assert len(upsert_dim_media(spark, media("a", "c"), path, clock(3))) == 1
    assert state() == first | {"c": ("Media c", 3, 3)}
    upsert_dim_media(spark, media("a"), path, clock(4, name_prefix="Film "))
    assert state() == first | {"c": ("Media c", 3, 3), "a": ("Film a", 1, 4)}


def test_one_upsert_a_month_matches_reference_sql(spark, sf001):
    got, want = spark_rows(maintain_dim_media(spark, sf001)), duck_rows(duck(sf001), MEMBERS_BY_MONTH_SQL)
    assert same_multiset(got, want), diff(got, want)

"""Edge cases of typing, dedup, dimensions and checks, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators import checks, gold, reports
from reelhouse.operators.gold import EmptySilverError
from reelhouse.operators.silver import build_silver
from reelhouse.plans.warehouse import GoldPaths, refresh_gold
from reelhouse.schemas import BRONZE

BODY = ("40", "10", "0.25", "1.5", "0.5", "32")
ROOT = "file:///lake/bronze/media_stats"


def record(media_id="m1", body=BODY, status=200, ingested="2024-01-01T06:00:00.123456+00:00",
           path=None, run_date="2024-01-01"):
    path = path or f"{ROOT}/run_date={run_date}/media_id={media_id}/data.json"
    return (media_id, f"https://stats.example.invalid/{media_id}", status, ingested, "{}", body, path)


@pytest.fixture()
def settings(spark):
    return Settings(clock=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))


def silver_rows(spark, rows, settings):
    return build_silver(spark.createDataFrame(rows, BRONZE), settings.clock_col())


def test_null_body_gives_null_measures_and_keeps_row(spark, settings):
    s = silver_rows(spark, [record(body=None), record("m2")], settings).collect()
    assert len(s) == 2
    nulls = [r for r in s if r.media_id == "m1"][0]
    assert all(nulls[c] is None for c in ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors"])


@pytest.mark.parametrize(
    "text,count,rate",
    [("12", 12, 12.0), ("12.7", 12, 12.7), ("-1", -1, -1.0), ("abc", None, None), ("", None, None),
     ("n/a", None, None), ("9223372036854775808", None, 9.223372036854776e18), (None, None, None),
     (" 12", None, None), ("1e3", None, None), ("-0.5", 0, -0.5)],
)
def test_count_and_rate_typing(spark, settings, text, count, rate):
    body = (text, "1", text, "1", "1", "1")
    r = silver_rows(spark, [record(body=body)], settings).first()
    assert r.load_count == count
    assert r.play_rate == rate


def test_fetch_times_with_and_without_fraction(spark, settings):
    rows = [record("a", ingested="2024-01-01T06:00:00+00:00"), record("b", ingested="2024-01-01T06:00:00.5Z"),
            record("c", ingested="2024-01-01 06:00:00"), record("d", ingested="junk")]
    got = {r.media_id: r.ingested_at for r in silver_rows(spark, rows, settings).collect()}
    assert got["a"] == dt.datetime(2024, 1, 1, 6, 0) and got["b"] == dt.datetime(2024, 1, 1, 6, 0, 0, 500000)
    assert got["c"] is None and got["d"] is None


@pytest.mark.parametrize(
    "path,text,date",
    [(f"{ROOT}/manual/x.json", "", None), (f"{ROOT}/run_date=2024-13-45/m/data.json", "2024-13-45", None),
     (f"{ROOT}/run_date=2024-02-30/m/data.json", "2024-02-30", None), (f"{ROOT}/run_date=20240305/p.json", "20240305", None),
     (f"{ROOT}/run_date=2024-3-7/p.json", "2024-3-7", dt.date(2024, 3, 7)),
     (f"{ROOT}/run_date=2024-01-02/run_date=2024-01-03/data.json", "2024-01-02", dt.date(2024, 1, 2))],
)
def test_run_date_from_path(spark, settings, path, text, date):
    r = silver_rows(spark, [record(path=path)], settings).first()
    assert (r.run_date_string, r.run_date) == (text, date)


def test_run_crossing_midnight_keeps_its_run_date(spark, settings):
    s = silver_rows(spark, [record(ingested="2024-01-02T00:00:01+00:00", run_date="2024-01-01")], settings)
    f = gold.build_fact(s, settings).first()
    assert f.engagement_date == dt.date(2024, 1, 1) and f.ingested_at == dt.datetime(2024, 1, 2, 0, 0, 1)


def test_ids_stay_text_and_unreadable_rows_drop_out_of_the_join(spark, settings):
    unreadable = (None, None, None, None, None, None, f"{ROOT}/run_date=2024-01-01/media_id=x/data.json")
    s = silver_rows(spark, [record("007"), unreadable], settings)
    fact, dim = gold.build_fact(s, settings), gold.build_dim_media(s, settings)
    assert {r.media_id for r in dim.collect()} == {"007", None}
    joined = reports.join_fact_media(fact, dim).collect()
    assert [r.media_name for r in joined] == ["Media 007"]


def test_later_fetch_survives_in_any_order(spark, settings):
    rows = [record(ingested="2024-01-01T06:00:00+00:00", body=("1",) * 6),
            record(ingested="2024-01-01T09:00:00+00:00", body=("2",) * 6),
            record(ingested=None, body=("3",) * 6)]
    for order in (rows, rows[::-1], [rows[1], rows[2], rows[0]]):
        f = gold.build_fact(silver_rows(spark, order, settings).repartition(3), settings).collect()
        assert [r.load_count for r in f] == [2]


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["2024-01-01", "2024-01-02"]),
                          st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=25), st.integers(1, 4))
def test_dedup_ignores_order_and_partitioning(spark, rows, parts):
    settings = Settings(clock=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    recs = [record(m or "x", body=(str(n),) * 6, ingested=f"2024-01-01T0{h}:00:00+00:00", run_date=d) for m, d, n, h in rows]
    recs = [(None if m is None else r[0],) + r[1:] for (m, *_), r in zip(rows, recs)]
    df = silver_rows(spark, recs, settings)
    a = sorted(map(repr, gold.dedup_fact_grain(df).collect()))
    shuffled = recs[:]
    random.Random(parts).shuffle(shuffled)
    b = sorted(map(repr, gold.dedup_fact_grain(silver_rows(spark, shuffled, settings).repartition(parts)).collect()))
    assert a == b
    keys = {(r[0], r[1]) for r in rows}
    assert len(a) == len(keys)


def test_empty_silver_refuses_and_leaves_gold(spark, settings, scratch_dir):
    paths = GoldPaths(f"{scratch_dir}/gold")
    refresh_gold(spark, silver_rows(spark, [record()], settings), paths, settings)
    before = spark.read.parquet(paths.fact).collect()
    with pytest.raises(EmptySilverError):
        refresh_gold(spark, silver_rows(spark, [record()], settings).limit(0), paths, settings)
    assert spark.read.parquet(paths.fact).collect() == before


def test_play_rate_is_passed_through(spark, settings):
    f = gold.build_fact(silver_rows(spark, [record(body=("10", "5", "0.9", "1", "1", "1"))], settings), settings).first()
    assert f.play_rate == 0.9


def test_null_ids_form_one_dimension_row(spark, settings):
    unreadable = (None, None, None, None, None, None, f"{ROOT}/run_date=2024-01-01/x/data.json")
    dim = gold.build_dim_media(silver_rows(spark, [unreadable, unreadable, record()], settings), settings).collect()
    assert sorted((r.media_id or "", r.media_name) for r in dim) == [("", None), ("m1", "Media m1")]
    assert len({r.created_at for r in dim}) == 1


def test_completeness_marks_missing_media_and_missing_days(spark, settings):
    rows = [record("a", run_date="2024-01-01"), record("b", run_date="2024-01-01"),
            record("a", run_date="2024-01-02"), record("a", run_date="2024-01-04"), record("b", run_date="2024-01-04")]
    s = silver_rows(spark, rows, settings)
    out = {r.engagement_date.day: (r.row_count, r.expected, r.is_complete)
           for r in checks.daily_completeness(gold.build_fact(s, settings), gold.build_dim_media(s, settings)).collect()}
    assert out == {1: (2, 2, True), 2: (1, 2, False), 3: (0, 2, False), 4: (2, 2, True)}


def test_grain_check_finds_a_duplicated_key(spark, settings):
    s = silver_rows(spark, [record("a")], settings)
    fact = gold.build_fact(s, settings)
    dim = gold.build_dim_media(s, settings)
    out = checks.grain_unique(dim, gold.build_dim_visitor(spark, settings), fact.unionByName(fact)).collect()
    assert [(r.table_name, r.key_text, r.row_count) for r in out] == [("fact_media_engagement", "a|2024-01-01", 2)]


def test_default_visitor_check(spark, settings):
    good = gold.build_dim_visitor(spark, settings)
    assert checks.default_visitor(good, settings).first().is_valid
    altered = good.withColumn("country", F.lit("US"))
    assert not checks.default_visitor(altered, settings).first().is_valid
    assert not checks.default_visitor(good.limit(0), settings).first().is_valid

"""Values and names with the periods in which they were shown."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators import gold, history
from reelhouse.operators.silver import build_silver
from reelhouse.plans.history import FACT_HISTORY_SQL, build_fact_history, build_media_name_history
from reelhouse.schemas import BRONZE
from tests.compare import diff, duck, duck_rows, same_multiset, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return f"{data_dir()}/{request.param}"


def test_fact_history_matches_reference_sql(spark, tables):
    got, want = spark_rows(build_fact_history(spark, tables)), duck_rows(duck(tables), FACT_HISTORY_SQL)
    assert same_multiset(got, want), diff(got, want)


def test_open_spans_show_the_fact_and_earlier_ones_the_fact_of_their_day(spark, tables):
    settings = Settings().resolve(spark)
    silver = build_silver(spark.read.parquet(f"{tables}/bronze_media_stats.parquet"), settings.clock_col())
    silver = silver.filter("media_id IS NOT NULL AND run_date IS NOT NULL AND ingested_at IS NOT NULL")
    spans = build_fact_history(spark, tables)
    columns = ["media_id", "engagement_date", *gold.FACT_MEASURES]
    for instant in ("2024-02-10T06:10:00Z", "2030-01-01T00:00:00Z"):
        at = F.lit(instant).cast("timestamp")
        got = spark_rows(history.fact_as_of(spans, at).select(columns))
        want = spark_rows(gold.build_fact(silver.filter(F.col("ingested_at") <= at), settings).select(columns))
        assert got and same_multiset(got, want), diff(got, want)


def envelope(media: str | None, minute: int, body: str | None, loads: str | None = None):
    at = f"2024-01-01T00:{minute:02d}:00Z"
    return (media, "u", 200, at, body, (loads,) * 6 if loads else None, "file:///lake/run_date=2024-01-01/part-0.json")


def test_a_value_that_returns_starts_a_span_and_a_repeat_does_not(spark):
    rows = [envelope("a", m, "{}", v) for m, v in enumerate(["1", "1", "2", None, None, "1"])]
    silver = build_silver(spark.createDataFrame(rows * 2, BRONZE), F.current_timestamp())
    got = history.fact_history(silver).orderBy("valid_from").collect()
    end = lambda row: row.valid_to and row.valid_to.minute
    assert [(r.valid_from.minute, end(r), r.load_count) for r in got] == [(0, 2, 1), (2, 3, 2), (3, 5, None), (5, None, 1)]


def title(text: str | None) -> str | None:
    """A body's title by a plain JSON parser."""
    def refuse(constant):
        raise ValueError(constant)

    try:
        body = json.loads(text or "", parse_constant=refuse)
    except ValueError:
        return None
    name = body.get("name") if isinstance(body, dict) else None
    return name if isinstance(name, str) and name.strip() else None


def names_by_hand(rows) -> list[tuple]:
    seen: dict[str, dict[dt.datetime, str]] = {}
    for media, at, text in rows:
        instants = seen.setdefault(media, {})
        instants[at] = max(instants.get(at) or "", title(text) or "", key=lambda t: t.encode())
    spans = []
    for media, instants in seen.items():
        own = []
        for at in sorted(instants):
            name = instants[at] or (own[-1][1] if own else f"Media {media}")
            if not own or own[-1][1] != name:
                own.append((at, name))
        spans += [(media, name, at, after[0]) for (at, name), after in zip(own, [*own[1:], (None,)])]
    return spans


def test_media_names_match_a_plain_parser(spark, tables):
    bronze = spark.read.parquet(f"{tables}/bronze_media_stats.parquet")
    silver = build_silver(bronze.withColumn("source_file", F.col("response_text")), F.current_timestamp())
    rows = silver.filter("media_id IS NOT NULL AND ingested_at IS NOT NULL").select("media_id", "ingested_at", "source_file").collect()
    got, want = spark_rows(build_media_name_history(spark, tables)), names_by_hand(rows)
    assert same_multiset(got, want), diff(got, want)


def test_only_a_string_at_the_top_is_a_title(spark):
    """Bodies made up for the test."""
    bodies = [
        '{"of":{"name":"inner"}}',
        '{"name":5}',
        '{"name":"  \\u00a0"}',
        '{"name":"one","name":"tw\\u006f"}',
        '{"\\u006eame":"spelled"}',
        '{"name":"spelled"} trailing',
        '{"name":"three","name":null}',
        '["name"]',
        None,
        '{"name":" padded "}',
        '{"of":{"a":1,"a":2},"name":"last"}',
        '{"name":{"a":1,"a":2}}',
    ]
    rows = [envelope("7", m, body) for m, body in enumerate(bodies)] + [envelope(None, 0, '{"name":"nobody"}')]
    got = history.media_name_history(spark.createDataFrame(rows, BRONZE), "Media ").orderBy("valid_from").collect()
    assert [(r.media_name, r.valid_from.minute) for r in got] == [("Media 7", 0), ("two", 3), ("spelled", 4), (" padded ", 9), ("last", 10)]

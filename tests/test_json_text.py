"""Body parsing and envelope serialisation, checked against Python's json module."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.json_text import body_measures, envelope_json
from reelhouse.plans import audit
from reelhouse.schemas import MEASURE_FIELDS
from tests.conftest import data_dir


def _reject_constant(token):
    raise ValueError(token)


def brute_force_measures(text):
    """Parse with Python's json, keeping number tokens exactly as written."""
    if text is None:
        return None
    try:
        body = json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    out = []
    for name in MEASURE_FIELDS:
        v = body.get(name)
        if isinstance(v, (dict, list)):
            v = json.dumps(json.loads(text)[name], separators=(",", ":"))
        elif isinstance(v, bool):
            v = "true" if v else "false"
        out.append(v)
    return tuple(out)


# Made-up bodies for the test: numbers in unusual spellings, junk and non-objects.
ODD_BODIES = [
    '{"load_count":0.0007,"play_count":40,"play_rate":1e3,"hours_watched":12.70,"engagement":null,"visitors":"12"}',
    '{"load_count":9223372036854775808,"name":"x \\"load_count\\": 5"}',
    '  {"play_count": -0 , "visitors": "n/a"}  ',
    "<html><body>502</body></html>",
    "",
    "[1, 2]",
    '"just text"',
    '{"load_count": 1} trailing',
    '{"load_count":1,"load_count":2}',
    '{"x":{"load_count":5},"load_count":7,"visitors":{"n":1}}',
    None,
]


def test_body_measures_match_python_json_on_odd_bodies(spark):
    df = spark.createDataFrame([(b,) for b in ODD_BODIES], "t string")
    got = [None if r[0] is None else tuple(r[0]) for r in df.select(body_measures("t")).collect()]
    assert got == [brute_force_measures(b) for b in ODD_BODIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fn_parse_json_matches_python_json(spark, folder):
    rows = audit.fn_parse_json(spark, f"{data_dir()}/{folder}").collect()
    assert len(rows) == len({r.request_id for r in rows})
    for r in rows:
        got = None if r.response_json is None else tuple(r.response_json)
        assert got == brute_force_measures(r.response_text), r.response_text


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_body_measures_reproduce_landed_bronze(spark, folder):
    # The odd tables null columns independently, so only the clean folders keep
    # response_json equal to the parsed response_text.
    bronze = spark.read.parquet(f"{data_dir()}/{folder}/bronze_media_stats.parquet")
    readable = bronze.filter(F.col("media_id").isNotNull())
    bad = readable.filter(~body_measures("response_text").eqNullSafe(F.col("response_json")))
    assert bad.count() == 0


def test_envelope_round_trips(spark):
    rows = audit.fn_to_json(spark, f"{data_dir()}/sf0.01").collect()
    api = {r.request_id: r for r in spark.read.parquet(f"{data_dir()}/sf0.01/api_responses.parquet").collect()}
    for r in rows:
        env = json.loads(r.envelope, parse_float=str, parse_int=str)
        src = api[r.request_id]
        assert set(env) == {"media_id", "endpoint", "status_code", "ingested_at", "response_text", "response_json"}
        assert env["media_id"] == src.media_id and env["endpoint"] == src.endpoint
        assert env["status_code"] == (None if src.status_code is None else str(src.status_code))
        assert env["ingested_at"] == src.fetched_at and env["response_text"] == src.response_text
        body = None
        if src.response_text is not None:
            try:
                parsed = json.loads(src.response_text, parse_float=str, parse_int=str)
                body = parsed if isinstance(parsed, dict) else None
            except ValueError:
                body = None
        assert env["response_json"] == body


def test_envelope_writes_nulls(spark):
    df = spark.createDataFrame([("m1", None, None, None, None)], "m string, e string, s int, i string, t string")
    text = df.select(envelope_json(*[F.col(c) for c in df.columns])).first()[0]
    assert json.loads(text) == {
        "media_id": "m1", "endpoint": None, "status_code": None, "ingested_at": None,
        "response_text": None, "response_json": None,
    }


def test_numbers_are_those_of_the_top_level_field(spark):
    bodies = {
        '{"prev":{"play_count":40.0},"play_count":40}': "40",
        '{"play_count":40,"prev":{"play_count":40.0}}': "40",
        '{"play_count":40.0,"play_count":4e1}': "4e1",
        '{"a":[{"play_count":1},{"play_count":40.00}],"play_count" : 40.0 ,"b":[1,2]}': "40.0",
        '{"note":"\\"play_count\\":4, \\\\","play_count":4.0,"x":{"play_count":4}}': "4.0",
        '{"prev":{"play_count":40.0}}': None,
        '{"prev":{"play_count":40.0},"play_count":"40"}': "40",
        '{"prev":{"play_count":40.0},"play_count":null}': None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    for row in df.select("t", body_measures("t").alias("b")).collect():
        assert row.b.play_count == bodies[row.t], row.t

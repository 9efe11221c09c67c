"""The partitioned fetch with an in-process transport: no network, no server."""

from __future__ import annotations

import os
import time
import urllib.request
from collections import Counter
from datetime import datetime, timedelta, timezone
from email.utils import format_datetime

import pytest

from reelhouse.plans.retry import retry_rounds
from reelhouse.sources.http import TokenStaysHome, fetch_media_stats, pause_seconds

TOKEN = "made-up-token-for-the-test"


def flaky_transport(url, headers, timeout, row):
    """Answers 200 for ids starting with 'ok', 503 for 'busy', and fails to connect otherwise."""
    assert headers["Authorization"] == f"Bearer {TOKEN}" and timeout == 30.0
    media = row["media_id"]
    if media.startswith("ok"):
        return 200, '{"load_count": 1}'
    if media.startswith("busy"):
        return 503, "busy"
    raise ConnectionError("reset by peer")


def test_fetch_gives_one_row_per_id_and_never_the_token(spark):
    ids = spark.createDataFrame([(m,) for m in ["ok1", "ok2", "busy1", "down1", "ok 3"]], "media_id string")
    rows = fetch_media_stats(ids, "https://stats.example.invalid/{media_id}.json", TOKEN, concurrency=3,
                             transport=flaky_transport).collect()
    got = {r.media_id: (r.status_code, r.error is None) for r in rows}
    assert got == {"ok1": (200, True), "ok2": (200, True), "ok 3": (200, True), "busy1": (503, True), "down1": (None, False)}
    assert all(TOKEN not in str(tuple(r)) for r in rows)
    assert {r.endpoint for r in rows if r.media_id == "ok1"} == {"https://stats.example.invalid/ok1.json"}


def test_a_token_read_with_its_line_break_shows_nowhere(spark):
    def quotes_its_input(url, headers, timeout, row):
        if row["media_id"] == "echo":
            return 200, f"you sent {headers}"
        raise ValueError(f"Invalid header value {headers['Authorization'].encode()!r}")

    ids = spark.createDataFrame([("echo",), ("down",)], "media_id string")
    rows = fetch_media_stats(ids, "https://stats.example.invalid/{media_id}", f" {TOKEN}\n", transport=quotes_its_input).collect()
    assert len(rows) == 2 and all(TOKEN not in str(tuple(r)) and "[token]" in str(tuple(r)) for r in rows)


def test_a_repeated_task_asks_only_for_its_last_chunk(spark, scratch_dir):
    def dies_once(url, headers, timeout, row):
        """Notes each request, and takes the worker down at the first request for '17'."""
        media, first = row["media_id"], not os.path.exists(f"{scratch_dir}/died")
        with open(f"{scratch_dir}/asked", "a") as notes:
            notes.write(f"{media}\n")
        if media == "17" and first:
            open(f"{scratch_dir}/died", "w").close()
            raise SystemExit(1)
        return 200, media

    ids = spark.createDataFrame([(f"{i}",) for i in range(25)], "media_id string").coalesce(1)
    options = {"concurrency": 1, "threads_per_task": 1, "keep_in": f"file://{scratch_dir}/kept", "chunk": 5}
    fetched = fetch_media_stats(ids, "https://stats.example.invalid/{media_id}", TOKEN, transport=dies_once, **options)
    # A local session does not repeat tasks, so the result is asked for again.
    with pytest.raises(Exception):
        fetched.collect()
    rows = fetched.select("*").collect()
    assert sorted(int(r.response_text) for r in rows) == list(range(25))
    asked = Counter(open(f"{scratch_dir}/asked").read().split())
    assert set(asked) == {str(i) for i in range(25)} and asked["17"] == 2 and sum(asked.values()) <= 25 + 5
    fetched.select("*").collect()
    assert sum(Counter(open(f"{scratch_dir}/asked").read().split()).values()) == sum(asked.values())


def test_requests_wait_as_long_as_the_api_asks(spark, scratch_dir):
    def busy_at_first(url, headers, timeout, row):
        seen = f"{scratch_dir}/{row['media_id']}"
        if row["media_id"] == "later":
            return 503, "closed", "86400"
        if not os.path.exists(seen):
            open(seen, "w").close()
            return 429, "slow down", "1"
        return 200, str(time.time() - os.path.getmtime(seen))

    ids = spark.createDataFrame([("a",), ("later",)], "media_id string")
    rows = fetch_media_stats(ids, "https://stats.example.invalid/{media_id}", TOKEN, concurrency=1, transport=busy_at_first).collect()
    got = {r.media_id: r for r in rows}
    assert got["a"].status_code == 200 and float(got["a"].response_text) >= 0.9
    assert (got["later"].status_code, got["later"].response_text) == (503, "closed")


def test_pauses_are_read_as_seconds_or_dates():
    soon = format_datetime(datetime.now(timezone.utc) + timedelta(seconds=60), usegmt=True)
    assert pause_seconds("7") == 7 and 50 < pause_seconds(soon) <= 60
    assert pause_seconds("Mon, 01 Jan 2024 00:00:00 GMT") == 0
    assert [pause_seconds(t) for t in (None, "", "soon", "-3")] == [None] * 4


def test_redirects_to_other_hosts_do_not_carry_the_token():
    request = urllib.request.Request("https://a.invalid/x", headers={"Authorization": f"Bearer {TOKEN}", "Accept": "text/plain"})
    targets = {"https://a.invalid/y": True, "https://b.invalid/x": False, "http://a.invalid/x": False}
    for target, stays in targets.items():
        new = TokenStaysHome().redirect_request(request, None, 302, "Found", {}, target)
        assert new.has_header("Authorization") == stays and new.has_header("Accept")


def test_retry_rounds_stop_when_everything_landed(spark, scratch_dir):
    pending = spark.createDataFrame([("2024-03-21", "a", 1), ("2024-03-21", "b", 1)], "run_date string, media_id string, attempts int")

    def fetch(current, rnd):
        # Made-up outcomes: 'a' lands on the second round, 'b' never does.
        from pyspark.sql import functions as F

        ok = (F.col("media_id") == "a") & F.lit(rnd >= 2)
        return current.select(
            "run_date", "media_id", "attempts",
            F.when(ok, F.lit(200)).otherwise(F.lit(503)).alias("status_code"),
            F.lit("x").alias("response_text"), F.lit(None).cast("string").alias("error"),
        )

    out = {r.media_id: (r.rounds, r.landed, r.last_status)
           for r in retry_rounds(spark, pending, fetch, scratch_dir, max_rounds=3, backoff_seconds=0).collect()}
    assert out == {"a": (2, True, 200), "b": (3, False, 503)}

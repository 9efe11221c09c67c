"""The per-media forecast and anomaly flags, checked against brute-force numpy versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from reelhouse.operators.forecast import MAD_TO_SIGMA, MEAN_TO_SIGMA, anomalous_days, forecast_loads
from reelhouse.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fact_rows(spark):
    fact = reports.build_fact_engagement(spark, f"{data_dir()}/sf0.01")
    return fact, fact.select("media_id", "engagement_date", "load_count", "play_count").collect()


def _by_media(rows, measure):
    out = {}
    for r in rows:
        if r.media_id is not None and r.engagement_date is not None and r[measure] is not None:
            out.setdefault(r.media_id, []).append((r.engagement_date, float(r[measure])))
    return out


def test_forecast_matches_least_squares(fact_rows):
    fact, rows = fact_rows
    got = {(r.media_id, r.horizon): r for r in forecast_loads(fact).collect()}
    checked = 0
    series = _by_media(rows, "load_count")
    last = max(d for pts in series.values() for d, _ in pts)
    for media, pts in series.items():
        window = pts
        x0 = min(d for d, _ in window)
        x = np.array([(d - x0).days for d, _ in window], dtype=float)
        y = np.array([v for _, v in window])
        slope, intercept = np.polyfit(x, y, 1) if len(set(x)) > 1 else (0.0, y.mean())
        sigma = math.sqrt(((y - (intercept + slope * x)) ** 2).sum() / max(len(y) - 2, 1))
        for h in range(1, 8):
            r = got[(media, h)]
            point = intercept + slope * ((last - x0).days + h)
            assert r.forecast_date == last + dt.timedelta(days=h)
            assert r.forecast_loads == pytest.approx(max(point, 0.0), rel=1e-6, abs=1e-6)
            assert r.upper_loads == pytest.approx(point + 1.96 * sigma, rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 10


def test_anomalies_match_median_and_mad(fact_rows):
    fact, rows = fact_rows
    got = {(r.media_id, r.engagement_date, r.measure) for r in anomalous_days(fact).collect()}
    want = set()
    for measure in ("load_count", "play_count"):
        for media, pts in _by_media(rows, measure).items():
            vals = sorted(v for _, v in pts)
            med = vals[math.ceil(0.5 * len(vals)) - 1]
            devs = sorted(abs(v - med) for v in vals)
            mad = devs[math.ceil(0.5 * len(devs)) - 1]
            flat = max(MEAN_TO_SIGMA * sum(devs) / len(devs), math.sqrt(abs(med)), 1.0)
            for d, v in pts:
                if abs(v - med) / (MAD_TO_SIGMA * mad if mad > 0 else flat) > 3.5:
                    want.add((media, d, measure))
    assert got == want


def test_backtest_scores_the_held_out_week(fact_rows):
    from reelhouse.operators.forecast import backtest_forecast

    fact, rows = fact_rows
    got = {r.media_id: r for r in backtest_forecast(fact).collect()}
    series = _by_media(rows, "load_count")
    cut = max(d for pts in series.values() for d, _ in pts) - dt.timedelta(days=7)
    scored = 0
    for media, pts in series.items():
        train, held = [p for p in pts if p[0] <= cut], [p for p in pts if p[0] > cut]
        if not train or not held:
            assert media not in got
            continue
        x0 = min(d for d, _ in train)
        x, y = np.array([(d - x0).days for d, _ in train], dtype=float), np.array([v for _, v in train])
        slope, intercept = np.polyfit(x, y, 1) if len(set(x)) > 1 else (0.0, y.mean())
        errors = [abs(v - max(intercept + slope * (d - x0).days, 0.0)) for d, v in held]
        assert got[media].held_out_points == len(errors)
        assert got[media].mean_abs_error == pytest.approx(sum(errors) / len(errors), rel=1e-6, abs=1e-6)
        assert 0.0 <= got[media].band_coverage <= 1.0
        scored += 1
    assert scored > 10


def test_every_media_is_forecast_and_a_jump_in_a_flat_series_is_flagged(spark):
    day = dt.date(2024, 1, 1)
    # Made up for the test: nine equal days and a jump, and a media with one snapshot.
    rows = [("flat", day + dt.timedelta(days=i), 10, None) for i in range(9)]
    rows += [("flat", day + dt.timedelta(days=9), 100_000, None), ("once", day, 7, None)]
    fact = spark.createDataFrame(rows, "media_id string, engagement_date date, load_count bigint, play_count bigint")
    flagged = anomalous_days(fact).collect()
    assert [(r.media_id, r.value) for r in flagged] == [("flat", 100_000.0)]
    once = [r for r in forecast_loads(fact).collect() if r.media_id == "once"]
    assert sorted(r.forecast_date for r in once) == [day + dt.timedelta(days=9 + h) for h in range(1, 8)]
    assert {r.forecast_loads for r in once} == {7.0}

"""Plan shape of the lazy jobs: JVM-side only, no pairs, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from reelhouse.plans import audit, reports
from tests.conftest import data_dir

LAZY_JOBS = [
    reports.join_fact_media, reports.sort_engagement_report, reports.agg_rows_by_date, reports.check_daily_completeness,
    reports.check_grain_unique, reports.check_measure_sanity, reports.check_play_rate_consistency,
    reports.media_latest_snapshot, reports.media_weekly_snapshot, reports.media_day_over_day, reports.media_day_gaps,
    reports.top_media_by_hours_watched, reports.approx_distinct_media_by_date, reports.approx_heavy_media,
    reports.approx_play_rate_quantiles, reports.duplicate_bronze_keys, reports.cross_midnight_records,
    reports.untracked_bronze_media, reports.stale_tracked_media, reports.forecast_daily_loads,
    reports.flag_anomalous_media_days, reports.bronze_file_inventory, reports.check_tracked_media_ids,
    reports.forecast_backtest,
    audit.agg_run_success_log, audit.agg_run_failure_log, audit.fetch_status_summary, audit.run_duration_stats,
    audit.repeatedly_failing_media, audit.fn_parse_json, audit.fn_to_json, audit.list_fetch_health,
    audit.resume_failed_ingestion, audit.reconcile_logs_with_bronze,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_lazy_jobs_stay_in_the_jvm_and_never_pair_rows(spark, job):
    plan = _plan(job(spark, f"{data_dir()}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_report_scan_reads_only_the_columns_it_needs(spark):
    df = reports.join_fact_media(spark, f"{data_dir()}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "endpoint" not in text and "response_text" not in text
    assert "isnotnull(media_id" in text.lower()

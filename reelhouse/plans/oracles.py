"""Reference SQL for the jobs whose result plain SQL can state.

Each constant restates one job over the source tables (registered as views
under their own names) in portable SQL, independently of the DataFrame code;
the tests run it in DuckDB and compare rows.  Jobs whose rows carry the job
clock, or whose answers are estimates, have no entry.
"""

from __future__ import annotations

NUMERAL = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
ISO_INSTANT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$'"


def _count(leaf: str) -> str:
    return (
        f"CASE WHEN regexp_matches({leaf}, {NUMERAL}) "
        f"THEN try_cast(regexp_extract({leaf}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _double(leaf: str) -> str:
    return f"CASE WHEN regexp_matches({leaf}, {NUMERAL}) THEN try_cast({leaf} AS DOUBLE) END"


def _instant(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {ISO_INSTANT}) THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END"


def _ymd(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_cast({text} AS DATE) END"


# Typed silver rows (without the job clock) computed from the bronze records.
SILVER_CTE = f"""
silver AS (
  SELECT media_id,
         {_count('response_json.load_count')} AS load_count,
         {_count('response_json.play_count')} AS play_count,
         {_double('response_json.play_rate')} AS play_rate,
         {_double('response_json.hours_watched')} AS hours_watched,
         {_double('response_json.engagement')} AS engagement,
         {_count('response_json.visitors')} AS visitors,
         status_code,
         {_instant('ingested_at')} AS ingested_at,
         source_file,
         regexp_extract(source_file, 'run_date=([0-9-]*)', 1) AS run_date_string,
         {_ymd("regexp_extract(source_file, 'run_date=([0-9-]*)', 1)")} AS run_date
  FROM bronze_media_stats
)"""

# The surviving silver row of each (media_id, run_date), as fact columns.
FACT_CTE = f"""WITH {SILVER_CTE.strip()},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY media_id, run_date
      ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
               load_count DESC NULLS LAST, play_count DESC NULLS LAST, visitors DESC NULLS LAST,
               play_rate DESC NULLS LAST, hours_watched DESC NULLS LAST, engagement DESC NULLS LAST,
               status_code DESC NULLS LAST, run_date_string DESC NULLS LAST) AS rn
  FROM silver
),
fact AS (
  SELECT media_id, run_date AS engagement_date, load_count, play_count, play_rate, hours_watched,
         engagement, visitors AS visitor_count, ingested_at
  FROM ranked WHERE rn = 1
),
dim_media AS (SELECT DISTINCT media_id, 'Media ' || media_id AS media_name FROM silver)
"""

DEDUP_FACT_GRAIN = FACT_CTE + "SELECT * FROM fact"

ENGAGEMENT_BY_MEDIA = FACT_CTE + """
SELECT f.engagement_date, d.media_name, f.load_count, f.play_count, f.play_rate, f.hours_watched, f.visitor_count
FROM fact f JOIN dim_media d ON f.media_id = d.media_id
"""

ROWS_BY_DATE = FACT_CTE + "SELECT engagement_date, count(*) AS row_count FROM fact GROUP BY engagement_date"

DISTINCT_MEDIA = "SELECT DISTINCT media_id FROM bronze_media_stats"

NESTED_METRICS = """
SELECT media_id, source_file, response_json.load_count, response_json.play_count, response_json.play_rate,
       response_json.hours_watched, response_json.engagement, response_json.visitors
FROM bronze_media_stats
"""

TYPED_MEASURES = f"WITH {SILVER_CTE.strip()} " + """
SELECT media_id, source_file, load_count, play_count, play_rate, hours_watched, engagement, visitors FROM silver
"""

DAILY_COMPLETENESS = FACT_CTE + """,
bounds AS (SELECT min(engagement_date) AS lo, max(engagement_date) AS hi FROM fact),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS engagement_date FROM bounds),
counts AS (SELECT engagement_date, count(*) AS n FROM fact WHERE media_id IS NOT NULL GROUP BY 1),
expected AS (SELECT count(DISTINCT media_id) AS e FROM dim_media)
SELECT s.engagement_date, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count, CAST(x.e AS BIGINT) AS expected,
       coalesce(c.n, 0) = x.e AS is_complete
FROM spine s LEFT JOIN counts c USING (engagement_date), expected x
"""

GRAIN_VIOLATIONS = FACT_CTE + """
SELECT 'fact_media_engagement' AS table_name,
       coalesce(media_id, '') || '|' || coalesce(CAST(engagement_date AS VARCHAR), '') AS key_text,
       count(*) AS row_count
FROM fact GROUP BY media_id, engagement_date HAVING count(*) > 1
UNION ALL
SELECT 'dim_media', coalesce(media_id, ''), count(*) FROM dim_media GROUP BY media_id HAVING count(*) > 1
"""

MEASURE_SANITY = FACT_CTE + """,
rules AS (
  SELECT media_id, engagement_date, 'missing_measure' AS rule FROM fact
  WHERE load_count IS NULL OR play_count IS NULL OR play_rate IS NULL OR hours_watched IS NULL
     OR engagement IS NULL OR visitor_count IS NULL
  UNION ALL
  SELECT media_id, engagement_date, 'negative' FROM fact
  WHERE load_count < 0 OR play_count < 0 OR play_rate < 0 OR hours_watched < 0 OR engagement < 0 OR visitor_count < 0
  UNION ALL
  SELECT media_id, engagement_date, 'plays_exceed_loads' FROM fact WHERE play_count > load_count
  UNION ALL
  SELECT media_id, engagement_date, 'rate_out_of_range' FROM fact WHERE play_rate < 0 OR play_rate > 1
)
SELECT * FROM rules
"""

PLAY_RATE_DISAGREEMENTS = FACT_CTE + """
SELECT media_id, engagement_date, load_count, play_count, play_rate,
       CAST(play_count AS DOUBLE) / load_count AS implied_rate
FROM fact
WHERE load_count > 0 AND play_count IS NOT NULL AND play_rate IS NOT NULL
  AND abs(play_rate - CAST(play_count AS DOUBLE) / load_count) > 0.0001
"""

LATEST_SNAPSHOT = FACT_CTE + """
SELECT media_id, engagement_date, load_count, play_count, play_rate, hours_watched, engagement, visitor_count
FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY engagement_date DESC) AS r
      FROM fact WHERE media_id IS NOT NULL AND engagement_date IS NOT NULL)
WHERE r = 1
"""

WEEKLY_SNAPSHOT = FACT_CTE + """
SELECT media_id, week_start, engagement_date, load_count, play_count, hours_watched, visitor_count
FROM (SELECT *, CAST(date_trunc('week', engagement_date) AS DATE) AS week_start,
             row_number() OVER (PARTITION BY media_id, date_trunc('week', engagement_date)
                                ORDER BY engagement_date DESC) AS r
      FROM fact WHERE media_id IS NOT NULL AND engagement_date IS NOT NULL)
WHERE r = 1
"""

DAY_OVER_DAY = FACT_CTE + """
SELECT media_id, engagement_date,
       lag(engagement_date) OVER w AS prev_date,
       load_count - lag(load_count) OVER w AS load_delta,
       play_count - lag(play_count) OVER w AS play_delta,
       visitor_count - lag(visitor_count) OVER w AS visitor_delta,
       hours_watched - lag(hours_watched) OVER w AS hours_delta
FROM fact WHERE media_id IS NOT NULL AND engagement_date IS NOT NULL
WINDOW w AS (PARTITION BY media_id ORDER BY engagement_date)
"""

DAY_GAPS = FACT_CTE + """,
dated AS (SELECT media_id, engagement_date FROM fact WHERE media_id IS NOT NULL AND engagement_date IS NOT NULL),
bounds AS (SELECT media_id, min(engagement_date) AS lo, max(engagement_date) AS hi FROM dated GROUP BY 1),
inside AS (SELECT media_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
           FROM bounds WHERE hi - lo > 1)
SELECT i.media_id, i.missing_date FROM inside i
WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.media_id = i.media_id AND d.engagement_date = i.missing_date)
"""

PLAY_RATE_QUANTILES = FACT_CTE + """,
r AS (SELECT engagement_date, play_rate,
             row_number() OVER (PARTITION BY engagement_date ORDER BY play_rate) AS k,
             count(*) OVER (PARTITION BY engagement_date) AS n
      FROM fact WHERE engagement_date IS NOT NULL AND play_rate IS NOT NULL)
SELECT engagement_date, CAST(max(n) AS BIGINT) AS n,
       max(CASE WHEN k = ceil(0.5 * n) THEN play_rate END) AS p50,
       max(CASE WHEN k = ceil(0.9 * n) THEN play_rate END) AS p90
FROM r GROUP BY engagement_date
"""

TOP_BY_HOURS = FACT_CTE + """
SELECT r.engagement_date, CAST(r.rank AS INTEGER) AS rank_no, r.media_id, r.hours_watched
FROM (SELECT *, row_number() OVER (PARTITION BY engagement_date ORDER BY hours_watched DESC, media_id) AS rank
      FROM fact WHERE media_id IS NOT NULL AND engagement_date IS NOT NULL AND hours_watched IS NOT NULL) r
WHERE r.rank <= 10
"""

HEAVY_MEDIA = """
SELECT media_id, count(*) AS approx_rows FROM bronze_media_stats WHERE media_id IS NOT NULL
GROUP BY media_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_media_stats WHERE media_id IS NOT NULL)
"""

DUPLICATE_KEYS = f"WITH {SILVER_CTE.strip()} " + """,
g AS (SELECT media_id, run_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count
      FROM silver GROUP BY media_id, run_date HAVING count(*) >= 2),
d AS (SELECT media_id, run_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM silver) GROUP BY media_id, run_date)
SELECT g.media_id, g.run_date, g.row_count, g.file_count, g.row_count - d.distinct_rows AS identical_rows
FROM g JOIN d ON g.media_id IS NOT DISTINCT FROM d.media_id AND g.run_date IS NOT DISTINCT FROM d.run_date
"""

CROSS_MIDNIGHT = f"WITH {SILVER_CTE.strip()} " + """
SELECT run_date, count(*) AS records,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) > run_date) AS late_records,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) < run_date) AS early_records
FROM silver WHERE run_date IS NOT NULL GROUP BY run_date
"""

FIRST_SEEN_DIM = f"WITH {SILVER_CTE.strip()} " + """
SELECT media_id, 'Media ' || media_id AS media_name, 'video_api' AS source_system,
       min(ingested_at) AS created_at, max(ingested_at) AS updated_at
FROM silver GROUP BY media_id
"""

_BAD_VALUE = " OR ".join(
    [f"(response_json.{m} IS NOT NULL AND ({_count('response_json.' + m)}) IS NULL)" for m in ("load_count", "play_count", "visitors")]
    + [f"(response_json.{m} IS NOT NULL AND ({_double('response_json.' + m)}) IS NULL)" for m in ("play_rate", "hours_watched", "engagement")]
)

QUARANTINE = f"""
WITH q AS (
  SELECT source_file, media_id, list_filter([
      CASE WHEN media_id IS NULL THEN 'unreadable' END,
      CASE WHEN media_id IS NOT NULL AND response_json IS NULL THEN 'no_body' END,
      CASE WHEN media_id IS NOT NULL AND ({_BAD_VALUE}) THEN 'bad_value' END,
      CASE WHEN media_id IS NOT NULL AND {_ymd("regexp_extract(source_file, 'run_date=([0-9-]*)', 1)")} IS NULL THEN 'no_run_date' END,
      CASE WHEN media_id IS NOT NULL AND {_instant('ingested_at')} IS NULL THEN 'bad_time' END,
      CASE WHEN media_id IS NOT NULL AND status_code IS DISTINCT FROM 200 THEN 'not_200' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_media_stats
)
SELECT source_file, media_id, list_sort(reasons) AS reasons FROM q WHERE len(reasons) > 0
"""


STALE_TRACKED = f"WITH {SILVER_CTE.strip()} " + """,
last AS (SELECT media_id, max(run_date) AS last_run_date FROM silver
         WHERE media_id IS NOT NULL AND run_date IS NOT NULL GROUP BY media_id),
newest AS (SELECT max(last_run_date) AS d FROM last),
ids AS (SELECT DISTINCT media_id FROM tracked_media WHERE media_id IS NOT NULL AND media_id <> '')
SELECT i.media_id, l.last_run_date
FROM ids i LEFT JOIN last l USING (media_id), newest n
WHERE l.last_run_date IS NULL OR l.last_run_date <= n.d - 7
"""

UNTRACKED_MEDIA = f"""
SELECT media_id, count(*) AS records,
       min({_ymd("regexp_extract(source_file, 'run_date=([0-9-]*)', 1)")}) AS first_run_date,
       max({_ymd("regexp_extract(source_file, 'run_date=([0-9-]*)', 1)")}) AS last_run_date
FROM bronze_media_stats b
WHERE media_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tracked_media t WHERE t.media_id = b.media_id)
GROUP BY media_id
"""

LAYER_COUNTS = FACT_CTE + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM bronze_media_stats) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'dim_media', (SELECT count(*) FROM dim_media)
UNION ALL SELECT 'dim_visitor', 1
UNION ALL SELECT 'fact', (SELECT count(*) FROM fact)
"""

REGISTERED_TABLES = FACT_CTE + """
SELECT 'dim_media' AS table_name, (SELECT count(*) FROM dim_media) AS row_count, 5 AS column_count
UNION ALL SELECT 'dim_visitor', 1, 6
UNION ALL SELECT 'fact_media_engagement', (SELECT count(*) FROM fact), 12
"""

RUNBOOK_COUNTS = FACT_CTE + """
SELECT 'rows_by_date' AS query_name, (SELECT count(DISTINCT coalesce(CAST(engagement_date AS VARCHAR), '~')) FROM fact) AS row_count
UNION ALL SELECT 'dim_media', (SELECT count(*) FROM dim_media)
UNION ALL SELECT 'dim_visitor', 1
UNION ALL SELECT 'fact_listing', (SELECT count(*) FROM fact)
UNION ALL SELECT 'star_join', (SELECT count(*) FROM fact f JOIN dim_media d ON f.media_id = d.media_id)
"""

DEFAULT_VISITOR = "SELECT CAST(1 AS BIGINT) AS matches, CAST(1 AS BIGINT) AS total_rows, true AS is_valid"

FILE_INVENTORY = """
WITH per_file AS (SELECT source_file, count(*) AS records, count(media_id) AS readable
                  FROM bronze_media_stats GROUP BY source_file)
SELECT regexp_extract(source_file, 'run_date=([0-9-]*)', 1) AS run_date_string, count(*) AS files,
       sum(records) AS records, sum(readable) AS readable_records,
       count(*) FILTER (WHERE ends_with(source_file, '/data.json')) AS document_files,
       count(*) FILTER (WHERE NOT ends_with(source_file, '/data.json')) AS lines_files
FROM per_file GROUP BY 1
"""

TRACKED_ID_ISSUES = """
WITH e AS (SELECT list_name, media_id, count(*) AS entries FROM tracked_media GROUP BY list_name, media_id)
SELECT list_name, media_id, entries, 'null_id' AS issue FROM e WHERE media_id IS NULL
UNION ALL SELECT list_name, media_id, entries, 'empty_id' FROM e WHERE media_id = ''
UNION ALL SELECT list_name, media_id, entries, 'padded' FROM e
  WHERE media_id <> regexp_replace(media_id, '^\\s+|\\s+$', '', 'g')
UNION ALL SELECT list_name, media_id, entries, 'upper_case' FROM e WHERE media_id <> lower(media_id)
UNION ALL SELECT list_name, media_id, entries, 'listed_twice' FROM e WHERE entries > 1
"""

# A fetch batch: distinct requests with the UTC run date of their run.
REQUESTS_CTE = f"""
WITH runs AS (
  SELECT run_id, job_name, list_name, {_instant('started_at')} AS started_at FROM ingestion_runs
),
reqs AS (
  SELECT DISTINCT a.*, CAST(r.started_at AS DATE) AS run_date, {_instant('a.fetched_at')} AS fetched_ts,
         coalesce(a.status_code = 200, false) AS ok
  FROM api_responses a LEFT JOIN runs r USING (run_id)
)
"""

REJECTED_REQUESTS = REQUESTS_CTE + """
SELECT request_id, run_id, media_id, status_code, response_text, error FROM reqs WHERE NOT ok
"""

STATUS_SUMMARY = REQUESTS_CTE + """
SELECT run_date, status_code, count(DISTINCT request_id) AS requests, count(DISTINCT media_id) AS media,
       count(DISTINCT run_id) AS runs
FROM reqs GROUP BY run_date, status_code
"""

RUN_DURATIONS = REQUESTS_CTE + """
SELECT r.run_id, r.list_name, r.started_at, CAST(count(q.request_id) AS BIGINT) AS requests,
       CAST(epoch_us(max(q.fetched_ts)) - epoch_us(r.started_at) AS DOUBLE) / 1e6 AS duration_seconds
FROM runs r LEFT JOIN reqs q USING (run_id)
GROUP BY r.run_id, r.list_name, r.started_at
"""

REPEATED_FAILURES = REQUESTS_CTE + """
SELECT media_id, count(DISTINCT run_date) AS failed_days, count(*) AS failed_requests,
       arg_max(fetched_ts, (fetched_ts, request_id)) AS last_failed_at,
       arg_max_null(status_code, (fetched_ts, request_id)) AS last_status
FROM reqs WHERE NOT ok GROUP BY media_id HAVING count(DISTINCT run_date) >= 3
"""

SUCCESS_LOG = REQUESTS_CTE + """
SELECT r.run_id, r.job_name, 'success' AS status, CAST(r.started_at AS DATE) AS run_date, r.started_at,
       max(q.fetched_ts) AS completed_at,
       coalesce(list_sort(list(q.media_id) FILTER (WHERE q.media_id IS NOT NULL)), []) AS media_ids,
       coalesce(list_sort(list(DISTINCT 'run_date=' || strftime(q.run_date, '%Y-%m-%d') || '/media_id=' || q.media_id)
                FILTER (WHERE q.ok)), []) AS files_written,
       CAST(count(DISTINCT q.media_id) FILTER (WHERE q.ok) AS INTEGER) AS file_count
FROM runs r LEFT JOIN reqs q USING (run_id)
GROUP BY r.run_id, r.job_name, r.started_at
HAVING count(*) FILTER (WHERE q.request_id IS NOT NULL AND NOT q.ok) = 0
"""

FAILURE_LOG = REQUESTS_CTE + """
SELECT r.run_id, r.job_name, 'failed' AS status, CAST(r.started_at AS DATE) AS run_date, r.started_at,
       min(q.fetched_ts) FILTER (WHERE NOT q.ok) AS failed_at,
       arg_min_null(q.media_id, (q.fetched_ts, q.request_id)) FILTER (WHERE NOT q.ok AND q.fetched_ts IS NOT NULL) AS first_failed_media,
       arg_min_null(q.status_code, (q.fetched_ts, q.request_id)) FILTER (WHERE NOT q.ok AND q.fetched_ts IS NOT NULL) AS first_failed_status,
       count(*) FILTER (WHERE NOT q.ok) AS failed_requests,
       coalesce(list_sort(list(DISTINCT 'run_date=' || strftime(q.run_date, '%Y-%m-%d') || '/media_id=' || q.media_id)
                FILTER (WHERE q.ok)), []) AS files_written,
       CAST(count(DISTINCT q.media_id) FILTER (WHERE q.ok) AS INTEGER) AS file_count
FROM runs r JOIN reqs q USING (run_id)
GROUP BY r.run_id, r.job_name, r.started_at
HAVING count(*) FILTER (WHERE NOT q.ok) > 0
"""

LANDED_WINNERS = REQUESTS_CTE + """
SELECT run_date, media_id, request_id, endpoint, status_code, fetched_at AS ingested_at, response_text
FROM (SELECT *, row_number() OVER (PARTITION BY run_date, media_id ORDER BY fetched_ts DESC, request_id DESC) AS rn
      FROM reqs WHERE ok AND run_date IS NOT NULL)
WHERE rn = 1
"""

RUN_STAMPS = f"""
SELECT run_id, {_instant('started_at')} AS started_at, CAST({_instant('started_at')} AS DATE) AS run_date,
       strftime({_instant('started_at')}, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS started_at_text
FROM ingestion_runs
"""

FETCH_TIMES = f"""
SELECT ingested_at, {_instant('ingested_at')} AS ingested_at_ts, CAST({_instant('ingested_at')} AS DATE) AS ingested_date
FROM (SELECT DISTINCT ingested_at FROM bronze_media_stats)
"""

PATH_RUN_DATES = f"""
SELECT source_file, regexp_extract(source_file, 'run_date=([0-9-]*)', 1) AS run_date_string,
       {_ymd("regexp_extract(source_file, 'run_date=([0-9-]*)', 1)")} AS run_date
FROM (SELECT DISTINCT source_file FROM bronze_media_stats)
"""

MEDIA_NAMES = "SELECT media_id, 'Media ' || media_id AS media_name FROM (SELECT DISTINCT media_id FROM tracked_media)"

LOGS_CTE = """
WITH logs AS (SELECT DISTINCT ON (log_path) *,
                     CASE WHEN contains(log_path, 'list=') THEN regexp_extract(log_path, 'list=([^/]*)', 1) END AS list_name,
                     try_cast(run_date AS DATE) AS d
              FROM run_logs)
"""

LIST_HEALTH = LOGS_CTE + """,
days AS (SELECT list_name, d, bool_or(status = 'success') AS ok, bool_or(status = 'failed') AS bad
         FROM logs GROUP BY list_name, d)
SELECT list_name,
       count(*) FILTER (WHERE ok AND d IS NOT NULL) AS success_days,
       count(*) FILTER (WHERE bad AND NOT ok AND d IS NOT NULL) AS failed_days,
       max(d) FILTER (WHERE bad) AS last_failed_date
FROM days GROUP BY list_name
"""

INGESTION_STATE = LOGS_CTE + f"""
SELECT max(d) AS last_successful_run, 'active' AS status,
       max({_instant('completed_at')}) FILTER (WHERE d = (SELECT max(d) FROM logs WHERE status = 'success')) AS updated_at
FROM logs WHERE status = 'success'
"""

RESUME_LIST = LOGS_CTE + """,
stopped AS (SELECT d AS run_date, list_name FROM logs GROUP BY d, list_name
            HAVING bool_or(status = 'failed') AND NOT bool_or(status = 'success')),
written AS (SELECT d AS run_date, list_name, unnest(files_written_before_failure) AS key FROM logs WHERE status = 'failed'),
entries AS (SELECT list_name, media_id, min(added_at) AS added_at FROM tracked_media
            WHERE media_id IS NOT NULL AND media_id <> '' GROUP BY list_name, media_id)
SELECT DISTINCT s.run_date, s.list_name, e.media_id
FROM stopped s JOIN entries e USING (list_name)
WHERE e.added_at < timezone('UTC', CAST(s.run_date + 1 AS TIMESTAMP))
  AND NOT EXISTS (SELECT 1 FROM written w WHERE w.run_date = s.run_date AND w.list_name = s.list_name
                  AND w.key = 'bronze/media_stats/run_date=' || strftime(s.run_date, '%Y-%m-%d') || '/media_id=' || e.media_id || '/data.json')
"""

MISSING_LOGGED_FILES = LOGS_CTE + """,
keys AS (SELECT DISTINCT log_path, d AS run_date, unnest(CASE WHEN status = 'success' THEN files_written
                                                 WHEN status = 'failed' THEN files_written_before_failure END) AS file_key
         FROM logs)
SELECT k.log_path, k.run_date, k.file_key FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM bronze_media_stats b WHERE b.media_id IS NOT NULL AND ends_with(b.source_file, '/' || k.file_key))
"""

MEDIA_TO_FETCH = """
SELECT DISTINCT media_id FROM tracked_media WHERE media_id IS NOT NULL AND media_id <> ''
"""

LIST_ENGAGEMENT = FACT_CTE + """,
members AS (SELECT DISTINCT list_name, media_id FROM tracked_media WHERE media_id IS NOT NULL)
SELECT m.list_name, f.engagement_date, count(*) AS media_count,
       CAST(sum(CAST(f.load_count AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS load_count,
       CAST(sum(CAST(f.play_count AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS play_count,
       sum(f.hours_watched) AS hours_watched
FROM fact f JOIN members m ON f.media_id = m.media_id
WHERE f.engagement_date IS NOT NULL GROUP BY 1, 2
"""


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {
        "dedup_fact_grain": DEDUP_FACT_GRAIN,
        "join_fact_media": ENGAGEMENT_BY_MEDIA,
        "sort_engagement_report": ENGAGEMENT_BY_MEDIA,
        "build_warehouse": ENGAGEMENT_BY_MEDIA,
        "agg_rows_by_date": ROWS_BY_DATE,
        "sort_rows_by_date": ROWS_BY_DATE,
        "distinct_media": DISTINCT_MEDIA,
        "project_nested_metrics": NESTED_METRICS,
        "project_typed_casts": TYPED_MEASURES,
        "check_daily_completeness": DAILY_COMPLETENESS,
        "check_grain_unique": GRAIN_VIOLATIONS,
        "check_measure_sanity": MEASURE_SANITY,
        "check_play_rate_consistency": PLAY_RATE_DISAGREEMENTS,
        "media_latest_snapshot": LATEST_SNAPSHOT,
        "media_weekly_snapshot": WEEKLY_SNAPSHOT,
        "media_day_over_day": DAY_OVER_DAY,
        "media_day_gaps": DAY_GAPS,
        "approx_play_rate_quantiles": PLAY_RATE_QUANTILES,
        "approx_heavy_media": HEAVY_MEDIA,
        "top_media_by_hours_watched": TOP_BY_HOURS,
        "duplicate_bronze_keys": DUPLICATE_KEYS,
        "cross_midnight_records": CROSS_MIDNIGHT,
        "dim_media_first_seen": FIRST_SEEN_DIM,
        "quarantine_bad_bronze": QUARANTINE,
        "guard_http_status": REJECTED_REQUESTS,
        "fetch_status_summary": STATUS_SUMMARY,
        "run_duration_stats": RUN_DURATIONS,
        "repeatedly_failing_media": REPEATED_FAILURES,
        "agg_run_success_log": SUCCESS_LOG,
        "agg_run_failure_log": FAILURE_LOG,
        "fn_utc_run_stamp": RUN_STAMPS,
        "fn_parse_date_time": FETCH_TIMES,
        "fn_extract_run_date": PATH_RUN_DATES,
        "fn_media_name": MEDIA_NAMES,
        "list_fetch_health": LIST_HEALTH,
        "agg_ingestion_state": INGESTION_STATE,
        "resume_failed_ingestion": RESUME_LIST,
        "reconcile_logs_with_bronze": MISSING_LOGGED_FILES,
        "source_media_list": MEDIA_TO_FETCH,
        "stale_tracked_media": STALE_TRACKED,
        "bronze_file_inventory": FILE_INVENTORY,
        "check_tracked_media_ids": TRACKED_ID_ISSUES,
        "agg_layer_counts": LAYER_COUNTS,
        "register_warehouse_catalog": REGISTERED_TABLES,
        "catalog_external_tables": REGISTERED_TABLES,
        "run_runbook_checks": RUNBOOK_COUNTS,
        "check_default_visitor": DEFAULT_VISITOR,
        "untracked_bronze_media": UNTRACKED_MEDIA,
        "list_engagement_by_date": LIST_ENGAGEMENT,
    }

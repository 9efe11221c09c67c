"""Jobs that keep what reports have shown: measures of the daily fact and names of media, with their periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import history
from reelhouse.plans.oracles import SILVER_CTE
from reelhouse.plans.warehouse import bronze_records, silver_of
from reelhouse.config import Settings
from reelhouse.sources.tables import new_run_folder, use_utc

# At each instant a media's day shows the best record of those known by then.
FACT_HISTORY_SQL = f"""WITH {SILVER_CTE.strip()},
known AS (
  SELECT *, row_number() OVER (
      PARTITION BY media_id, run_date, ingested_at
      ORDER BY source_file DESC NULLS LAST, load_count DESC NULLS LAST, play_count DESC NULLS LAST, visitors DESC NULLS LAST,
               play_rate DESC NULLS LAST, hours_watched DESC NULLS LAST, engagement DESC NULLS LAST) AS rn
  FROM silver WHERE media_id IS NOT NULL AND run_date IS NOT NULL AND ingested_at IS NOT NULL
),
shown AS (
  SELECT media_id, run_date, ingested_at, row(load_count, play_count, play_rate, hours_watched, engagement, visitors) AS m
  FROM known WHERE rn = 1
),
compared AS (
  SELECT *, lag(m) OVER w AS before, row_number() OVER w AS n FROM shown WINDOW w AS (PARTITION BY media_id, run_date ORDER BY ingested_at)
)
SELECT media_id, run_date AS engagement_date, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY media_id, run_date ORDER BY ingested_at) AS valid_to,
       m[1] AS load_count, m[2] AS play_count, m[3] AS play_rate, m[4] AS hours_watched, m[5] AS engagement, m[6] AS visitor_count
FROM compared WHERE n = 1 OR m IS DISTINCT FROM before
"""


def build_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every value the daily fact has shown, to explain or reproduce an earlier report."""
    use_utc(spark)
    path = f"{new_run_folder(spark, 'history')}/fact_history"
    history.fact_history(silver_of(spark, tables_dir, Settings().resolve(spark))).write.parquet(path)
    return spark.read.parquet(path)


def build_media_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the titles each media has carried, so that reports can show real and then-current names."""
    use_utc(spark)
    path = f"{new_run_folder(spark, 'history')}/media_names"
    history.media_name_history(bronze_records(spark, tables_dir), Settings().name_prefix).write.parquet(path)
    return spark.read.parquet(path)

"""Keeping the media dimension up to date member by member.

The full refresh stamps every row as new.  Here a member keeps its created_at,
and updated_at moves only when its name or source does.  The dimension is stored
in folders by a hash of the media id.  An upsert rewrites only the folders that
hold new or changed members, so a day without changes writes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators.gold import build_dim_media, merged_members
from reelhouse.plans.warehouse import bronze_records
from reelhouse.operators.silver import build_silver
from reelhouse.schemas import DIM_MEDIA
from reelhouse.sources.lease import lease
from reelhouse.sources.swap import finish_swaps, swap_in
from reelhouse.sources.tables import new_run_folder, path_exists, use_utc

FOLDERS = 64

# The dimension after one upsert a month: members are created at the end of the month that first saw them.
MEMBERS_BY_MONTH_SQL = """
WITH dated AS (
  SELECT media_id, try_cast(regexp_extract(source_file, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS DATE) AS run_date
  FROM bronze_media_stats
), months AS (
  SELECT media_id, date_trunc('month', coalesce(run_date, (SELECT max(run_date) FROM dated))) AS month FROM dated
)
SELECT media_id, 'Media ' || media_id AS media_name, 'video_api' AS source_system,
       CAST(min(month) + INTERVAL 1 MONTH AS TIMESTAMP) AS created_at, CAST(min(month) + INTERVAL 1 MONTH AS TIMESTAMP) AS updated_at
FROM months GROUP BY media_id
"""


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension; no rows before the first upsert."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], DIM_MEDIA)
    return spark.read.schema(DIM_MEDIA).option("recursiveFileLookup", "true").parquet(path)


def upsert_dim_media(spark: SparkSession, silver: DataFrame, path: str, settings: Settings) -> list[int]:
    """Add the media of silver to the dimension at `path`; returns the numbers of the folders that were rewritten.

    Members that silver does not mention stay as they are.
    """
    staging = f"{path}_staging"
    folder = F.pmod(F.xxhash64("media_id"), F.lit(FOLDERS)).cast("int")

    def swap(staged: DataFrame) -> None:
        held.check()
        # One write task and file a folder.
        dealt = staged.repartition(FOLDERS, "folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        dealt.partitionBy("folder").parquet(path)

    with lease(spark, f"{path}_lease") as held:
        finish_swaps(spark, staging, swap)
        members = merged_members(read_members(spark, path), build_dim_media(silver, settings)).withColumn("folder", folder).persist()
        changed = [r[0] for r in members.filter("changed").select("folder").distinct().collect()]
        if changed:
            swap_in(spark, members.filter(F.col("folder").isin(changed)).drop("changed"), staging, swap)
        members.unpersist()
    return sorted(changed)


def maintain_dim_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after one upsert for each month of bronze, in order; records without a run date come with the last month."""
    use_utc(spark)
    path = f"{new_run_folder(spark, 'members')}/dim_media"
    silver = build_silver(bronze_records(spark, tables_dir), F.lit(None).cast("timestamp")).select("media_id", "run_date")
    month = F.trunc("run_date", "month")
    # As many as the history has months.
    months = sorted(r[0] for r in silver.select(month).distinct().collect() if r[0])
    for start in months:
        own = month == F.lit(start)
        clock = datetime(start.year, start.month, 1, tzinfo=timezone.utc) + timedelta(days=32)
        settings = Settings(clock=clock.replace(day=1))
        upsert_dim_media(spark, silver.filter(own | month.isNull() if start == months[-1] else own), path, settings)
    return read_members(spark, path)

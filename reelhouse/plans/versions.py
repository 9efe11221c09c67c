"""Versions of the gold tables: list them, and put an earlier one back after a bad refresh.

    python -m reelhouse.plans.versions --database media_warehouse [--restore 12]
"""

from __future__ import annotations

import argparse
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelhouse.config import Settings
from reelhouse.plans.ingestion import ingest_media_stats
from reelhouse.plans.warehouse import bronze_records, refresh_warehouse
from reelhouse.sources import catalog
from reelhouse.sources.tables import new_run_folder, use_utc


def restore_gold_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold before and after a landing batch, put the first version back and list what the catalog then holds.

    The versions are counted from 1, so each run has a database of its own.
    """
    use_utc(spark)
    settings = Settings().resolve(spark)
    settings = replace(settings, database=f"{settings.database}_{uuid.uuid4().hex[:12]}")
    root = new_run_folder(spark, "versions")
    refresh_warehouse(spark, bronze_records(spark, tables_dir), f"{root}/before", settings)
    refresh_warehouse(spark, ingest_media_stats(spark, tables_dir), f"{root}/after", settings)
    catalog.restore_gold(spark, settings.database, 1)
    return catalog.version_summary(spark, settings.database)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse.plans.versions", description=__doc__.split("\n\n")[0])
    parser.add_argument("--database", default=Settings().database)
    parser.add_argument("--restore", type=int, help="number of the version that readers shall see again")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelhouse versions").getOrCreate()
    if args.restore is not None:
        catalog.restore_gold(spark, args.database, args.restore)
    catalog.version_summary(spark, args.database).orderBy("version", "table_name").show(1000, truncate=False)


if __name__ == "__main__":
    main()

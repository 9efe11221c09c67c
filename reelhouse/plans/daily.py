"""The daily job: fetch every listed media, land the answers, refresh the warehouse.

    API_TOKEN=... python -m reelhouse.plans.daily --lake hdfs:///lake \\
        --config hdfs:///config/media_ids.json --url "https://api.example/medias/{media_id}/stats.json"

Requests that fail are sent again in rounds.  What was accepted lands, is logged
and reaches the reports in any case; the job then fails if some media never
answered with status 200, so that a scheduler notices.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.config import Settings
from reelhouse.plans import retry
from reelhouse.plans.ingestion import ingest_batch
from reelhouse.plans.warehouse import refresh_warehouse
from reelhouse.sources.bronze import scan_bronze
from reelhouse.sources.http import Transport, fetch_media_stats, with_request_ids
from reelhouse.sources.media_list import ids_from_config, ids_to_fetch
from reelhouse.sources.tables import use_utc

RUN = "run_id bigint, job_name string, list_name string, started_at string"


def run_daily(
    spark: SparkSession,
    listed: DataFrame,
    lake_root: str,
    url_template: str,
    token: str,
    settings: Settings | None = None,
    list_name: str = "main",
    transport: Transport | None = None,
    max_rounds: int = 3,
    backoff_seconds: float = 1.0,
) -> dict[str, int]:
    """Fetch the listed media (column media_id) and refresh the warehouse; returns the rows of each layer.

    The answers land beside what bronze holds already, records of other stores
    included (`bring_in`), and silver and gold are rebuilt from all its files.
    Other columns of `listed` are handed to the transport.
    The run is named by its clock, so a rerun with the same clock replaces its
    own log.  Each refresh writes a folder of its own and the tables are pointed
    to it once it is whole.  A batch that landed nothing leaves them as they are.
    Raises IngestionFailed at the end if any media stayed without an answer.
    """
    use_utc(spark)
    settings = (settings or Settings()).resolve(spark)
    run_id = int(settings.clock.timestamp() * 1_000_000)
    run = spark.createDataFrame([(run_id, "media_stats_ingestion", list_name, settings.clock.isoformat())], RUN)

    staging = f"{lake_root}/_staging/answers/run={run_id}"
    pending = ids_to_fetch(listed) if listed.columns == ["media_id"] else listed.dropDuplicates(["media_id"]).filter("media_id != ''")
    extra = tuple(c for c in pending.columns if c != "media_id")
    rounds = retry.answer_rounds(
        spark,
        pending,
        lambda rest, _: fetch_media_stats(rest, url_template, token, transport=transport, carry=extra, keep_in=f"{staging}/chunks"),
        staging,
        max_rounds,
        backoff_seconds,
    )
    answers = with_request_ids(retry.last_answers(rounds).drop(*extra), run_id)
    result = ingest_batch(spark, answers, run, None, lake_root, settings)

    counts: dict[str, int] = {}
    if result.run_dates:
        bronze = scan_bronze(spark, result.bronze_root)
        counts = refresh_warehouse(spark, bronze, f"{lake_root}/warehouse/run={run_id}", settings)
    result.raise_if_failed()
    return counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse.plans.daily", description=__doc__.split("\n\n")[0])
    parser.add_argument("--lake", required=True, help="folder of bronze, logs, state and warehouse, shared by the cluster")
    parser.add_argument("--config", required=True, help='JSON document {"media_ids": [...]}')
    parser.add_argument("--url", required=True, help="address of one media's statistics, with {media_id} in it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelhouse daily").getOrCreate()
    counts = run_daily(spark, ids_from_config(spark, args.config), args.lake, args.url, os.environ["API_TOKEN"])
    for layer, rows in counts.items():
        print(f"{layer}: {rows} rows")


if __name__ == "__main__":
    main()

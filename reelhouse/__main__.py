"""Run one job from the command line.

    python -m reelhouse warehouse.build_warehouse --tables /data/tables [--out /data/out/report]

The job is `<module>.<function>` of reelhouse.plans, taking (spark, tables_dir).
Without --out the first rows are printed; with it the result is written as
Parquet.  The session comes from the usual spark-submit or SparkSession
settings (set spark.checkpoint.dir to a shared folder).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from reelhouse.config import CLOCK_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plans module and function, e.g. warehouse.build_warehouse")
    parser.add_argument("--tables", required=True, help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--clock", help="ISO-8601 instant stamped into every audit column of the run")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"reelhouse.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"reelhouse {args.job}").getOrCreate()
    if args.clock:
        spark.conf.set(CLOCK_CONF, args.clock)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

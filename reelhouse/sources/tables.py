"""Source tables and the job's working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Run dates are UTC dates: pin the session time zone before any date is derived."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job output.

    The session's checkpoint directory (spark.checkpoint.dir).  There is no
    other choice: a folder of one machine would lose what other machines write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/reelhouse/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))

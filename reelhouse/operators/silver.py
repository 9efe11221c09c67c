"""Bronze envelopes to typed silver rows.

One row out per row in: no filter and no dedup, so silver can be compared with
bronze by count.  The whole layer is a single projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.values import (
    parse_count,
    parse_decimal,
    parse_instant,
    parse_status,
    run_date_from_text,
    run_date_text,
)
from reelhouse.schemas import COUNT_FIELDS, MEASURE_FIELDS


def typed_measure(name: str) -> Column:
    """The typed value of one measure leaf of response_json."""
    leaf = F.col("response_json")[name]
    return (parse_count(leaf) if name in COUNT_FIELDS else parse_decimal(leaf)).alias(name)


def typed_measures(bronze: DataFrame) -> DataFrame:
    """media_id, source_file and the six measures typed; NULL where a value does not convert."""
    return bronze.select(
        F.col("media_id").cast("string").alias("media_id"),
        F.col("source_file"),
        typed_measure("load_count"),
        typed_measure("play_count"),
        typed_measure("play_rate"),
        typed_measure("hours_watched"),
        typed_measure("engagement"),
        typed_measure("visitors"),
    )


def _status(bronze: DataFrame) -> Column:
    if isinstance(bronze.schema["status_code"].dataType, T.StringType):
        return parse_status("status_code")
    return F.col("status_code").cast("int")


def build_silver(bronze: DataFrame, clock: Column) -> DataFrame:
    """Flatten, type and add lineage to bronze rows (which carry source_file)."""
    run_text = run_date_text("source_file")
    return bronze.select(
        F.col("media_id").cast("string").alias("media_id"),
        *[typed_measure(name) for name in MEASURE_FIELDS],
        _status(bronze).alias("status_code"),
        parse_instant("ingested_at").alias("ingested_at"),
        F.col("source_file"),
        run_text.alias("run_date_string"),
        run_date_from_text(run_text).alias("run_date"),
        clock.alias("processed_at"),
    )

"""What was shown when: spans of time over which a value stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.json_text import top_level_string
from reelhouse.functions.values import media_name, parse_instant
from reelhouse.operators.gold import FACT_MEASURES, SURVIVOR_ORDER


def _changes(states: DataFrame, by: list[Column | str], value: Column) -> DataFrame:
    """The states that differ from the one before them, and the first of each group; NULL equals NULL."""
    order = Window.partitionBy(*by).orderBy("valid_from")
    marked = states.withColumn("changed", F.row_number().over(order).eqNullSafe(1) | ~value.eqNullSafe(F.lag(value).over(order)))
    return marked.filter("changed").drop("changed")


def unbroken_spans(states: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """keys, valid_from, valid_to and values: one row for each longest span in which all values stay the same.

    states holds one row per key and instant (valid_from) at which the values
    were observed.  valid_to is the start of the next span, NULL for the last.

    Repeats within a day are dropped first, day by day, so that a key observed
    all the time is shared out over many tasks, and only its changes meet.
    """
    value = F.struct(*values)
    by_day = _changes(states, [*keys, F.to_date("valid_from")], value)
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return _changes(by_day, keys, value).select(*keys, "valid_from", following.alias("valid_to"), *values)


def fact_history(silver: DataFrame) -> DataFrame:
    """Every set of measures that the daily fact has shown, with the time it was shown.

    A record is known from its ingestion on, and the latest one wins, so what a
    media's day shows changes only when a record of that day arrives.  Records
    without a media, a run date or a readable ingestion time are left out.
    """
    known = silver.filter("media_id IS NOT NULL AND run_date IS NOT NULL AND ingested_at IS NOT NULL")
    best = F.max(F.struct(*SURVIVOR_ORDER[1:])).alias("best")
    shown = known.groupBy("media_id", "run_date", "ingested_at").agg(best)
    measures = [F.col(f"best.{'visitors' if m == 'visitor_count' else m}").alias(m) for m in FACT_MEASURES]
    states = shown.select("media_id", F.col("run_date").alias("engagement_date"), F.col("ingested_at").alias("valid_from"), *measures)
    return unbroken_spans(states, ["media_id", "engagement_date"], FACT_MEASURES)


def fact_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The measures that the daily fact showed at an instant."""
    return history.filter((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).drop(
        "valid_from", "valid_to"
    )


def media_name_history(bronze: DataFrame, prefix: str) -> DataFrame:
    """The names each media has carried: the title in its API bodies, before the first of them prefix and id.

    A title holds until another one comes; bodies without one change nothing.
    Of several titles at one instant the greatest counts.
    """
    seen = bronze.select(F.col("media_id").cast("string").alias("media_id"), parse_instant("ingested_at").alias("valid_from"), "response_text")
    seen = seen.filter("media_id IS NOT NULL AND valid_from IS NOT NULL")
    title = top_level_string("response_text", "name")
    # White space of all scripts, not of ASCII alone.
    titles = seen.select("media_id", "valid_from", F.lit(True).alias("given"), title.alias("name")).filter(F.col("name").rlike(r"(?U)\S"))
    firsts = seen.groupBy("media_id").agg(F.min("valid_from").alias("valid_from")).select(
        "media_id", "valid_from", F.lit(False).alias("given"), media_name("media_id", prefix).alias("name")
    )
    states = titles.unionByName(firsts).groupBy("media_id", "valid_from").agg(F.max(F.struct("given", "name"))["name"].alias("media_name"))
    return unbroken_spans(states, ["media_id"], ["media_name"]).select("media_id", "media_name", "valid_from", "valid_to")

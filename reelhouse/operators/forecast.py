"""Per-media models of the daily snapshots: a trend forecast and a robust anomaly flag.

Both fit one small model per media with window aggregates partitioned by
media: the fact is shuffled once by media id, every statistic of a media is
computed inside its partition (which holds one row per date), and no media's
history is collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scale factor that turns the median absolute deviation into a standard deviation
# for normally distributed data.
MAD_TO_SIGMA = 1.4826
# The same for the mean absolute deviation.
MEAN_TO_SIGMA = 1.2533


def _dated(fact: DataFrame, measure: str) -> DataFrame:
    return fact.filter(
        F.col("media_id").isNotNull() & F.col("engagement_date").isNotNull() & F.col(measure).isNotNull()
    )


def forecast_loads(fact: DataFrame, horizon: int = 7) -> DataFrame:
    """Linear-trend forecast of load_count for the `horizon` dates after the newest in the data.

    The line is fitted by least squares to all snapshots of the media (x = days
    since its first); a media with one snapshot keeps its value.  The interval
    is +-1.96 residual standard deviations; forecasts are clipped at zero.
    """
    by_media = Window.partitionBy("media_id")
    hist = (
        _dated(fact, "load_count")
        .select("media_id", "engagement_date", F.col("load_count").cast("double").alias("y"))
        .withColumn("x0", F.min("engagement_date").over(by_media))
        .withColumn("x", F.datediff("engagement_date", "x0").cast("double"))
    )
    n = F.count(F.lit(1)).over(by_media)
    sx, sy = F.sum("x").over(by_media), F.sum("y").over(by_media)
    sxy, sxx = F.sum(F.col("x") * F.col("y")).over(by_media), F.sum(F.col("x") * F.col("x")).over(by_media)
    fitted = hist.select("*", n.alias("n"), sx.alias("sx"), sy.alias("sy"), sxy.alias("sxy"), sxx.alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = fitted.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    resid2 = F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)
    model = (
        fitted.groupBy("media_id")
        .agg(
            F.first("x0").alias("x0"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.first("n").alias("n"),
            F.sum(resid2).alias("sse"),
        )
        .withColumn("sigma", F.sqrt(F.col("sse") / F.greatest(F.col("n") - 2, F.lit(1))))
    )
    newest = _dated(fact, "load_count").agg(F.max("engagement_date")).scalar()
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    date = F.date_add(newest, F.col("horizon"))
    point = F.col("intercept") + F.col("slope") * F.datediff(date, "x0").cast("double")
    return steps.select(
        "media_id",
        date.alias("forecast_date"),
        "horizon",
        F.greatest(point, F.lit(0.0)).alias("forecast_loads"),
        F.greatest(point - 1.96 * F.col("sigma"), F.lit(0.0)).alias("lower_loads"),
        (point + 1.96 * F.col("sigma")).alias("upper_loads"),
        F.col("n").alias("history_points"),
    )


def anomalous_days(fact: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Media-days whose loads or plays are far from that media's median, in robust z units.

    A media's normal pattern is the median and the median absolute deviation
    (MAD) of its daily values; a day is flagged when
    |value - median| / (1.4826 * MAD) exceeds the threshold.  Where more than
    half of the days are equal the MAD is zero; the scale is then the mean
    deviation, and at least the scatter of a count of that size.  Both measures
    are unpivoted first, so the whole job is one shuffle by media.
    """
    dated = fact.filter(F.col("media_id").isNotNull() & F.col("engagement_date").isNotNull())
    long = dated.select(
        "media_id",
        "engagement_date",
        F.explode(
            F.array(
                F.struct(F.lit("load_count").alias("measure"), F.col("load_count").cast("double").alias("v")),
                F.struct(F.lit("play_count").alias("measure"), F.col("play_count").cast("double").alias("v")),
            )
        ).alias("m"),
    ).select("media_id", "engagement_date", "m.measure", "m.v").filter(F.col("v").isNotNull())
    w = Window.partitionBy("media_id", "measure")
    scored = (
        long.withColumn("median", F.percentile_approx("v", 0.5, 10000).over(w))
        .withColumn("dev", F.abs(F.col("v") - F.col("median")))
        .withColumn("mad", F.percentile_approx("dev", 0.5, 10000).over(w))
        .withColumn("flat", F.greatest(MEAN_TO_SIGMA * F.avg("dev").over(w), F.sqrt(F.abs("median")), F.lit(1.0)))
        .withColumn("scale", F.when(F.col("mad") > 0, MAD_TO_SIGMA * F.col("mad")).otherwise(F.col("flat")))
        .withColumn("robust_z", (F.col("v") - F.col("median")) / F.col("scale"))
    )
    return scored.filter(F.abs(F.col("robust_z")) > threshold).select(
        "media_id",
        "engagement_date",
        "measure",
        F.col("v").alias("value"),
        F.col("median").alias("typical_value"),
        "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def backtest_forecast(fact: DataFrame, horizon: int = 7) -> DataFrame:
    """Held-out check of forecast_loads: fit on all but the last `horizon` days of the data, score those.

    One row per media with held-out snapshots: the points used for the fit,
    the held-out points matched to a forecast date, the mean absolute error
    and the share of held-out loads inside the forecast band.
    """
    dated = _dated(fact, "load_count")
    cut = F.date_sub(dated.agg(F.max("engagement_date")).scalar(), horizon)
    train = dated.filter(F.col("engagement_date") <= cut)
    held = dated.filter(F.col("engagement_date") > cut).select(
        "media_id", F.col("engagement_date").alias("forecast_date"), F.col("load_count").cast("double").alias("actual")
    )
    scored = forecast_loads(train, horizon).join(held, ["media_id", "forecast_date"])
    inside = (F.col("actual") >= F.col("lower_loads")) & (F.col("actual") <= F.col("upper_loads"))
    return scored.groupBy("media_id").agg(
        F.first("history_points").alias("fit_points"),
        F.count(F.lit(1)).alias("held_out_points"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_loads"))).alias("mean_abs_error"),
        F.avg(inside.cast("double")).alias("band_coverage"),
    )

"""Multi-level rollups and hourly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def country_device_rollup(cleaned: DataFrame) -> DataFrame:
    """Events, purchases and distinct users over every subset of (country,
    device, date); ``grouping_level`` is the rolled-up bitmask (country 4,
    device 2, date 1).

    Rows are first reduced to one per (country, device, date, user), so the
    cube's eight-fold expansion works on user-days rather than on events.
    """
    pre = cleaned.groupBy("country_code", "device_type", "date", "user_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("event_type") == "purchase").alias("_purchases"),
    )
    cube = pre.cube("country_code", "device_type", "date").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_events").alias("events"),
        F.sum("_purchases").alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )
    return cube.select("country_code", "device_type", "date", "grouping_level", "events", "purchases", "users")


def hour_start(date_col: str = "date", hour_col: str = "hour"):
    return F.timestamp_seconds(
        F.unix_date(F.col(date_col)).cast("long") * 86400 + F.col(hour_col).cast("long") * 3600
    )


def hourly_grid(hourly: DataFrame) -> DataFrame:
    """Complete hourly series per event type from an hourly_event_volume
    frame: every hour between the type's first and last, zero-filled.

    The grid has one row per type and hour of the covered range, however
    many events there are.
    """
    counts = hourly.groupBy("event_type", hour_start().alias("hour_start")).agg(
        F.sum("event_count").alias("event_count")
    )
    bounds = counts.groupBy("event_type").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = bounds.select(
        "event_type", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return grid.join(counts, on=["event_type", "hour_start"], how="left").select(
        "event_type", "hour_start", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")
    )


def hourly_volume_moving_sum(hourly: DataFrame) -> DataFrame:
    """Per type and grid hour: the count and the trailing 24-hour total."""
    g = hourly_grid(hourly)
    w = Window.partitionBy("event_type").orderBy("hour_start").rowsBetween(-23, 0)
    return g.withColumn("trailing_24h", F.sum("event_count").over(w).cast("long"))


def hourly_volume_anomalies(hourly: DataFrame, days: int = 7, min_baseline: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Grid hours whose count is far above the same hour on earlier days.

    On the complete grid the same hour k days back is exactly 24*k rows
    earlier, so ``lag`` picks the baseline without any join.
    """
    g = hourly_grid(hourly)
    w = Window.partitionBy("event_type").orderBy("hour_start")
    base = F.filter(F.array(*(F.lag("event_count", 24 * k).over(w) for k in range(1, days + 1))), lambda x: x.isNotNull())
    s = g.withColumn("_b", base).where(F.size("_b") >= min_baseline)
    n = F.size("_b").cast("double")
    mean = F.aggregate("_b", F.lit(0.0), lambda acc, x: acc + x) / n
    s = s.withColumn("baseline_mean", mean)
    var = F.aggregate(
        "_b", F.lit(0.0), lambda acc, x: acc + (x - F.col("baseline_mean")) * (x - F.col("baseline_mean"))
    ) / n
    s = s.withColumn("baseline_std", F.sqrt(var))
    flag = (F.col("event_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std")) & (
        F.col("event_count") > F.col("baseline_mean")
    )
    return s.select("event_type", "hour_start", "event_count", "baseline_mean", "baseline_std", flag.alias("is_anomaly"))

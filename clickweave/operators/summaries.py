"""The four published summaries of cleaned events, plus shared aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_AMOUNT = 1e15


def exact_sum(x: Column) -> Column:
    """Sum of doubles that does not depend on partitioning: summed as
    decimal(38, 9) and returned as double (null when every value is null).
    Amounts too large for that are summed as doubles and added."""
    return total_of(F.sum(decimal_part(x)), F.sum(large_part(x)))


def decimal_part(x: Column) -> Column:
    """``x`` as a decimal whose sums over any number of rows stay exact; null
    for larger amounts."""
    return F.when(F.abs(x) < LARGE_AMOUNT, x.cast("decimal(38,9)"))


def large_part(x: Column) -> Column:
    return F.when(F.abs(x) >= LARGE_AMOUNT, x)


def total_of(decimals: Column, large: Column) -> Column:
    """The total of both parts' sums; null when both are."""
    decimals = decimals.cast("double")
    return F.coalesce(decimals + large, decimals, large)


def is_purchase() -> Column:
    return F.col("event_type") == F.lit("purchase")


def purchase_amount() -> Column:
    """purchase_value on purchase rows, 0.0 on every other row."""
    return F.when(is_purchase(), F.col("purchase_value")).otherwise(F.lit(0.0))


def daily_user_summary(cleaned: DataFrame) -> DataFrame:
    """Per (user_id, date): events with an id, distinct sessions, purchase
    total, first and last event time.  Null users get no row."""
    return (
        cleaned.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(
            F.count("event_id").alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.coalesce(exact_sum(purchase_amount()), F.lit(0.0)).alias("purchase_total"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def hourly_event_volume(cleaned: DataFrame) -> DataFrame:
    """Per (event_type, date, hour): events with an id, distinct users and
    distinct sessions (nulls not counted as values)."""
    return cleaned.groupBy("event_type", "date", "hour").agg(
        F.count("event_id").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def country_device_breakdown(cleaned: DataFrame) -> DataFrame:
    """Per (country_code, device_type, date): events with an id, purchase
    rows and distinct users."""
    return cleaned.groupBy("country_code", "device_type", "date").agg(
        F.count("event_id").alias("event_count"),
        F.count_if(is_purchase()).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )

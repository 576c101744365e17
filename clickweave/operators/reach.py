"""Exact numbers of different users over any days, countries and devices.

Every user gets a number once.  Each day's users are then stored as bitmaps, one
for each country, device and range of numbers.  Bitmaps of several days or
countries are merged by OR, so weeks, months and totals come from the stored days
and never read their events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.ordering import dense_numbers
from clickweave.session import stage

GROUPS = ["country_code", "device_type"]


def number_users(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``user_id`` and ``user_no``, from 1 without gaps, for all users of
    ``events``.  Users in ``known``, an earlier result, keep their numbers."""
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if known is None:
        return dense_numbers(users, [F.col("user_id")], "user_no")
    taken = known.agg(F.max("user_no")).head()[0] or 0
    new = dense_numbers(users.join(known, "user_id", "left_anti"), [F.col("user_id")], "user_no")
    return known.unionByName(new.withColumn("user_no", F.col("user_no") + taken))


def daily_audience(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """``users``, a bitmap, for each date, country, device and ``range_no`` of user
    numbers.  A user counts once before the join, however many events they have."""
    seen = events.where(F.col("user_id").isNotNull()).select("date", *GROUPS, "user_id").distinct()
    return (
        seen.join(numbers, "user_id")
        .groupBy("date", *GROUPS, F.bitmap_bucket_number("user_no").alias("range_no"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_no")).alias("users"))
    )


def period_starts() -> Column:
    """The day, week (from Monday) and month of a date."""
    date = F.col("date")
    starts = {"day": date, "week": F.trunc(date, "week"), "month": F.trunc(date, "month")}
    return F.explode(F.array(*(F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in starts.items())))


def audience_reach(daily: DataFrame) -> DataFrame:
    """Different users per day, week and month by country and device, with
    subtotals, where null stands for all values together.  ``daily`` are the
    bitmaps of :func:`daily_audience`, of one load or of several in a union."""
    periods = daily.select("*", period_starts().alias("p")).select("p.*", *GROUPS, "range_no", "users")
    # Whole periods first, so that subtotals are made of few bitmaps.
    merged = periods.groupBy("period", "period_start", *GROUPS, "range_no").agg(F.bitmap_or_agg("users").alias("users"))
    merged = stage(merged, "period-audience")
    each = None
    for kept in (GROUPS, GROUPS[:1], GROUPS[1:], []):
        groups = [F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in GROUPS]
        total = (
            merged.groupBy("period", "period_start", *kept, "range_no")
            .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
            .groupBy("period", "period_start", *kept)
            .agg(F.sum("n").alias("unique_users"))
            .select("period", "period_start", *groups, "unique_users")
        )
        each = total if each is None else each.unionByName(total)
    return each

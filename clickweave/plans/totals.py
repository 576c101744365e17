"""Summaries kept up to date by adding up deliveries.

Each delivery leaves small totals of its events, one row for each session, user,
kind of event and hour.  Totals of several deliveries are added up, so a late
delivery costs as much as its own events: no stored date is read or written again.
As the deliveries stay apart, every summary can also be had as it was before any of
them, which tells how far published figures have moved.

Events never leave the cleaned table, so totals only grow.  The funnel needs the
order of events and is not among these summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.sessions import durations_of_parts
from clickweave.operators.summaries import decimal_part, is_purchase, large_part, total_of

# Files of a date in one delivery.
DAY_PARTS = 8
GROUP = ("date", "hour", "event_type", "country_code", "device_type", "user_id", "session_id")
TOTALS = """date date, hour smallint, event_type string, country_code string, device_type string, user_id string,
session_id string, events long, with_id long, value decimal(38,9), large_value double, first_ts timestamp, last_ts timestamp"""


def event_totals(events: DataFrame) -> DataFrame:
    """One row of totals for each group of cleaned events."""
    value = F.when(is_purchase(), F.col("purchase_value"))
    return events.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_id").alias("with_id"),
        F.sum(decimal_part(value)).alias("value"),
        F.sum(large_part(value)).alias("large_value"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def _revenue(counted: Column | None = None) -> Column:
    """Purchase values in all rows of totals, or in the ``counted`` ones."""
    parts = [F.col(c) if counted is None else F.when(counted, F.col(c)) for c in ("value", "large_value")]
    return F.coalesce(total_of(*map(F.sum, parts)), F.lit(0.0))


def daily_user_summary(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("user_id").isNotNull()).groupBy("user_id", "date").agg(
        F.sum("with_id").alias("event_count"),
        F.count_distinct("session_id").alias("session_count"),
        _revenue().alias("purchase_total"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )


def hourly_event_volume(totals: DataFrame) -> DataFrame:
    return totals.groupBy("event_type", "date", "hour").agg(
        F.sum("with_id").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def country_device_breakdown(totals: DataFrame) -> DataFrame:
    return totals.groupBy("country_code", "device_type", "date").agg(
        F.sum("with_id").alias("event_count"),
        F.sum(F.when(is_purchase(), F.col("events")).otherwise(0)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def session_durations(totals: DataFrame) -> DataFrame:
    return durations_of_parts(totals.where(F.col("session_id").isNotNull()))


class DeliveryTotals:
    """Stored totals of numbered deliveries, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, number: int, events: DataFrame) -> None:
        """Store the totals of a delivery's cleaned events.  They hold only events
        that no other delivery brought.  The same number again replaces them, so a
        load that stopped can be repeated."""
        rows = event_totals(events).repartition("date", F.pmod(F.xxhash64("user_id", "session_id"), F.lit(DAY_PARTS)))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("date").parquet(f"{self.root}/delivery={int(number)}")

    def read(self, until: int | None = None) -> DataFrame:
        """Totals of all deliveries, or of those up to number ``until``.  A group has
        a row for each delivery that brought events of it."""
        totals = self.spark.read.schema(f"{TOTALS}, delivery int").parquet(self.root)
        return totals if until is None else totals.where(F.col("delivery") <= until)

    def restated_days(self, number: int) -> DataFrame:
        """One row for each date on which delivery ``number`` brought events: events,
        users, sessions, purchases and revenue before it and after it."""
        totals = self.read(number)
        # Dates are few; only their folders are read.
        dates = [r["date"] for r in totals.where(F.col("delivery") == number).select("date").distinct().collect()]
        before = F.col("delivery") < number
        figures = []
        for when, counted in (("before", before), ("after", F.lit(True))):
            def count(what: Column, counted: Column = counted) -> Column:
                return F.coalesce(F.sum(F.when(counted, what)), F.lit(0))

            figures += [
                count(F.col("events")).alias(f"events_{when}"),
                F.count_distinct(F.when(counted, F.col("user_id"))).alias(f"users_{when}"),
                F.count_distinct(F.when(counted, F.col("session_id"))).alias(f"sessions_{when}"),
                count(F.when(is_purchase(), F.col("events"))).alias(f"purchases_{when}"),
                _revenue(counted).alias(f"revenue_{when}"),
            ]
        return totals.where(F.col("date").isin(dates)).groupBy("date").agg(*figures)

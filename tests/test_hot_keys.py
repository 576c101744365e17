"""Joins on a key that holds most rows are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import enrich, users

# Thresholds low enough for small tables.
LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for key, value in LOW.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def final_plan(df):
    """The plan as adaptive execution has run it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def events(spark):
    """Made-up events, four fifths of them by one user in one session."""
    hot = F.col("id") % 5 > 0
    kinds = F.array(*map(F.lit, ("signup", "page_view", "click", "view")))
    return spark.range(0, 60_000, 1, 12).select(
        F.when(hot, "anonymous").otherwise(F.concat(F.lit("u"), F.col("id") % 997)).alias("user_id"),
        F.when(hot, "undefined").otherwise(F.concat(F.lit("s"), F.col("id") % 997)).alias("session_id"),
        F.element_at(kinds, (F.floor(F.col("id") / 5) % 4 + 1).cast("int")).alias("event_type"),
        F.timestamp_seconds(F.lit(1_775_000_000) + F.col("id") % 80_000).alias("event_ts"),
        F.lit("2026-04-01").cast("date").alias("date"),
        F.col("id").alias("event_sequence_number"),
        F.sha2(F.col("id").cast("string"), 256).alias("event_id"),
    )


def test_hot_session(low_thresholds, events):
    assert "skew=true" in final_plan(enrich.attach_sessions(events))


def test_hot_user_before_an_aggregate(low_thresholds, events):
    assert "skew=true" in final_plan(users.signup_without_purchase(events))

"""Whole events are shuffled once to get session durations and sequence numbers."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from clickweave.operators import enrich


def at(hour, minute):
    return datetime(2026, 4, 1, hour, minute, tzinfo=timezone.utc)


@pytest.fixture
def prepared(spark):
    """Made-up events of a session over three hours and two users, and of rows
    without a user or session."""
    rows = [
        ("a", "u", "s", at(9, 50)),
        ("b", "u", "s", at(10, 5)),
        ("c", "u", None, at(10, 5)),
        (None, "u", "t", at(10, 5)),
        ("d", "v", "s", at(11, 50)),
        ("e", None, "t", at(10, 9)),
    ]
    df = spark.createDataFrame(rows, "event_id string, user_id string, session_id string, event_ts timestamp")
    others = ("event_type", "event_category", "country_code", "device_type", "page", "referrer", "product_id")
    df = df.withColumns({c: F.lit(f"some {c}") for c in others}).withColumn("purchase_value", F.lit(0.0))
    ts = F.col("event_ts")
    return df.withColumns({"date": enrich.utc_date(ts), "hour": enrich.utc_hour(ts)})


def test_durations_and_numbers_across_hours(prepared):
    found = {
        r["event_id"]: (r["session_duration_minutes"], r["session_duration_bucket"], r["event_sequence_number"])
        for r in enrich.finish_cleaned(prepared).collect()
    }
    assert found == {
        "a": (120.0, "long", 1),
        "b": (120.0, "long", 2),
        "c": (None, None, 3),
        None: (4.0, "short", 4),
        "d": (120.0, "long", 1),
        "e": (4.0, "short", None),
    }


def test_whole_events_are_shuffled_once(prepared):
    df = enrich.finish_cleaned(prepared)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if " Exchange " in line]
    assert sum("rangepartitioning" in line for line in shuffles) == 1
    # Above the union of events and notes there is no other shuffle.
    above = plan[: plan.index("Union")]
    assert above.count(" Exchange ") == 1

"""Hand-worked fixture: eighteen made-up events covering every rule, tie
breaks, session edges and the funnel, with the expected results worked out
by hand.  All values are made up for the test."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.numeric import safe_ratio
from clickweave.operators import enrich, quality, summaries
from clickweave.schema import RAW_EVENT_SCHEMA

LANDED = T.StructType(
    list(RAW_EVENT_SCHEMA.fields) + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

F1 = "web/date=2026-01-01/events-000.jsonl"
F2 = "web/date=2026-01-02/events-000.jsonl"

# id, user, type, time, session, country, device, bot, value, category
ROWS = [
    ("e01", "u1", "signup", "2026-01-01T10:00:00Z", "s1", "US", "web", False, None, "engagement"),
    ("e02", "u1", "page_view", "2026-01-01T10:01:00Z", "s1", "US", "web", False, None, "engagement"),
    ("e04", "u1", "purchase", "2026-01-01T10:05:00Z", "s1", "US", "web", False, 19.99, "engagement"),
    ("e03", "u1", "click", "2026-01-01T10:05:00Z", "s1", "US", "web", False, 5, "engagement"),
    ("e05", "u2", "page_view", "2026-01-01T09:00:00Z", "s2", None, "mobile", None, None, None),
    ("e06", "u2", "signup", "2026-01-01T09:05:01Z", "s2", "IN", "mobile", False, None, "engagement"),
    ("e07", "u3", "signup", "bad_timestamp", "s3", "GB", "tablet", True, None, "engagement"),
    ("e07", "u3", "signup", "2026-01-01T23:45:00Z", "s3", "GB", "tablet", False, None, "engagement"),
    ("e08", "u4", "click", "2026-01-01T12:00:00Z", "s4", "DE", "web", True, None, "engagement"),
    ("e09", "u4", "scroll", "2026-01-01T12:01:00Z", "s4", "DE", None, False, None, "engagement"),
    ("e10", "u4", None, "2026-01-01T12:02:00Z", "s4", "DE", "web", False, None, "engagement"),
    ("e11", "u4", "click", "2026-01-01T12:03:00Z", "s4", "DE", "tv", False, None, "engagement"),
    ("e12", "u4", "click", "2026-01-01T12:04:00Z", "s4", None, None, False, None, "engagement"),
    ("e08", "u4", "click", "2026-01-01T11:00:00Z", "s4", "DE", "web", False, None, "engagement"),
    ("e13", "u3", "page_view", "2026-01-02T00:15:00Z", "s3", "GB", "tablet", False, None, "engagement"),
    ("e14", "u5", "purchase", "2026-01-02T08:00:00Z", "s5", "US", "web", False, "n/a", "engagement"),
    ("e15", "u6", "purchase", "2026-01-02T08:30:01Z", "s5", "US", "web", False, "12.50", "engagement"),
    ("e16", "u5", "click", "2026-01-02T09:00:00Z", None, "US", "web", False, None, "engagement"),
]


@pytest.fixture(scope="module")
def raw(spark):
    records = []
    for i, (eid, user, etype, ts, sess, country, device, bot, value, cat) in enumerate(ROWS):
        payload = None if value is None else json.dumps({"value": value})
        source, line = (F1, i + 1) if i < 13 else (F2, i - 12)
        records.append((eid, user, etype, cat, ts, sess, country, device, bot, payload, source, line))
    return spark.createDataFrame(records, LANDED)


@pytest.fixture(scope="module")
def cleaned(raw):
    return enrich.clean_events(raw, staged=False)


def test_report(raw):
    r = quality.quality_report(quality.tag_rules(raw)).collect()[0].asDict()
    assert r == {
        "input_rows": 18,
        "malformed_timestamp": 1,
        "duplicate_event_id": 1,
        "bot_traffic": 1,
        "invalid_event_type": 2,
        "invalid_device_type": 1,
        "null_device_type_dropped": 1,
        "null_country_code_flagged": 1,
        "cleaned_rows": 11,
    }


def test_cleaned_rows(cleaned):
    got = {r["event_id"]: r for r in cleaned.collect()}
    want = {
        "e01": (5.0, "short", 1),
        "e02": (5.0, "short", 2),
        "e03": (5.0, "short", 3),
        "e04": (5.0, "short", 4),
        "e05": (5.02, "medium", 1),
        "e06": (5.02, "medium", 2),
        "e07": (30.0, "medium", 1),
        "e13": (30.0, "medium", 1),
        "e14": (30.02, "long", 1),
        "e15": (30.02, "long", 1),
        "e16": (None, None, 2),
    }
    assert set(got) == set(want)
    for eid, (minutes, bucket, seq) in want.items():
        r = got[eid]
        assert (r["session_duration_minutes"], r["session_duration_bucket"], r["event_sequence_number"]) == (minutes, bucket, seq), eid
    assert got["e05"]["country_code"] == "UNKNOWN" and got["e05"]["event_category"] == "unknown"
    assert got["e03"]["purchase_value"] == 5.0 and got["e14"]["purchase_value"] == 0.0
    assert got["e15"]["purchase_value"] == 12.5


def test_daily_user_summary(cleaned):
    rows = {(r["date"].isoformat(), r["user_id"]): (r["event_count"], r["session_count"], r["purchase_total"])
            for r in summaries.daily_user_summary(cleaned).collect()}
    assert rows == {
        ("2026-01-01", "u1"): (4, 1, 19.99),
        ("2026-01-01", "u2"): (2, 1, 0.0),
        ("2026-01-01", "u3"): (1, 1, 0.0),
        ("2026-01-02", "u3"): (1, 1, 0.0),
        ("2026-01-02", "u5"): (2, 1, 0.0),
        ("2026-01-02", "u6"): (1, 1, 12.5),
    }


def test_hourly_event_volume(cleaned):
    rows = {(r["event_type"], r["date"].isoformat(), r["hour"]): (r["event_count"], r["unique_users"], r["unique_sessions"])
            for r in summaries.hourly_event_volume(cleaned).collect()}
    assert len(rows) == 10
    assert rows[("purchase", "2026-01-02", 8)] == (2, 2, 1)
    assert rows[("click", "2026-01-02", 9)] == (1, 1, 0)
    others = [v for k, v in rows.items() if k not in (("purchase", "2026-01-02", 8), ("click", "2026-01-02", 9))]
    assert all(v == (1, 1, 1) for v in others)


def test_country_device_breakdown(cleaned):
    rows = {(r["country_code"], r["device_type"], r["date"].isoformat()): (r["event_count"], r["purchase_count"], r["unique_users"])
            for r in summaries.country_device_breakdown(cleaned).collect()}
    assert rows[("US", "web", "2026-01-01")] == (4, 1, 1)
    assert rows[("US", "web", "2026-01-02")] == (3, 2, 2)
    for key in (("UNKNOWN", "mobile", "2026-01-01"), ("IN", "mobile", "2026-01-01"), ("GB", "tablet", "2026-01-01"), ("GB", "tablet", "2026-01-02")):
        assert rows[key] == (1, 0, 1)


def _events(spark, rows):
    """Cleaned-like rows for funnel walks: (user, ts, id, type)."""
    df = spark.createDataFrame(rows, "user_id string, event_ts string, event_id string, event_type string")
    df = df.withColumn("event_ts", F.to_timestamp("event_ts")).withColumn("date", F.to_date("event_ts"))
    return enrich.with_sequence_number(df)


def test_edge_cases(spark):
    # Made-up rows for single rules.
    texts = ["2026-01-01T01:00:00+05:30", "2026-02-30T00:00:00Z", None, "2026-04-01T10:00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "event_timestamp string")
    parsed = quality.with_event_time(df).select(
        "event_timestamp", "event_ts", enrich.utc_date(F.col("event_ts")).alias("d"), enrich.utc_hour(F.col("event_ts")).alias("h")
    ).collect()
    assert parsed[0]["d"] == date(2025, 12, 31) and parsed[0]["h"] == 19
    assert parsed[1]["event_ts"] is None and parsed[2]["event_ts"] is None
    assert parsed[3]["event_ts"] == datetime(2026, 4, 1, 10, 0, 0, 500000)
    one = spark.range(1).select(safe_ratio(F.lit(1), F.lit(128)).alias("r"), safe_ratio(F.lit(1), F.lit(0)).alias("z")).collect()[0]
    assert one["r"] == 0.007812 and one["z"] == 0.0
    secs = spark.range(1).select(enrich.duration_minutes(F.lit("2026-01-01 00:00:00").cast("timestamp"), F.lit("2026-01-01 00:05:00.2").cast("timestamp")).alias("m")).collect()[0]
    assert secs["m"] == 5.0


def test_null_ids_and_empty_country(spark):
    schema = LANDED
    # Made-up rows: two null event ids (one survives), a null user, an empty country.
    rows = [
        (None, "u1", "click", "engagement", "2026-01-01T10:00:00Z", "s1", "", "web", False, None, "f", 1),
        (None, None, "click", "engagement", "2026-01-01T10:01:00Z", "s1", "US", "web", False, "{}", "f", 2),
        ("x", None, "page_view", "engagement", "2026-01-01T10:02:00Z", "s1", "US", "web", False, "[1]", "f", 3),
    ]
    cleaned = enrich.clean_events(spark.createDataFrame(rows, schema), staged=False).collect()
    assert len(cleaned) == 2
    byid = {r["event_id"]: r for r in cleaned}
    assert byid[None]["country_code"] == "" and byid[None]["event_sequence_number"] == 1
    assert byid["x"]["event_sequence_number"] is None and byid["x"]["purchase_value"] == 0.0

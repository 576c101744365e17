"""Only rows whose event id is repeated are shuffled to find first arrivals."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators import quality


@pytest.fixture
def raw(spark):
    """Made-up rows: ids 0 to 995 once, four rows of one id, two without an id and
    a copy of id 5 without a readable time."""
    n = F.col("id")
    event_id = F.when(n < 996, n.cast("string")).when(n < 1000, "again").when(n == 1002, "5")
    return spark.range(0, 1003, 1, 4).select(
        event_id.alias("event_id"),
        F.when(n == 1002, "soon").otherwise("2026-04-01T10:00:00Z").alias("event_timestamp"),
        F.lit("click").alias("event_type"),
        F.lit("web").alias("device_type"),
        F.lit("DE").alias("country_code"),
        F.lit(False).alias("is_bot"),
        F.lit("a.jsonl").alias("source_file"),
        (2000 - n).alias("line_no"),
    )


@pytest.mark.parametrize("limit", [quality.BROADCAST_IDS, 0])
def test_first_arrivals_of_repeated_ids(raw, monkeypatch, limit):
    monkeypatch.setattr(quality, "BROADCAST_IDS", limit)
    tagged = quality.tag_rules(raw)
    dropped = {(r["event_id"], r["line_no"], r["failed_rule"]) for r in tagged.where("failed_rule is not null").collect()}
    copies = {("again", 1002), ("again", 1003), ("again", 1004), (None, 1000)}
    assert dropped == {(*copy, "duplicate_event_id") for copy in copies} | {("5", 998, "malformed_timestamp")}
    assert tagged.count() == 1003
    assert quality.dedup_keep_first(raw).count() == 998


def test_rows_of_single_ids_stay_where_they_are(raw):
    alone, repeated = quality.by_repetition(quality.with_event_time(raw))
    assert (alone.count(), repeated.count()) == (997, 6)
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()

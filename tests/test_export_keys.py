"""Exported keys are long, so events are dealt to files before they have them."""

from datetime import datetime

from clickweave.plans import sharing
from clickweave.session import run_folder


def test_ids_are_shuffled_not_keys(spark, monkeypatch):
    """Made-up events; every column that the shuffle carries is read off the plan."""
    columns = "event_id string, user_id string, session_id string, event_type string, event_ts timestamp, country_code string, device_type string, page string, product_id string"
    rows = [(f"e{i}", f"u{i % 12}", f"s{i}", "click", datetime(2026, 4, 1, 10, i), "DE", "web", "/a?q=b", None) for i in range(24)]
    cleaned = spark.createDataFrame(rows, columns)
    plans = []
    keyed = sharing._keyed
    monkeypatch.setattr(sharing, "_keyed", lambda events, secret: plans.append(events.columns) or keyed(events, secret))
    export = sharing.export_anonymised(cleaned, run_folder(spark, "export"), "made-up secret")
    assert "user_key" not in plans[0] and "user_id" in plans[0]
    found, expected = (sorted(map(str, df.collect())) for df in (export, sharing.anonymised_events(cleaned, "made-up secret")))
    assert found == expected and len(found) == 24
    assert {(r["country_code"], r["page"]) for r in export.collect()} == {("DE", "/a")}

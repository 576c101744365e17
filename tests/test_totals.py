"""Summaries from added totals equal those from the events themselves."""

import os

import pytest
from clickweave.operators.enrich import clean_events
from clickweave.plans import totals
from clickweave.session import run_folder
from clickweave.sources.tables import read_table


def test_a_delivery_without_events(spark, odd_dir):
    cleaned = clean_events(read_table(spark, odd_dir, "raw_events"))
    stored = totals.DeliveryTotals(spark, run_folder(spark, "totals-test"))
    stored.add(0, cleaned.limit(0))
    assert stored.read().count() == stored.restated_days(0).count() == 0
    stored.add(1, cleaned)
    stored.add(2, cleaned.limit(0))
    assert stored.restated_days(2).count() == 0
    first = stored.restated_days(1)
    assert first.count() == cleaned.select("date").distinct().count()
    assert first.where("events_before + users_before + purchases_before > 0 or revenue_before <> 0").count() == 0

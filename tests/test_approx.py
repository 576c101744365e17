"""Estimates stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from clickweave.operators import approx, summaries
from clickweave.plans.inputs import cleaned_events


def _rel(a, b):
    return 0.0 if a == b else abs(a - b) / max(abs(b), 1)


def test_hourly_unique_estimates(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    exact = {(r[0], r[1], r[2]): r for r in summaries.hourly_event_volume(cleaned).collect()}
    est = approx.approx_hourly_unique_users(cleaned).collect()
    assert len(est) == len(exact)
    errs = []
    for r in est:
        e = exact[(r["event_type"], r["date"], r["hour"])]
        assert r["event_count"] == e["event_count"]
        for got, want in ((r["approx_users"], e["unique_users"]), (r["approx_sessions"], e["unique_sessions"])):
            if want == 0:
                assert got == 0
            errs.append(_rel(got, want))
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_daily_active_user_estimates(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir).where(F.col("user_id").isNotNull())
    exact = {r["date"]: r["n"] for r in cleaned.groupBy("date").agg(F.count_distinct("user_id").alias("n")).collect()}
    exact[None] = cleaned.select("user_id").distinct().count()
    est = {r["date"]: r["approx_users"] for r in approx.approx_daily_active_users(cleaned).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        assert _rel(est[d], n) <= 0.10


def test_quantiles_are_values_with_bounded_rank(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    values = {}
    for r in cleaned.where(F.col("event_type") == "purchase").select("date", "purchase_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_purchase_quantiles(cleaned).collect():
        v = sorted(values[r["date"]])
        n = len(v)
        assert r["purchases"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert any(lo <= k <= hi or lo <= k - 1 <= hi for k in ranks)


def test_top_pages_bounds(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    views = cleaned.where((F.col("event_type") == "page_view") & F.col("page").isNotNull())
    n = views.count()
    exact = {r[0]: r[1] for r in views.groupBy("page").count().collect()}
    got = {r["page"]: r["approx_views"] for r in approx.approx_top_pages(cleaned).collect()}
    assert len(got) <= 50
    for p, c in exact.items():
        if c > 0.02 * n:
            assert p in got
        if c <= 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_sample_is_reproducible_and_near_one_percent(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    a = {r[0] for r in approx.sample_events_by_date(cleaned).select("event_id").collect()}
    b = {r[0] for r in approx.sample_events_by_date(cleaned.repartition(3)).select("event_id").collect()}
    assert a == b
    per_date = {r[0]: r[1] for r in cleaned.groupBy("date").count().collect()}
    kept = {r[0]: r[1] for r in approx.sample_events_by_date(cleaned).groupBy("date").count().collect()}
    for d, n in per_date.items():
        k = kept.get(d, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1

"""Bounded-memory estimates and reproducible samples.

Distinct counts use HLL sketches (``hll_sketch_agg``): each task keeps a
fixed-size sketch per group, sketches merge associatively, and a coarser
total is a union of finer sketches rather than a second pass over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14


def _token(c: str):
    """Sketch input for a string column: the sketch library skips empty
    strings, so values get a prefix (null stays null, so it is not counted)."""
    return F.concat(F.lit("v:"), F.col(c))


def approx_hourly_unique_users(cleaned: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """hourly_event_volume with estimated distinct users and sessions."""
    g = cleaned.groupBy("event_type", "date", "hour").agg(
        F.count("event_id").alias("event_count"),
        F.hll_sketch_agg(_token("user_id"), lg_k).alias("_u"),
        F.hll_sketch_agg(_token("session_id"), lg_k).alias("_s"),
    )
    return g.select(
        "event_type",
        "date",
        "hour",
        "event_count",
        F.hll_sketch_estimate("_u").alias("approx_users"),
        F.hll_sketch_estimate("_s").alias("approx_sessions"),
    )


def approx_daily_active_users(cleaned: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per date, and for the whole period (date
    null) as the union of the daily sketches."""
    daily = (
        cleaned.where(F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_agg(_token("user_id"), lg_k).alias("_u"))
    )
    total = daily.agg(F.hll_union_agg("_u").alias("_u")).select(F.lit(None).cast("date").alias("date"), "_u")
    both = daily.unionByName(total)
    return both.select("date", F.hll_sketch_estimate("_u").alias("approx_users"))


def approx_purchase_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: purchases and approximate 50/90/99th percentiles of the
    purchase value, each an actual value with rank error about 1/accuracy."""
    g = (
        cleaned.where(F.col("event_type") == "purchase")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.percentile_approx("purchase_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return g.select("date", "purchases", *(F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))))


def approx_top_pages(
    cleaned: DataFrame, support: float = 0.02, floor: float = 0.005, limit: int = 50
) -> DataFrame:
    """Heavy-hitter pages by page views.

    ``freqItems`` (a one-pass frequent-items summary with at most
    1/support counters per task) names every page above ``support`` of the
    views, plus some false positives; those few candidates -- a set bounded
    by 1/support -- are then counted exactly in a second pass, and pages at
    or below ``floor`` of the views are dropped.
    """
    views = cleaned.where((F.col("event_type") == "page_view") & F.col("page").isNotNull()).select("page")
    summary = views.stat.freqItems(["page"], support).collect()[0][0]
    candidates = [p for p in summary if p is not None]
    total = views.agg(F.count(F.lit(1)).alias("n"))
    counts = views.where(F.col("page").isin(candidates)).groupBy("page").agg(F.count(F.lit(1)).alias("approx_views"))
    n = total.collect()[0]["n"]
    kept = counts.where(F.col("approx_views") > F.lit(floor * n))
    return kept.orderBy(F.col("approx_views").desc(), F.col("page")).limit(limit)


def sample_events_by_date(cleaned: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Keep each event independently with probability ``fraction``, decided
    by a hash of (seed, event_id) alone, so reruns and other cluster layouts
    keep the same rows; per-date counts follow the binomial law."""
    h = F.xxhash64(F.lit(seed), F.col("event_id"))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    cols = ["event_id", "user_id", "event_type", "event_ts", "date", "session_id", "country_code", "device_type", "page", "purchase_value"]
    return cleaned.where(u < F.lit(fraction)).select(*cols)

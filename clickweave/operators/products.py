"""Product and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import safe_ratio
from clickweave.operators.ordering import running_sum, minute_bucket
from clickweave.operators.summaries import decimal_part, exact_sum, is_purchase, large_part, total_of
from clickweave.session import stage


def _purchases(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(is_purchase())


def top_products_daily(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the ``n`` products with the highest purchase revenue."""
    g = (
        _purchases(cleaned)
        .where(F.col("product_id").isNotNull())
        .groupBy("date", "product_id")
        .agg(exact_sum(F.col("purchase_value")).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )
    # One row per (date, product): a date's window holds at most the catalogue.
    w = Window.partitionBy("date").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("date", "rank", "product_id", "revenue", "purchases")


def product_conversion(cleaned: DataFrame) -> DataFrame:
    """Per product: clicks, purchases, distinct buyers, revenue and
    purchases per click (null without clicks)."""
    ev = cleaned.where(F.col("product_id").isNotNull())
    g = ev.groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_distinct(F.when(is_purchase(), F.col("user_id"))).alias("buyers"),
        F.coalesce(exact_sum(F.when(is_purchase(), F.col("purchase_value"))), F.lit(0.0)).alias("revenue"),
    )
    return g.withColumn("purchases_per_click", safe_ratio(F.col("purchases"), F.col("clicks"), zero=None))


def revenue_running_total(cleaned: DataFrame) -> DataFrame:
    """Per (country_code, date) with purchases: purchases, revenue and the
    country's running revenue over dates."""
    g = (
        _purchases(cleaned)
        .groupBy("country_code", "date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(decimal_part(F.col("purchase_value"))).alias("_rev"),
            F.sum(large_part(F.col("purchase_value"))).alias("_large_rev"),
        )
    )
    # One row per (country, date): a country's window holds at most its dates.
    w = Window.partitionBy("country_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "country_code",
        "date",
        "purchases",
        total_of(F.col("_rev"), F.col("_large_rev")).alias("revenue"),
        total_of(F.sum("_rev").over(w), F.sum("_large_rev").over(w)).alias("running_revenue"),
    )


def purchase_value_stats(cleaned: DataFrame) -> DataFrame:
    """Per date: count, total, extremes, mean, median and 90th percentile of
    purchase values (linear interpolation between closest ranks).

    ``percentile`` keeps one counter per distinct value, so its memory is
    bounded by the distinct prices of a day, not by its purchases.
    """
    pv = F.col("purchase_value")
    g = _purchases(cleaned).groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"),
        exact_sum(pv).alias("total"),
        F.min(pv).alias("min_value"),
        F.max(pv).alias("max_value"),
        F.percentile(pv, [0.5, 0.9]).alias("_p"),
        F.count_if(pv == 0.0).alias("zero_values"),
    )
    return g.select(
        "date",
        "purchases",
        "total",
        "min_value",
        "max_value",
        (F.col("total") / F.col("purchases")).alias("mean_value"),
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        "zero_values",
    )


def purchase_last_click(cleaned: DataFrame) -> DataFrame:
    """Each purchase with the same user's latest click on the same product
    at or before it (ties: greatest event id), and the delay.

    Clicks and purchases of a (user, product) are merged in time order with
    clicks first on equal times; a running maximum of the click key then
    gives every purchase its latest earlier click.  The running maximum is
    split by minute like the sequence numbers, so a hot key does not land in
    one task.
    """
    keyed = cleaned.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin("click", "purchase")
    ).withColumn("_is_click", F.col("event_type") == "click")
    click_key = F.when(
        F.col("_is_click"),
        F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id"), F.col("session_id").alias("sid")),
    )
    order = [F.col("event_ts").asc(), F.col("_is_click").desc(), F.col("event_id").asc_nulls_last()]
    with_click = running_sum(
        keyed, ["user_id", "product_id"], order, minute_bucket("event_ts"), click_key, "_click", how="max"
    )
    p = with_click.where(~F.col("_is_click"))
    seconds = (F.unix_micros("event_ts") - F.unix_micros("_click.ts")) / F.lit(1_000_000.0)
    same = F.when(
        F.col("_click").isNotNull(),
        F.coalesce(F.col("session_id") == F.col("_click.sid"), F.lit(False)),
    )
    return p.select(
        F.col("event_id").alias("purchase_event_id"),
        "user_id",
        "product_id",
        F.col("event_ts").alias("purchase_ts"),
        F.col("_click.id").alias("click_event_id"),
        seconds.alias("seconds_since_click"),
        same.alias("same_session"),
    )


ASSIST_SECONDS = 7 * 24 * 3600
NOBODY = ("", "anonymous")


def app_assisted_purchases(web: DataFrame, app: DataFrame, within_seconds: int = ASSIST_SECONDS) -> DataFrame:
    """Per date: web purchases and their revenue, and how much of both follows a
    visit of the same user to the app by ``within_seconds`` at most.

    Visits and purchases of a user are merged in time order, visits first, and a
    running maximum tells each purchase its latest visit.  So a purchase counts
    once, and no user's rows are paired with each other.  Logged-out traffic names
    nobody and is left out.
    """
    somebody = F.col("user_id").isNotNull() & ~F.col("user_id").isin(*NOBODY)
    visits = app.where(somebody).select("user_id", "event_ts").distinct()
    purchases = web.where(somebody & is_purchase()).select("user_id", "event_ts", "date", "purchase_value")
    both = visits.withColumn("_visit", F.unix_micros("event_ts")).unionByName(purchases, allowMissingColumns=True)
    order = [F.col("event_ts"), F.col("_visit").isNull()]
    latest = running_sum(both, ["user_id"], order, minute_bucket("event_ts"), F.col("_visit"), "_latest", how="max")
    assisted = F.coalesce(F.unix_micros("event_ts") - F.col("_latest") <= within_seconds * 1_000_000, F.lit(False))
    value = F.col("purchase_value")
    return (
        latest.where(F.col("_visit").isNull())
        .withColumn("_assisted", assisted)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if("_assisted").alias("assisted_purchases"),
            exact_sum(value).alias("revenue"),
            F.coalesce(exact_sum(F.when(F.col("_assisted"), value)), F.lit(0.0)).alias("assisted_revenue"),
        )
    )


def product_affinity(cleaned: DataFrame) -> DataFrame:
    """Pairs of products clicked or bought in the same visit of a user, and how
    much more often than by chance (``lift``).

    A visit holds a product once, so its pairs are bounded by the catalogue,
    however many events it has.
    """
    shown = cleaned.where(F.col("event_type").isin("click", "purchase")).select("user_id", "session_id", "product_id")
    baskets = stage(shown.dropna().distinct(), "baskets")
    total = baskets.select("user_id", "session_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, ["user_id", "session_id"]).where("product_a < product_b")
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
        .join(held.select(F.col("product_id").alias("product_a"), F.col("_n").alias("baskets_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("_n").alias("baskets_b")), "product_b")
        .withColumn("lift", F.col("baskets_both") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", "lift")
    )

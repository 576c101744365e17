"""Learned reports built with Spark ML: user segments, bot scores for
sessions, next-day purchase propensity and a daily volume forecast.

Features are computed with DataFrame aggregates; models train and score as
distributed Spark ML jobs.  Only model parameters (a few numbers per
feature or cluster) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.enrich import utc_date
from clickweave.operators.quality import with_event_time
from clickweave.operators.summaries import is_purchase
from clickweave.session import stage

# ---------------------------------------------------------------- segments

SEGMENT_FEATURES = ("f_events", "f_active_days", "f_sessions", "f_purchases", "f_spend")


def standardised(df: DataFrame, cols) -> DataFrame:
    """Scale each column to mean 0 and population standard deviation 1
    (a constant column becomes 0).  One aggregate row of statistics."""
    stats = df.agg(*(F.avg(c).alias(f"m_{c}") for c in cols), *(F.stddev_pop(c).alias(f"s_{c}") for c in cols)).collect()[0]
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        out = out.withColumn(c, (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
    return out


def _nearest(cols, centers) -> Column:
    """Index of the nearest center (squared Euclidean distance)."""
    dists = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)), F.lit(0.0)) for center in centers]
    best = F.least(*dists)
    pick = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        pick = F.when(dists[i] == best, F.lit(i)).otherwise(pick)
    return pick


def kmeans_segments(features: DataFrame, cols, k: int = 5, seeds=(7, 11, 23)) -> DataFrame:
    """Cluster rows into ``k`` segments: Spark ML k-means (k-means||) from a
    few seeds, keep the lowest cost, then Lloyd steps until every row is
    nearest to its own segment's mean."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(features)
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="_x").fit(assembled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(c) for c in model.clusterCenters()])
    centers, changed = best[1], True
    while changed:
        seg = features.withColumn("segment", _nearest(cols, centers))
        means = seg.groupBy("segment").agg(*(F.avg(c).alias(c) for c in cols)).collect()
        moved = list(centers)
        for r in means:
            moved[r["segment"]] = [r[c] for c in cols]
        changed = not seg.where(F.col("segment") != _nearest(cols, moved)).isEmpty()
        centers = moved
    return features.withColumn("segment", _nearest(cols, centers))


def user_kmeans_segments(lifetime: DataFrame, k: int = 5) -> DataFrame:
    """Five behaviour segments of users from their lifetime summary."""
    feats = lifetime.select(
        "user_id",
        F.log1p("events").alias("f_events"),
        F.col("active_days").cast("double").alias("f_active_days"),
        F.log1p("sessions").alias("f_sessions"),
        F.col("purchases").cast("double").alias("f_purchases"),
        F.log1p("purchase_total").alias("f_spend"),
    )
    scaled = stage(standardised(feats, SEGMENT_FEATURES), "segment-features")
    return kmeans_segments(scaled, SEGMENT_FEATURES, k).select("user_id", F.col("segment").cast("int"))


# ------------------------------------------------------------ bot sessions

BOT_FEATURES = (
    "n_events",
    "log_events",
    "n_users",
    "n_pages",
    "n_devices",
    "duration_s",
    "events_per_min",
    "share_page_view",
    "share_click",
    "share_signup",
    "share_purchase",
    "share_other_type",
    "share_payload_null",
    "pages_per_event",
)


def session_features(dedup: DataFrame, placeholder: str = "undefined") -> DataFrame:
    """Per client session of deduplicated valid-time rows: behaviour
    features (never the bot flag) and the label: true if any row is flagged,
    false if all known flags are false, null if all flags are null."""
    timed = with_event_time(dedup)
    rows = timed.where(F.col("session_id").isNotNull() & (F.col("session_id") != placeholder))
    page = F.get_json_object(F.col("payload"), "$.page")
    t = F.col("event_type")
    g = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_distinct("user_id").cast("double").alias("n_users"),
        F.count_distinct(page).cast("double").alias("n_pages"),
        F.count_distinct("device_type").cast("double").alias("n_devices"),
        ((F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))) / 1e6).alias("duration_s"),
        F.avg((t == "page_view").cast("double")).alias("share_page_view"),
        F.avg((t == "click").cast("double")).alias("share_click"),
        F.avg((t == "signup").cast("double")).alias("share_signup"),
        F.avg((t == "purchase").cast("double")).alias("share_purchase"),
        F.avg((~F.coalesce(t.isin("page_view", "click", "signup", "purchase"), F.lit(False))).cast("double")).alias(
            "share_other_type"
        ),
        F.avg(F.col("payload").isNull().cast("double")).alias("share_payload_null"),
        F.max(F.col("is_bot").cast("int")).alias("_any_bot"),
    )
    return g.select(
        "*",
        F.log1p("n_events").alias("log_events"),
        (F.col("n_events") / (F.col("duration_s") / 60.0 + 1.0)).alias("events_per_min"),
        (F.col("n_pages") / F.col("n_events")).alias("pages_per_event"),
        F.when(F.col("_any_bot").isNotNull(), (F.col("_any_bot") == 1).cast("double")).alias("label"),
    )


def bot_session_classifier(dedup: DataFrame, seed: int = 17) -> DataFrame:
    """Score every session in [0, 1] for automated behaviour with gradient
    boosted trees trained on the sessions whose flag is known."""
    feats = session_features(dedup).na.fill(0.0, subset=list(BOT_FEATURES))
    assembled = VectorAssembler(inputCols=list(BOT_FEATURES), outputCol="features").transform(feats)
    train = assembled.where(F.col("label").isNotNull())
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        "session_id",
        vector_to_array("probability")[1].alias("bot_score"),
        F.col("label").isNotNull().alias("labelled"),
    )


# ---------------------------------------------------- purchase propensity

PROPENSITY_FEATURES = (
    "events",
    "page_views",
    "clicks",
    "signups",
    "purchases",
    "sessions",
    "spend",
    "days_active_before",
    "purchases_before",
    "day_of_week",
)


def user_day_features(cleaned: DataFrame) -> DataFrame:
    """Per (user_id, date): the day's activity, history up to that day, and
    ``label``: whether the user purchases on the next date (null on the
    last date, where the next day is not observed)."""
    known = cleaned.where(F.col("user_id").isNotNull())
    t = F.col("event_type")
    day = known.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(t == "page_view").cast("double").alias("page_views"),
        F.count_if(t == "click").cast("double").alias("clicks"),
        F.count_if(t == "signup").cast("double").alias("signups"),
        F.count_if(is_purchase()).cast("double").alias("purchases"),
        F.count_distinct("session_id").cast("double").alias("sessions"),
        F.sum(F.when(is_purchase(), F.col("purchase_value")).otherwise(0.0)).alias("spend"),
    )
    # A user has at most one row per date, so these per-user windows are
    # bounded by the number of dates.
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    nxt = day.select("user_id", F.date_sub("date", 1).alias("date"), (F.col("purchases") > 0).alias("_next_buy"))
    last = known.agg(F.max("date").alias("_last")).collect()[0]["_last"]
    out = (
        day.withColumn("days_active_before", F.count(F.lit(1)).over(w).cast("double"))
        .withColumn("purchases_before", F.coalesce(F.sum("purchases").over(w), F.lit(0.0)))
        .withColumn("day_of_week", F.dayofweek("date").cast("double"))
        .join(nxt, on=["user_id", "date"], how="left")
    )
    label = F.when(F.col("date") < F.lit(last), F.coalesce(F.col("_next_buy"), F.lit(False)).cast("double"))
    return out.withColumn("label", label).drop("_next_buy")


def _assemble(feats: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="features").transform(feats)


def fit_propensity(feats: DataFrame):
    """Logistic regression on user-days whose next day is observed."""
    train = _assemble(feats).where(F.col("label").isNotNull())
    return LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01).fit(train)


def score_propensity(model, feats: DataFrame) -> DataFrame:
    """Probability of a next-day purchase: the logistic function of the
    fitted intercept and weights, as a plain SQL expression (the weights are
    one number per feature), so scoring runs in generated code without a
    model object in the tasks."""
    margin = F.lit(float(model.intercept))
    for name, w in zip(PROPENSITY_FEATURES, model.coefficients.toArray()):
        margin = margin + F.lit(float(w)) * F.col(name).cast("double")
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return feats.select(
        "user_id",
        "date",
        probability.alias("purchase_probability"),
        F.col("label").cast("boolean").alias("purchased_next_day"),
    )


def purchase_propensity(cleaned: DataFrame, last_day: str) -> DataFrame:
    """Per active (user_id, date): probability of a purchase the next day,
    from a logistic regression trained on the days whose next day is seen.
    ``last_day`` is the last landing date: what users did later is not known,
    whatever some device clocks say."""
    feats = user_day_features(cleaned)
    feats = feats.withColumn("label", F.when(F.col("date") < F.lit(last_day).cast("date"), F.col("label")))
    return score_propensity(fit_propensity(feats), feats)


# --------------------------------------------------------------- forecast


def daily_type_counts(cleaned: DataFrame, first: str, last: str) -> DataFrame:
    """Cleaned events per event type and date within [first, last], with
    zero-count dates filled in (a grid of types x dates)."""
    in_period = cleaned.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    counts = in_period.groupBy("event_type", "date").agg(F.count(F.lit(1)).alias("events"))
    types = in_period.select("event_type").distinct()
    grid = types.select("event_type", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    return grid.join(counts, on=["event_type", "date"], how="left").select(
        "event_type", "date", F.coalesce("events", F.lit(0)).cast("double").alias("events")
    )


def daily_volume_forecast(daily: DataFrame, horizon: int = 7, recent_days: int = 14, shrink: float = 0.5) -> DataFrame:
    """Per event type, the next ``horizon`` days after the series: the mean
    of the last ``recent_days`` days times a day-of-week factor (each
    weekday's mean over the whole series relative to the overall mean,
    shrunk halfway toward 1 to damp noise).

    Each type's series has one row per day, so a group is bounded by the
    number of days in the period; the per-type fits run in parallel.
    """

    # Defined inside so the Python workers receive it by value, without
    # needing this package installed.
    def fit_and_forecast(pdf):
        import pandas as pd

        pdf = pdf.sort_values("date")
        dates = pd.to_datetime(pdf["date"])
        y = pdf["events"].astype(float).reset_index(drop=True)
        overall = y.mean()
        level = y.tail(recent_days).mean()
        dow = dates.dt.dayofweek.reset_index(drop=True)
        factors = {}
        for k in range(7):
            vals = y[dow == k]
            raw = vals.mean() / overall if len(vals) and overall > 0 else 1.0
            factors[k] = 1.0 + shrink * (raw - 1.0)
        future = pd.date_range(dates.max() + pd.Timedelta(days=1), periods=horizon, freq="D")
        pred = [max(level * factors[d.dayofweek], 0.0) for d in future]
        return pd.DataFrame({"event_type": pdf["event_type"].iloc[0], "date": future.date, "forecast_events": pred})

    return daily.groupBy("event_type").applyInPandas(
        fit_and_forecast, schema="event_type string, date date, forecast_events double"
    )

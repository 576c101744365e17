"""Learned reports meet their quality bars."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickweave.operators import models, quality, users
from clickweave.plans import reports
from clickweave.plans.inputs import cleaned_events


def _auc(scores, labels):
    s = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels, dtype=bool)
    pos, neg = y.sum(), (~y).sum()
    return (s[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_segments_are_a_lloyd_fixed_point(spark, sf_dir):
    lifetime = users.user_lifetime_summary(cleaned_events(spark, sf_dir))
    seg = models.user_kmeans_segments(lifetime).toPandas()
    feats = models.standardised(
        lifetime.select(
            "user_id",
            F.log1p("events").alias("f_events"),
            F.col("active_days").cast("double").alias("f_active_days"),
            F.log1p("sessions").alias("f_sessions"),
            F.col("purchases").cast("double").alias("f_purchases"),
            F.log1p("purchase_total").alias("f_spend"),
        ),
        models.SEGMENT_FEATURES,
    ).toPandas()
    df = feats.merge(seg, on="user_id")
    assert sorted(df["segment"].unique()) == [0, 1, 2, 3, 4]
    x = df[list(models.SEGMENT_FEATURES)].to_numpy()
    centers = np.stack([x[df["segment"] == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), df["segment"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_bot_scores_separate_labelled_sessions(spark, sf_dir):
    out = reports.bot_session_classifier(spark, sf_dir)
    labels = models.session_features(quality.dedup_keep_first(reports.raw_events(spark, sf_dir))).select("session_id", "label")
    df = out.join(labels, on="session_id").where(F.col("labelled")).toPandas()
    assert df["bot_score"].between(0, 1).all()
    assert _auc(df["bot_score"], df["label"] == 1.0) >= 0.9


def test_propensity_beats_chance_on_later_days(spark, sf_dir):
    feats = models.user_day_features(cleaned_events(spark, sf_dir))
    cut = "2026-04-21"
    model = models.fit_propensity(feats.where(F.col("date") < cut))
    held = models.score_propensity(model, feats.where((F.col("date") >= cut) & F.col("label").isNotNull())).toPandas()
    assert held["purchased_next_day"].nunique() == 2
    assert _auc(held["purchase_probability"], held["purchased_next_day"]) > 0.55


def test_forecast_tracks_held_out_week(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    history = models.daily_type_counts(cleaned, "2026-04-01", "2026-04-23")
    actual = models.daily_type_counts(cleaned, "2026-04-24", "2026-04-30").toPandas()
    fc = models.daily_volume_forecast(history).toPandas()
    assert len(fc) == 7 * actual["event_type"].nunique()
    m = fc.merge(actual, on=["event_type", "date"])
    assert len(m) == len(fc)
    naive = history.groupBy("event_type").agg(F.avg("events").alias("naive")).toPandas()
    m = m.merge(naive, on="event_type")
    model_err = (m["forecast_events"] - m["events"]).abs().sum()
    naive_err = (m["naive"] - m["events"]).abs().sum()
    assert model_err <= 1.25 * naive_err
    assert model_err / m["events"].sum() < 0.35

"""User reports: activity per day and over time, cohorts, first touch,
rankings and per-user-day shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import safe_ratio
from clickweave.operators.ordering import previous_row
from clickweave.operators.summaries import exact_sum, is_purchase, purchase_amount
from clickweave.session import stage


def _known_users(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("user_id").isNotNull())


def user_days(cleaned: DataFrame) -> DataFrame:
    """Distinct (user_id, date) pairs with a first-active-date column.

    A user has at most one row per calendar date, so the per-user window
    below holds at most as many rows as there are dates, even for a user
    with a huge share of the events.
    """
    ud = _known_users(cleaned).select("user_id", "date").distinct()
    return ud.withColumn("first_date", F.min("date").over(Window.partitionBy("user_id")))


def date_grid(dates: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest in ``dates.date``."""
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))


def daily_active_users(cleaned: DataFrame) -> DataFrame:
    """Per date: distinct users, events, distinct sessions, events per user."""
    g = cleaned.groupBy("date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("user_id").isNotNull()).alias("_known"),
    )
    per_user = F.coalesce(F.try_divide(F.col("_known").cast("double"), F.col("active_users")), F.lit(0.0))
    return g.select("date", "active_users", "events", "sessions", per_user.alias("events_per_user"))


def rolling_active_users(cleaned: DataFrame) -> DataFrame:
    """Per grid date: distinct users that day, in the trailing 7 and 28 days.

    Each active (user, date) covers the target dates date .. date+W-1, cut
    at the user's next active date so a user is counted once per target.
    The covered spans become +1/-1 marks, summed per date and accumulated
    along the (small) date grid: linear in user-days, no per-window sets.
    """
    ud = user_days(cleaned).select("user_id", "date")
    nxt = ud.withColumn("_next", F.lead("date").over(Window.partitionBy("user_id").orderBy("date")))
    marks = []
    for name, width in (("dau", 1), ("wau", 7), ("mau28", 28)):
        end = F.date_add("date", width)
        stop = F.when(F.col("_next").isNotNull() & (F.col("_next") < end), F.col("_next")).otherwise(end)
        marks.append(nxt.select(F.col("date").alias("d"), F.lit(name).alias("w"), F.lit(1).alias("delta")))
        marks.append(nxt.select(stop.alias("d"), F.lit(name).alias("w"), F.lit(-1).alias("delta")))
    deltas = marks[0]
    for m in marks[1:]:
        deltas = deltas.unionByName(m)
    per_day = deltas.groupBy("d").pivot("w", ["dau", "wau", "mau28"]).agg(F.sum("delta"))
    grid = date_grid(ud)
    joined = grid.join(per_day.withColumnRenamed("d", "date"), on="date", how="left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "date",
        *(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).cast("long").alias(c) for c in ("dau", "wau", "mau28")),
    )


def retention_cohorts(cleaned: DataFrame) -> DataFrame:
    """Per first-active date and day offset: cohort size, users active again
    that many days later, and the retention rate."""
    ud = user_days(cleaned)
    # One row per active date (a small table): cohort sizes and, over all
    # dates, the last one.
    per_date = ud.groupBy("date").agg(F.count_if(F.col("date") == F.col("first_date")).alias("cohort_size"))
    per_date = per_date.withColumn("_last", F.max("date").over(Window.partitionBy(F.lit(1))))
    grid = per_date.where(F.col("cohort_size") > 0).select(
        F.col("date").alias("first_date"),
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("_last", "date"))).alias("day_offset"),
    )
    active = ud.groupBy("first_date", F.datediff("date", "first_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("retained_users")
    )
    out = grid.join(active, on=["first_date", "day_offset"], how="left")
    return out.select(
        F.col("first_date").alias("cohort_date"),
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
        safe_ratio(F.coalesce("retained_users", F.lit(0)), F.col("cohort_size")).alias("retention_rate"),
    )


def user_lifetime_summary(cleaned: DataFrame) -> DataFrame:
    """Per user over all events: first and last time, active days, events,
    sessions, purchases and spend."""
    return _known_users(cleaned).groupBy("user_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_distinct("date").alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_purchase()).alias("purchases"),
        F.coalesce(exact_sum(purchase_amount()), F.lit(0.0)).alias("purchase_total"),
    )


def new_vs_returning_daily(cleaned: DataFrame) -> DataFrame:
    """Per date: users seen for the first time and users seen before."""
    return (
        user_days(cleaned)
        .groupBy("date")
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("date") > F.col("first_date")).alias("returning_users"),
        )
    )


def user_first_touch(cleaned: DataFrame) -> DataFrame:
    """Per user, the attributes of the first event by time then event id."""
    first = F.min(
        F.struct(
            F.col("event_ts"),
            F.col("event_id").isNull().alias("_id_null"),
            F.col("event_id"),
            F.col("date"),
            F.col("referrer"),
            F.col("page"),
            F.col("country_code"),
            F.col("device_type"),
            F.col("event_type"),
        )
    ).alias("f")
    g = _known_users(cleaned).groupBy("user_id").agg(first)
    return g.select(
        "user_id",
        F.col("f.event_id").alias("first_event_id"),
        F.col("f.event_ts").alias("first_ts"),
        F.col("f.date").alias("first_date"),
        "f.referrer",
        "f.page",
        "f.country_code",
        "f.device_type",
        "f.event_type",
    )


def top_users(cleaned: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most events (ties by user_id)."""
    g = _known_users(cleaned).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("date").alias("active_days")
    )
    top = g.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "events", "active_days")


def event_type_pivot(cleaned: DataFrame) -> DataFrame:
    """Per (user_id, date): one count column per event type, and the total."""
    cols = {"page_views": "page_view", "clicks": "click", "signups": "signup", "purchases": "purchase"}
    g = _known_users(cleaned).groupBy("user_id", "date").agg(
        *(F.count_if(F.col("event_type") == t).alias(name) for name, t in cols.items())
    )
    total = sum((F.col(c) for c in cols), F.lit(0)).cast("long")
    return g.withColumn("total", total)


def signup_without_purchase(cleaned: DataFrame) -> DataFrame:
    """Users with a signup and no purchase, their first signup time and how
    many of their events came after it."""
    ev = _known_users(cleaned)
    users = ev.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "signup", F.col("event_ts"))).alias("first_signup_ts"),
        F.count_if(is_purchase()).alias("_purchases"),
    )
    # Staged, so that the join below can split the events of a hot user.
    picked = stage(
        users.where(F.col("first_signup_ts").isNotNull() & (F.col("_purchases") == 0)).drop("_purchases"), "signups"
    )
    after = (
        ev.select("user_id", "event_ts")
        .join(picked, on="user_id")
        .groupBy("user_id")
        .agg(F.count_if(F.col("event_ts") > F.col("first_signup_ts")).alias("events_after_signup"))
    )
    return picked.join(after, on="user_id").select("user_id", "first_signup_ts", "events_after_signup")


def event_gap_stats(cleaned: DataFrame) -> DataFrame:
    """Per (user_id, date) with two or more events: gap count, mean, max and
    median in seconds.  Consecutive events are matched by their sequence
    numbers (an equi-join), not by a window over the user-day."""
    ev = _known_users(cleaned).select("user_id", "date", "event_sequence_number", "event_ts")
    pairs = previous_row(ev, ["user_id", "date"], "event_sequence_number", ["event_ts"]).where(
        F.col("prev_event_ts").isNotNull()
    )
    gap = (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / F.lit(1_000_000.0)
    return (
        pairs.withColumn("_gap", gap)
        .groupBy("user_id", "date")
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.avg("_gap").alias("mean_gap_seconds"),
            F.max("_gap").alias("max_gap_seconds"),
            F.percentile("_gap", 0.5).alias("median_gap_seconds"),
        )
    )


def common_type_paths(cleaned: DataFrame, n: int = 20, length: int = 3) -> DataFrame:
    """The ``n`` most common opening sequences of ``length`` event types in
    user-days, read off the sequence numbers 1..length."""
    opening = _known_users(cleaned).where(F.col("event_sequence_number") <= length)
    steps = [F.max(F.when(F.col("event_sequence_number") == k, F.col("event_type"))).alias(f"_t{k}") for k in range(1, length + 1)]
    per_day = opening.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("_n"), *steps)
    paths = per_day.where(F.col("_n") == length).select(
        F.concat_ws(" > ", *(F.col(f"_t{k}") for k in range(1, length + 1))).alias("path")
    )
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("user_days"))
    order = [F.col("user_days").desc(), F.col("path").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "user_days")

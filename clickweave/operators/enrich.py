"""Enrichment of surviving events: fills, payload fields, UTC date and hour,
session durations and per-user-day sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import round_half_even
from clickweave.functions.payload import with_payload_fields
from clickweave.operators.ordering import dense_position, minute_bucket
from clickweave.operators.quality import tag_rules
from clickweave.session import stage
from clickweave.schema import (
    ARRIVAL_ORDER,
    CLEANED_COLUMNS,
    MEDIUM_SESSION_MINUTES,
    SHORT_SESSION_MINUTES,
    UNKNOWN_CATEGORY,
    UNKNOWN_COUNTRY,
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour 0-23 of an instant, as a short."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("short")


def duration_minutes(start: Column, end: Column) -> Column:
    """end - start in minutes, rounded half-to-even to 2 places."""
    return round_half_even((F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0), 2)


def duration_class(minutes: Column) -> Column:
    """short up to 5 minutes, medium up to 30, long above; null stays null."""
    return (
        F.when(minutes <= SHORT_SESSION_MINUTES, F.lit("short"))
        .when(minutes <= MEDIUM_SESSION_MINUTES, F.lit("medium"))
        .when(minutes.isNotNull(), F.lit("long"))
    )


def fill_dimensions(df: DataFrame) -> DataFrame:
    """Null country becomes UNKNOWN and null category unknown; empty or odd
    values stay as received."""
    return df.withColumn("country_code", F.coalesce("country_code", F.lit(UNKNOWN_COUNTRY))).withColumn(
        "event_category", F.coalesce("event_category", F.lit(UNKNOWN_CATEGORY))
    )


def flatten_payload(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace the payload text by page, referrer, product_id and
    purchase_value (see :func:`clickweave.functions.payload.payload_fields`)."""
    return with_payload_fields(df, F.col(payload_col), "_p").select(
        *(c for c in df.columns if c != payload_col), "_p.*"
    )


def session_stats(events: DataFrame) -> DataFrame:
    """One row per non-null session_id: start, end, minutes and class.

    min/max are partial aggregates, so a placeholder session shared by many
    users costs one row per map task before the shuffle.
    """
    g = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"))
    )
    minutes = duration_minutes(F.col("session_start"), F.col("session_end"))
    return g.withColumn("session_duration_minutes", minutes).withColumn(
        "session_duration_bucket", duration_class(F.col("session_duration_minutes"))
    )


def attach_sessions(events: DataFrame) -> DataFrame:
    """Left-join each event to its session's minutes and class.

    Sessions grow with the data, so this is a shuffle join.  The session table
    is staged first: adaptive execution splits the events of a hot session id
    only if no aggregate lies between the join and the other side's shuffle.
    """
    stats = stage(
        session_stats(events).select("session_id", "session_duration_minutes", "session_duration_bucket"), "session-stats"
    )
    return events.join(stats, on="session_id", how="left")


def walk_order(ts: str = "event_ts", event_id: str = "event_id") -> list[Column]:
    """Event order inside a group: time, then event id with a null id last."""
    return [F.col(ts).asc(), F.col(event_id).asc_nulls_last()]


def with_sequence_number(events: DataFrame, group_cols: Sequence[str] = ("user_id", "date")) -> DataFrame:
    """Add ``event_sequence_number``: 1-based position in the user's UTC day
    by time then event id; null when user_id is null."""
    return dense_position(
        events, list(group_cols), walk_order(), minute_bucket("event_ts"), "event_sequence_number"
    ).withColumn(
        "event_sequence_number",
        F.when(F.col("user_id").isNotNull(), F.col("event_sequence_number")),
    )


def prepare_survivors(survivors: DataFrame) -> DataFrame:
    """Row-local enrichment of surviving rows: fills, payload fields, UTC
    date and hour.  Needs no shuffle."""
    df = fill_dimensions(survivors)
    df = flatten_payload(df)
    return df.withColumn("date", utc_date(F.col("event_ts"))).withColumn("hour", utc_hour(F.col("event_ts")))


# Rows are dealt to tasks by user and hour, so that a user with very many events is
# spread over tasks.
USER_HOUR = ["date", "user_id", "hour"]


def _notes(events: DataFrame) -> DataFrame:
    """What an hour of a user has to know of other hours: ``_first`` and ``_last``
    time of each session that goes on elsewhere, and ``_earlier``, the number of the
    user's events in earlier hours of the day."""
    parts = events.groupBy(*USER_HOUR, "session_id").agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    parts = stage(parts, "session-hours")
    sessions = parts.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.count(F.lit(1)).alias("_parts")
    )
    # Staged, so that the join can split the parts of a hot session.
    sessions = stage(sessions.where("_parts > 1").drop("_parts"), "long-sessions")
    times = parts.select(*USER_HOUR, "session_id").join(sessions, "session_id")
    # A user's day has 24 rows at most.
    before = Window.partitionBy("date", "user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = parts.where(F.col("user_id").isNotNull()).groupBy(*USER_HOUR).agg(F.sum("_rows").alias("_rows"))
    earlier = hours.select(*USER_HOUR, F.sum("_rows").over(before).alias("_earlier")).where(F.col("_earlier").isNotNull())
    return times.unionByName(earlier, allowMissingColumns=True)


def finish_cleaned(prepared: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Session minutes and class, sequence numbers, then the 17 cleaned
    columns (and ``extra`` ones).  ``prepared`` is read several times, so
    pass a staged frame.

    Whole rows are shuffled once, into ranges of date, user and hour.  What an hour
    has to know of others comes as rows of its own (see :func:`_notes`), which are
    few and go before the hour's events.
    """
    derived = ("session_duration_minutes", "session_duration_bucket", "event_sequence_number")
    events = prepared.select(*(c for c in CLEANED_COLUMNS if c not in derived), *extra)
    rows = events.withColumn("_event", F.lit(1)).unionByName(_notes(events), allowMissingColumns=True)
    in_session = Window.partitionBy(*USER_HOUR, "session_id")
    so_far = Window.partitionBy(*USER_HOUR).orderBy(F.col("_event").isNotNull(), *walk_order())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.repartitionByRange(*USER_HOUR)
        .withColumn("_start", F.min(F.coalesce("_first", "event_ts")).over(in_session))
        .withColumn("_end", F.max(F.coalesce("_last", "event_ts")).over(in_session))
        .withColumn("_number", F.sum(F.coalesce("_earlier", "_event", F.lit(0))).over(so_far))
    )
    minutes = F.when(F.col("session_id").isNotNull(), duration_minutes(F.col("_start"), F.col("_end")))
    finished = (
        placed.where(F.col("_event").isNotNull())
        .withColumn("session_duration_minutes", minutes)
        .withColumn("session_duration_bucket", duration_class(F.col("session_duration_minutes")))
        .withColumn("event_sequence_number", F.when(F.col("user_id").isNotNull(), F.col("_number")))
    )
    return finished.select(*CLEANED_COLUMNS, *extra)


def survivors_of(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that failed no rule."""
    return tagged.where(F.col("failed_rule").isNull())


def clean_events(raw: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER, staged: bool = True) -> DataFrame:
    """Validate and enrich raw events: one cleaned row per surviving event.

    The survivors are staged once in the shared checkpoint folder (see
    :func:`clickweave.session.stage`) because session bounds and sequence
    offsets both read them; ``staged=False`` leaves them in the plan.
    """
    prepared = prepare_survivors(survivors_of(tag_rules(raw, order_cols)))
    if staged:
        prepared = stage(prepared, "survivors")
    return finish_cleaned(prepared)

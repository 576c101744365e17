"""What changed: dated versions of user attributes, and row-level changes
between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.enrich import UNKNOWN_COUNTRY, walk_order
from clickweave.operators.ordering import dense_position, minute_bucket, previous_row
from clickweave.session import stage


def user_country_history(cleaned: DataFrame) -> DataFrame:
    """One row per stretch of a user's events in one country, with the time
    from which it holds and the time at which the next one starts.

    Events without a known country are no change.  Neighbours are found by
    position, so a user with very many events is spread over tasks.
    """
    known = cleaned.where(F.col("user_id").isNotNull() & (F.col("country_code") != UNKNOWN_COUNTRY))
    events = known.select("user_id", "country_code", "event_ts", "event_id")
    placed = stage(dense_position(events, ["user_id"], walk_order(), minute_bucket("event_ts"), "_pos"), "event-places")
    changed = ~F.col("country_code").eqNullSafe(F.col("prev_country_code"))
    starts = previous_row(placed, ["user_id"], "_pos", ["country_code"]).where(changed)
    versions = dense_position(starts, ["user_id"], [F.col("_pos")], minute_bucket("event_ts"), "version")
    versions = stage(versions.select("user_id", "version", "country_code", "event_ts", "_pos"), "country-versions")
    following = versions.select(
        "user_id", (F.col("version") - 1).alias("version"), F.col("event_ts").alias("valid_to"), F.col("_pos").alias("_next")
    )
    last = placed.groupBy("user_id").agg(F.max("_pos").alias("_last"))
    return (
        versions.join(following, ["user_id", "version"], "left")
        .join(last, "user_id")
        .select(
            "user_id",
            "version",
            "country_code",
            F.col("event_ts").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            (F.coalesce("_next", F.col("_last") + 1) - F.col("_pos")).alias("events"),
        )
    )


def changed_rows(before: DataFrame, after: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``insert``) or holds with other
    values (``update``, with the names of the columns that differ).

    ``key`` is unique in both; a null key matches a null key, and two nulls
    are no difference.
    """
    old = before.select(F.struct(*after.columns).alias("_old"))
    both = after.join(old, F.col(key).eqNullSafe(F.col(f"_old.{key}")) & F.col("_old").isNotNull(), "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(after.columns)]
    is_new = F.col("_old").isNull()
    names = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    change = F.when(is_new, "insert").otherwise("update")
    rows = both.select(change.alias("change"), names.alias("changed_columns"), *after.columns)
    return rows.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))

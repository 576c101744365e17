"""Ordered data-quality rules, quarantine and rule counts.

Rules apply in a fixed order and a removed row counts once, under the first
rule it fails: malformed time, duplicate event id (first arrival wins),
bot traffic, invalid event type, invalid device, null device.  Null
countries are only flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickweave.functions.timeparse import parse_event_time
from clickweave.schema import (
    ARRIVAL_ORDER,
    DEVICE_TYPES,
    EVENT_TYPES,
    NULL_COUNTRY_FLAG,
    QUARANTINE_REASON,
    RULES,
)
from clickweave.session import stage


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts``: the parsed UTC instant of ``event_timestamp``."""
    return df.withColumn("event_ts", parse_event_time(F.col("event_timestamp")))


def first_arrivals(timed: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Arrival position of the first valid-time row of each event id.

    Grouping keeps every null id in one group, so one of them survives.  The
    minimum is a partial aggregate: each map task reduces its own rows before
    the shuffle, so even a very common id (or the null id) stays cheap.
    """
    return (
        timed.where(F.col("event_ts").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
        .select(*(F.col(f"_first.{c}").alias(c) for c in order_cols))
    )


def failed_rule(is_first: Column) -> Column:
    """Name of the first rule a row fails, null for a survivor."""
    event_type_ok = F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
    return (
        F.when(F.col("event_ts").isNull(), F.lit(RULES[0]))
        .when(~is_first, F.lit(RULES[1]))
        .when(F.coalesce(F.col("is_bot"), F.lit(False)), F.lit(RULES[2]))
        .when(~event_type_ok, F.lit(RULES[3]))
        .when(F.col("device_type").isNull(), F.lit(RULES[5]))
        .when(~F.col("device_type").isin(*DEVICE_TYPES), F.lit(RULES[4]))
    )


# Up to so many repeated ids (8 bytes each) are sent to every task.
BROADCAST_IDS = 4_000_000


def sent_to_tasks(hashes: DataFrame, name: str) -> DataFrame:
    """``hashes``, staged, for a join that leaves the other side where it is, unless
    there are too many."""
    found = Observation()
    staged = stage(hashes.observe(found, F.count(F.lit(1)).alias("ids")), name)
    return F.broadcast(staged) if (found.get.get("ids") or 0) <= BROADCAST_IDS else staged


def by_repetition(timed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose event id no other valid-time row has, or without a valid time;
    and the others, staged.

    Ids are told apart by their hash, so a few rows of the second frame may be
    alone after all.  Most ids come once: their rows are never shuffled.
    """
    valid = F.col("event_ts").isNotNull()
    hashes = timed.where(valid).groupBy(F.xxhash64("event_id").alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = sent_to_tasks(hashes.where("_rows > 1").select("_hash", F.lit(True).alias("_repeated")), "repeated-ids")
    marked = timed.withColumn("_hash", F.when(valid, F.xxhash64("event_id"))).join(repeated, "_hash", "left")
    alone = marked.where(F.col("_repeated").isNull()).select(*timed.columns)
    return alone, stage(marked.where("_repeated").select(*timed.columns), "repeated-rows")


def tag_rules(raw: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Every input row with ``event_ts`` and ``failed_rule``.

    The first arrival of each repeated id is found by aggregation and joined back
    on the arrival position, which is unique per row: the join is balanced even
    when one id (or the null id) is very common.
    """
    order_cols = list(order_cols)
    alone, repeated = by_repetition(with_event_time(raw))
    first = first_arrivals(repeated, order_cols).withColumn("_is_first", F.lit(True))
    repeated = repeated.join(first, on=order_cols, how="left").withColumn("_is_first", F.coalesce("_is_first", F.lit(False)))
    tagged = alone.withColumn("_is_first", F.lit(True)).unionByName(repeated)
    return tagged.withColumn("failed_rule", failed_rule(F.col("_is_first"))).drop("_is_first")


def dedup_keep_first(raw: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Valid-time rows that are the first arrival of their event id, with
    the input columns unchanged."""
    order_cols = list(order_cols)
    alone, repeated = by_repetition(with_event_time(raw))
    first = repeated.join(first_arrivals(repeated, order_cols), on=order_cols, how="left_semi")
    return alone.where(F.col("event_ts").isNotNull()).unionByName(first).select(*raw.columns)


def rule_counts(tagged: DataFrame) -> list[Column]:
    """Aggregate expressions: input rows, one count per rule, the null-country
    flag and survivors."""
    rule = F.col("failed_rule")
    return [
        F.count(F.lit(1)).alias("input_rows"),
        *(F.count_if(rule == r).alias(r) for r in RULES),
        F.count_if(rule.isNull() & F.col("country_code").isNull()).alias(NULL_COUNTRY_FLAG),
        F.count_if(rule.isNull()).alias("cleaned_rows"),
    ]


def quality_report(tagged: DataFrame) -> DataFrame:
    """One row of rule counts over a tagged frame (see :func:`tag_rules`)."""
    return tagged.agg(*rule_counts(tagged))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose time cannot be parsed, with their columns unchanged, a null
    ``event_ts`` and the reason.  Needs no shuffle: a malformed row never
    takes part in later rules."""
    timed = with_event_time(raw)
    return timed.where(F.col("event_ts").isNull()).withColumn("bad_record_reason", F.lit(QUARANTINE_REASON))

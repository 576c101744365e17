"""Profiles and delivery reports over the raw feeds, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.numeric import safe_ratio
from clickweave.functions.payload import json_kind, parse_json_object
from clickweave.operators.enrich import utc_date
from clickweave.operators.quality import dedup_keep_first, rule_counts, with_event_time
from clickweave.schema import RAW_EVENT_SCHEMA, REQUIRED_KEYS, RULES

FILE_DATE_PATTERN = r"date=(\d{4}-\d{2}-\d{2})"


def file_date(path_col: str = "source_file"):
    """Landing date written after ``date=`` in a file path."""
    return F.to_date(F.regexp_extract(F.col(path_col), FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def column_profile(raw: DataFrame) -> DataFrame:
    """Per event column: nulls, empty strings, distinct values and lengths.

    The ten columns are unpivoted into (column_name, value) rows so that one
    aggregation covers them; distinct values are counted per column after a
    partial de-duplication on (column_name, value).
    """
    pairs = []
    for name in REQUIRED_KEYS:
        value = F.col(name).cast("string")
        pairs.extend([F.lit(name), value])
    long = raw.select(F.explode(F.map_from_arrays(F.array(*pairs[0::2]), F.array(*pairs[1::2]))).alias("column_name", "value"))
    g = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.col("value") == "").alias("empty_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    return g.select(
        "column_name",
        "null_count",
        "empty_count",
        "distinct_count",
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def top_level_entries(obj) -> F.Column:
    """map<string, variant> of a JSON object variant's top-level entries."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per top-level payload key: objects holding it, value types, distinct
    decoded values and the longest string; plus the count of payloads that
    are not one complete JSON object."""
    obj = parse_json_object(F.col("payload"))
    staged = raw.select(F.col("payload"), obj.alias("_obj"))
    unparsed = staged.where(F.col("payload").isNotNull() & F.col("_obj").isNull()).select(
        F.lit(None).cast("string").alias("key_name"), F.lit(None).cast("variant").alias("_v")
    )
    entries = staged.where(F.col("_obj").isNotNull()).select(
        F.explode(top_level_entries(F.col("_obj"))).alias("key_name", "_v")
    )
    rows = entries.unionByName(unparsed)
    kind = json_kind(F.col("_v"))
    text = F.variant_get(F.col("_v"), "$", "string")
    g = rows.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count_if(kind == "null").alias("null_values"),
        F.count_if(kind == "string").alias("string_values"),
        F.count_if(kind == "number").alias("number_values"),
        F.count_if(~kind.isin("null", "string", "number")).alias("other_values"),
        F.count_distinct(F.when(kind != "null", text)).alias("distinct_values"),
        F.max(F.when(kind == "string", F.length(text))).cast("int").alias("max_length"),
    )
    # One row per distinct key plus the unparsed marker row: a small table.
    total_unparsed = F.sum(F.when(F.col("key_name").isNull(), F.col("rows_with_key"))).over(Window.partitionBy(F.lit(1)))
    out = g.withColumn("unparsed_rows", F.coalesce(total_unparsed, F.lit(0)).cast("long"))
    return out.where(F.col("key_name").isNotNull())


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Event ids delivered two or more times: copies, distinct versions of
    the ten event columns, and the first and last landing file."""
    version = F.struct(*(F.col(c) for c in REQUIRED_KEYS))
    pos = F.struct("source_file", "line_no")
    g = raw.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    )
    return g.where(F.col("copies") >= 2).select(
        "event_id",
        "copies",
        "distinct_versions",
        (F.col("distinct_versions") > 1).alias("conflicting"),
        F.col("_first.source_file").alias("first_file"),
        F.col("_last.source_file").alias("last_file"),
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Valid-time rows by landing date and days between landing and event
    date."""
    timed = with_event_time(raw).where(F.col("event_ts").isNotNull())
    return timed.groupBy(
        file_date().alias("file_date"),
        F.datediff(file_date(), utc_date(F.col("event_ts"))).cast("int").alias("lateness_days"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events"))


def bot_traffic_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day of deduplicated valid-time rows: bot, unknown and human
    rows, the bot share and distinct bot users."""
    d = with_event_time(dedup_keep_first(raw))
    g = d.groupBy(utc_date(F.col("event_ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_bot")).alias("bot_rows"),
        F.count_if(F.col("is_bot").isNull()).alias("unknown_rows"),
        F.count_if(~F.col("is_bot")).alias("human_rows"),
        F.count_distinct(F.when(F.col("is_bot"), F.col("user_id"))).alias("bot_users"),
    )
    return g.select(
        "date",
        "rows",
        "bot_rows",
        "unknown_rows",
        "human_rows",
        safe_ratio(F.col("bot_rows"), F.col("rows")).alias("bot_share"),
        "bot_users",
    )


def rule_counts_by_file(tagged: DataFrame) -> DataFrame:
    """Per landing file: its rows, how many each rule removed, survivors.
    Rules are judged over the whole input (see ``tag_rules``)."""
    g = tagged.groupBy("source_file").agg(*rule_counts(tagged))
    return g.select("source_file", "input_rows", *RULES, "cleaned_rows")


def file_arrival_lag(input_files: DataFrame, raw: DataFrame, feed: str = "web") -> DataFrame:
    """Per landed file of a feed: first arrival, deliveries, rows, newest
    valid event time, lag, and whether a later path landed earlier."""
    files = (
        input_files.where(F.col("feed") == feed)
        .groupBy("source_file")
        .agg(F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("deliveries"))
    )
    per_file = with_event_time(raw).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("max_event_ts")
    )
    j = files.join(per_file, on="source_file", how="left")
    # The file list is one row per landing file: ordering it in one window
    # is bounded by the number of files, not by the data.
    later = Window.orderBy(F.col("source_file").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_later = F.min("first_arrived_at").over(later)
    lag = (F.unix_micros("first_arrived_at") - F.unix_micros("max_event_ts")) / F.lit(1_000_000.0)
    return j.select(
        "source_file",
        "first_arrived_at",
        "deliveries",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "max_event_ts",
        lag.alias("lag_seconds"),
        F.coalesce(earliest_later < F.col("first_arrived_at"), F.lit(False)).alias("out_of_order"),
    )

"""Cleaned events for readers with a question of their own: stored for look-ups,
or without the identity of the people behind them."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.enrich import MICROS_PER_HOUR
from clickweave.session import stage

USER_PARTS = TIME_PARTS = 8
LEAST_USERS = 10
OTHER_COUNTRY = "OTHER"
HMAC_BLOCK = 64


# ------------------------------------------------------------- look-ups


def _user() -> Column:
    return F.coalesce("user_id", F.lit(""))


def with_file_number(events: DataFrame, user_parts: int = USER_PARTS, time_parts: int = TIME_PARTS) -> DataFrame:
    """Add ``file_no``, from 1: equal shares of the rows in order of user, each cut
    into equal shares in order of time.

    So one user's events lie in the files of one share, and one hour's in one or
    two files of each share.  A user with more rows than a share fills several.
    """
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = user_parts * max(1, -(-tasks // user_parts))
    ranges = events.repartitionByRange(tasks, _user(), F.col("event_ts")).withColumn(
        "_share", F.floor(F.spark_partition_id() * user_parts / tasks).cast("int")
    )
    ranges = stage(ranges, "user-shares")
    cuts = [i / time_parts for i in range(1, time_parts)]
    # One row for each share.
    times = ranges.groupBy("_share").agg(F.percentile_approx(F.unix_micros("event_ts"), cuts, 10_000).alias("_cuts"))
    later = F.size(F.filter("_cuts", lambda cut: cut < F.unix_micros("event_ts")))
    file_no = F.col("_share") * time_parts + later + 1
    return ranges.join(F.broadcast(times), "_share").withColumn("file_no", file_no.cast("int")).drop("_share", "_cuts")


def store_for_lookup(events: DataFrame, path: str, user_parts: int = USER_PARTS, time_parts: int = TIME_PARTS) -> DataFrame:
    """Replace the table at ``path`` by ``events`` in ``user_parts * time_parts``
    files, and return what each holds: ``file_no``, ``row_count``, and the first and
    last user and time.  This list is stored under ``<path>/contents``."""
    numbered = with_file_number(events, user_parts, time_parts)
    rows = numbered.repartition("file_no").sortWithinPartitions("file_no", _user(), "event_ts")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file_no").parquet(f"{path}/events")
    stored = events.sparkSession.read.schema(numbered.schema).parquet(f"{path}/events")
    contents = stored.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(_user()).alias("first_user"),
        F.max(_user()).alias("last_user"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    contents.coalesce(1).write.mode("overwrite").parquet(f"{path}/contents")
    return events.sparkSession.read.schema(contents.schema).parquet(f"{path}/contents")


def look_up(spark: SparkSession, path: str, user_id: str | None = None, hour: datetime | None = None) -> DataFrame:
    """Stored events of a user, of the hour from ``hour`` on, or of both; only files
    that can hold some are opened."""
    files, wanted = F.lit(True), F.lit(True)
    if user_id is not None:
        files &= F.lit(user_id).between(F.col("first_user"), F.col("last_user"))
        wanted &= F.col("user_id") == user_id
    if hour is not None:
        start = F.lit(hour)
        end = F.timestamp_micros(F.unix_micros(start) + MICROS_PER_HOUR)
        files &= (F.col("last_ts") >= start) & (F.col("first_ts") < end)
        wanted &= (F.col("event_ts") >= start) & (F.col("event_ts") < end)
    numbers = [r["file_no"] for r in spark.read.parquet(f"{path}/contents").where(files).select("file_no").collect()]
    return spark.read.parquet(f"{path}/events").where(F.col("file_no").isin(numbers) & wanted).drop("file_no")


# ------------------------------------------------------ anonymised export


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hex; null stays null.  Without the secret nobody can
    find the key of a known id."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK else key).ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _without_details(cleaned: DataFrame, least_users: int) -> DataFrame:
    """The events' exported values, with ids still in place of keys."""
    users = cleaned.groupBy("country_code").agg(F.count_distinct("user_id").alias("_users"))
    common = users.where(F.col("_users") >= least_users).select("country_code", F.lit(True).alias("_common"))
    hour = F.floor(F.unix_micros("event_ts") / MICROS_PER_HOUR) * MICROS_PER_HOUR
    # Country codes are few, so the events stay where they are.
    return cleaned.join(F.broadcast(common), "country_code", "left").select(
        "user_id",
        "session_id",
        "event_type",
        F.timestamp_micros(hour.cast("long")).alias("event_hour"),
        F.when(F.col("_common"), F.col("country_code")).otherwise(OTHER_COUNTRY).alias("country_code"),
        "device_type",
        F.substring_index("page", "?", 1).alias("page"),
        "product_id",
    )


def _exported(secret: str) -> dict[str, Column]:
    keys = {
        "user_key": keyed_digest(F.col("user_id"), secret),
        "session_key": keyed_digest(F.concat(F.lit("session "), "session_id"), secret),
    }
    return keys | {c: F.col(c) for c in ("event_type", "event_hour", "country_code", "device_type", "page", "product_id")}


def anonymised_events(cleaned: DataFrame, secret: str, least_users: int = LEAST_USERS) -> DataFrame:
    """Cleaned events with keys in place of user and session ids, times cut to the
    hour, pages without search terms, and ``OTHER`` for countries in which fewer
    than ``least_users`` users are seen.

    The same secret gives the same keys.  It is part of the query's plan, so plans
    and event logs of this job must be kept from the readers of the export.
    """
    return _keyed(_without_details(cleaned, least_users), secret)


def _keyed(events: DataFrame, secret: str) -> DataFrame:
    return events.select(*(value.alias(name) for name, value in _exported(secret).items()))


def export_anonymised(cleaned: DataFrame, path: str, secret: str) -> DataFrame:
    """Replace the export at ``path``.  Rows are dealt to files and sorted by their
    exported values alone, so their order tells nothing of the ids.  Keys are much
    longer than ids, so rows get them once they are dealt."""
    spread = _without_details(cleaned, LEAST_USERS).repartition(F.xxhash64(*_exported(secret).values()))
    export = _keyed(spread, secret)
    export.sortWithinPartitions(F.xxhash64(*export.columns), *export.columns).write.mode("overwrite").parquet(path)
    return cleaned.sparkSession.read.schema(export.schema).parquet(path)

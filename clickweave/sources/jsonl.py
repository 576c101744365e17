"""JSON Lines files of events: export by landing date, and reading landed
files back with their arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.payload import parse_json_object
from clickweave.schema import REQUIRED_KEYS

FILE_DATE_PATTERN = r"date=(\d{4}-\d{2}-\d{2})"


def landing_date(path: Column) -> Column:
    """The YYYY-MM-DD written after ``date=`` in a file path, as a date."""
    return F.to_date(F.regexp_extract(path, FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def _payload_value(payload: Column) -> Column:
    """Payload as a variant: the nested object when the text is one JSON
    object, otherwise the text itself as a JSON string (null stays null)."""
    as_text = F.variant_get(F.try_parse_json(F.to_json(F.array(payload))), "$[0]", "variant")
    return F.when(payload.isNotNull(), F.coalesce(parse_json_object(payload), as_text))


def event_json_line(df: DataFrame) -> Column:
    """One JSON object per row with the ten event keys, nulls written
    explicitly and the payload nested when it parses."""
    fields = [F.col(k) for k in REQUIRED_KEYS if k != "payload"] + [_payload_value(F.col("payload")).alias("payload")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def write_events_jsonl(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write raw event records as JSON lines under ``date=YYYY-MM-DD``
    folders taken from each row's landing file, in file then line order;
    only the dates written are replaced.  Returns lines per landing date.

    Rows are range-partitioned on (date, file, line): a large date spreads
    over several tasks, and its part files, in name order, keep line order.
    """
    dated = raw.withColumn("date", landing_date(F.col("source_file")))
    laid_out = dated.repartitionByRange("date", "source_file", "line_no").sortWithinPartitions(
        "date", "source_file", "line_no"
    )
    (
        laid_out.select(event_json_line(laid_out).alias("value"), "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .text(output_dir)
    )
    return dated.groupBy(F.col("date").alias("file_date")).agg(F.count(F.lit(1)).alias("lines"))


def read_events_jsonl(spark: SparkSession, input_dir: str, pattern: str = "date=*/*") -> DataFrame:
    """Lines of landed JSONL files with ``source_file`` and an order column
    ``line_no`` that follows line order within each file and is unique in it:
    where the line's split starts, then the row's place among those of its
    task, both in full."""
    text = spark.read.text(f"{input_dir.rstrip('/')}/{pattern}").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    ordered = text.withColumn("_seq", F.monotonically_increasing_id())
    return ordered.select(
        "source_file",
        F.expr("CAST(_block AS DECIMAL(19, 0)) * 10000000000BD + (_seq & 8589934591)").alias("line_no"),
        "line",
    )

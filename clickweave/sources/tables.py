"""Parquet tables of landed records (one row per delivered line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The feeds ``raw_events``, ``late_events`` and ``event_lines`` keep each
    record's ``source_file`` and ``line_no``, which fix its arrival order;
    ``input_files`` is the delivery log of landing files.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

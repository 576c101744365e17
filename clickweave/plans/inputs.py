"""Inputs shared by the reports: the landed feeds and the cleaned events.

Most reports read the cleaned events.  They are computed once per Spark
application and state of the landed files and staged in the shared checkpoint
folder, so that a session answering many reports cleans the feed once, and each
report scans the staged copy with column pruning.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.enrich import clean_events
from clickweave.session import configure, stage
from clickweave.sources.tables import read_table

_LOCK = threading.Lock()
# For each application and folder, the state of the files and their cleaned events.
_CLEANED: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "raw_events")


def files_state(spark: SparkSession, path: str) -> tuple:
    """Number of files under ``path`` and a digest of their names, sizes and
    times, which changes whenever one is added, replaced or removed.  File
    contents are not read."""
    files = spark.read.format("binaryFile").load(path)
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).head())


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned web events of ``data_dir``, staged once per application for as
    long as the landed files stay the same."""
    configure(spark)
    folder = data_dir.rstrip("/")
    key, state = (spark.sparkContext.applicationId, folder), files_state(spark, f"{folder}/raw_events.parquet")
    with _LOCK:
        if key not in _CLEANED or _CLEANED[key][0] != state:
            _CLEANED[key] = state, stage(clean_events(read_table(spark, data_dir, "raw_events")), "cleaned_events")
        return _CLEANED[key][1]

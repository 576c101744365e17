"""Adding events to stored tables: equal to a full run, safe to repeat."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickweave.functions.timeparse import repair_event_time
from clickweave.schema import CLEANED_COLUMNS


def stored(spark, out, name):
    table = spark.read.parquet(f"{out}/{name}")
    return table.select(*sorted(CLEANED_COLUMNS if name == "cleaned_events" else table.columns))


def files(out):
    """Every data file of the tables and when it was written."""
    found = {}
    for folder, _, names in os.walk(out):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def date_folder(out, file):
    return "/".join(os.path.relpath(file, out).split("/")[:2])


def test_further_time_layouts(spark):
    texts = {
        "2026-04-07 08:15:00": "2026-04-07T08:15:00Z", "2026/04/07 08:15:00": "2026-04-07T08:15:00Z",
        "1775549700": "2026-04-07T08:15:00Z", "2026-04-31 08:15:00": None, "2026/04/07 08:15": None, "2026-04/07 08:15:00": None,
        "17755497000": None, " 1775549700": None, "1775549700\n": None, "2026-04-07 25:00:00": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", repair_event_time(F.col("t")))
    assert dict(map(tuple, rows.collect())) == texts

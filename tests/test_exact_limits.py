"""Values and inputs at the edges of what types and readers hold."""

import pytest
from pyspark.sql import functions as F

from clickweave.functions.payload import parse_json_object
from clickweave.operators.summaries import exact_sum
from clickweave.session import run_folder
from clickweave.sources import jsonl


def test_large_amounts_stay_in_the_sum(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    got = {r["k"]: r["s"] for r in rows.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": 1e30, "b": 0.3, "c": None}


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ('{"a":1,"a":2}', True), ("{}", True), ('{"a":1}]junk}', False),
     ('{"a":1}],[{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1} x}', False), ("[1]", False), ("", False)],
)
def test_exactly_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_object(F.col("t")).isNotNull().alias("ok"))
    assert row.head()["ok"] is valid


def test_line_positions_are_distinct_in_long_files(spark):
    folder = run_folder(spark, "long-file")
    spark.range(1_100_000).select(F.col("id").cast("string")).coalesce(1).write.text(f"{folder}/date=2026-04-01")
    lines = jsonl.read_events_jsonl(spark, folder).select("line_no", F.col("line").cast("long").alias("n"))
    assert lines.select("line_no").distinct().count() == 1_100_000
    pairs = lines.where("n % 50000 < 2").orderBy("line_no").collect()
    assert [r["n"] for r in pairs] == sorted(r["n"] for r in pairs)

"""JSON Lines export round trip."""

import json

from pyspark.sql import functions as F

from clickweave.schema import REQUIRED_KEYS
from clickweave.session import run_folder
from clickweave.sources import jsonl
from clickweave.sources.tables import read_table


def test_export_round_trip(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_events")
    out = run_folder(spark, "jsonl-test")
    counts = {r["file_date"]: r["lines"] for r in jsonl.write_events_jsonl(raw, out).collect()}
    back = spark.read.text(out).withColumn("d", F.col("date").cast("string"))
    per_date = {r[0]: r[1] for r in back.groupBy("d").count().collect()}
    assert {str(k): v for k, v in counts.items()} == per_date
    assert sum(counts.values()) == raw.count()
    got = sorted((json.dumps(json.loads(r[0], parse_int=float), sort_keys=True) for r in back.select("value").collect()))

    def expected(row):
        rec = {k: row[k] for k in REQUIRED_KEYS}
        p = rec["payload"]
        if p is not None:
            try:
                v = json.loads(p, parse_int=float)
                rec["payload"] = v if isinstance(v, dict) and p.strip().endswith("}") else p
            except ValueError:
                pass
        return json.dumps(rec, sort_keys=True)

    want = sorted(expected(r) for r in raw.collect())
    assert got == want

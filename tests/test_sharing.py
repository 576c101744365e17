"""Events stored for look-ups, and exported without identities."""

import hashlib
import hmac
from datetime import timedelta

from pyspark.sql import functions as F

from clickweave.plans import reports, sharing
from clickweave.session import run_folder
from tests.compare import assert_same


def test_look_ups_open_few_files(spark, sf_dir):
    cleaned, path = reports.clean_events(spark, sf_dir), run_folder(spark, "lookup-test")
    files = sharing.store_for_lookup(cleaned, path).collect()
    share = cleaned.count() / 64
    assert sorted(f["file_no"] for f in files) == list(range(1, 65))
    assert all(share / 2 <= f["row_count"] <= 2 * share for f in files)
    users = [r[0] for r in cleaned.select("user_id").dropna().distinct().collect()]
    opened = [sum(f["first_user"] <= u <= f["last_user"] for f in files) for u in users]
    assert sum(opened) / len(opened) <= 16
    hours = [r[0] for r in cleaned.select(F.date_trunc("hour", "event_ts")).distinct().collect()]
    opened = [sum(f["last_ts"] >= h and f["first_ts"] < h + timedelta(hours=1) for f in files) for h in hours]
    assert sum(opened) / len(opened) <= 16

    whole = spark.read.parquet(f"{path}/events").select(*cleaned.columns)
    assert_same(whole, cleaned.toPandas())
    found = sharing.look_up(spark, path, user_id=users[5])
    assert_same(found, cleaned.where(F.col("user_id") == users[5]).toPandas())
    assert "PartitionFilters: [file_no" in found._jdf.queryExecution().executedPlan().toString()
    both = sharing.look_up(spark, path, users[5], found.select(F.date_trunc("hour", "event_ts")).head()[0])
    assert 0 < both.count() <= found.count()


def test_a_repeated_store_replaces_the_files(spark, small_dir):
    cleaned, path = reports.clean_events(spark, small_dir), run_folder(spark, "lookup-test")
    for rows in (cleaned, cleaned.where("hour < 12")):
        files = sharing.store_for_lookup(rows, path)
        assert files.agg(F.sum("row_count")).head()[0] == rows.count() == spark.read.parquet(f"{path}/events").count()


def test_keys_are_those_of_hmac(spark):
    ids = ["usr_1", "", "Zoë", None]
    for secret in ("short", "long" * 40):
        rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", sharing.keyed_digest(F.col("id"), secret))
        want = {i: None if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids}
        assert dict(map(tuple, rows.collect())) == want


def test_export_hides_people_and_keeps_the_rest(spark, odd_dir):
    cleaned = reports.clean_events(spark, odd_dir)
    export = sharing.export_anonymised(cleaned, run_folder(spark, "export-test"), "made-up secret")
    assert export.count() == cleaned.count()
    for key, name in (("user_key", "user_id"), ("session_key", "session_id")):
        assert export.select(F.count_distinct(key)).head()[0] == cleaned.select(F.count_distinct(name)).head()[0]
    users = {r[0]: r[1] for r in cleaned.groupBy("country_code").agg(F.count_distinct("user_id")).collect()}
    assert any(n < 10 for n in users.values())
    want = cleaned.select("event_type", "event_ts", "country_code", "device_type", "page", "product_id").collect()
    want = sorted(
        (e, t.replace(minute=0, second=0, microsecond=0), c if users[c] >= 10 else "OTHER", d, str(p and p.split("?")[0]), str(i))
        for e, t, c, d, p, i in want
    )
    got = export.select("event_type", "event_hour", "country_code", "device_type", "page", "product_id").collect()
    assert sorted((*r[:4], str(r[4]), str(r[5])) for r in got) == want

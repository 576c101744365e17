from clickweave.operators.history import changed_rows
from clickweave.plans import reports


def _by_id(rows):
    return {r["event_id"]: r for r in rows}


def test_change_feed_turns_the_old_events_into_the_merged_ones(spark, odd_dir):
    before = _by_id(reports.clean_events(spark, odd_dir).collect())
    after = _by_id(reports.merge_late_events(spark, odd_dir).collect())
    feed = reports.late_change_feed(spark, odd_dir).collect()
    want = {}
    for key, row in after.items():
        if key not in before:
            want[key] = ("insert", [])
        elif row != before[key]:
            want[key] = ("update", sorted(c for c in row.asDict() if row[c] != before[key][c]))
    assert want and len(feed) == len(want)
    assert {r["event_id"]: (r["change"], r["changed_columns"]) for r in feed} == want
    assert all(tuple(r)[2:] == tuple(after[r["event_id"]]) for r in feed)


def test_null_keys_match_and_nulls_are_no_difference(spark):
    schema = "event_id string, page string"
    before = spark.createDataFrame([(None, "/a"), ("1", None), ("2", "/b")], schema)
    after = spark.createDataFrame([(None, "/c"), ("1", None), ("2", None), ("3", None)], schema)
    rows = {r["event_id"]: (r["change"], r["changed_columns"]) for r in changed_rows(before, after).collect()}
    assert rows == {None: ("update", ["page"]), "2": ("update", ["page"]), "3": ("insert", [])}
    assert changed_rows(before, before).count() == 0

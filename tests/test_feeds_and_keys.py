"""The union of both feeds and the payload keys, against plain Python."""

import json

from clickweave.plans import reports


def test_union_keeps_every_row_in_arrival_order(spark, odd_dir):
    web, app = reports.raw_events(spark, odd_dir), reports.ingest_event_lines(spark, odd_dir)
    both = reports.union_event_batches(spark, odd_dir)
    rows = [("web", r.asDict() | {"type_error": None}) for r in web.collect()] + [("app", r.asDict()) for r in app.collect()]
    rows.sort(key=lambda r: (r[0] == "app", r[1]["source_file"].encode(), r[1]["line_no"]))
    want = [{"feed": feed, "arrival_rank": i, **row} for i, (feed, row) in enumerate(rows, 1)]
    assert [r.asDict() for r in both.orderBy("arrival_rank").collect()] == want


def test_payload_keys(spark, odd_dir):
    keys, unparsed = {}, 0
    for (text,) in reports.raw_events(spark, odd_dir).select("payload").dropna().collect():
        try:
            payload = json.loads(text)
            assert isinstance(payload, dict)
        except (ValueError, AssertionError):
            unparsed += 1
            continue
        for key, value in payload.items():
            keys.setdefault(key, []).append(value)
    want = {}
    for key, values in keys.items():
        strings = [v for v in values if isinstance(v, str)]
        numbers = [v for v in values if isinstance(v, (int, float)) and not isinstance(v, bool)]
        nulls = values.count(None)
        distinct = {v if isinstance(v, str) else json.dumps(v) for v in values if v is not None}
        others = len(values) - nulls - len(strings) - len(numbers)
        longest = max(map(len, strings), default=None)
        want[key] = (len(values), nulls, len(strings), len(numbers), others, len(distinct), longest, unparsed)
    assert {r[0]: tuple(r)[1:] for r in reports.payload_key_profile(spark, odd_dir).collect()} == want

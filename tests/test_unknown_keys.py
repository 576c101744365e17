"""Quarantined records keep the keys that the event columns don't hold."""

import json

from clickweave.plans import reports
from clickweave.schema import REQUIRED_KEYS, STRING_KEYS
from clickweave.sources.tables import read_table


def carried(line):
    """What the ten columns don't hold of a record, by Python's reader."""
    record = json.loads(line)
    held = {k: v for k, v in record.items() if k in STRING_KEYS and (v is None or isinstance(v, str))}
    held |= {k: v for k, v in record.items() if k == "payload" or (k == "is_bot" and (v is None or isinstance(v, bool)))}
    return {k: v for k, v in record.items() if k not in held} or None


def test_nothing_of_a_record_is_lost(spark, odd_dir, sf_dir):
    for folder in (odd_dir, sf_dir):
        text = {(r["source_file"], r["line_no"]): r["line"] for r in read_table(spark, folder, "event_lines").collect()}
        rows = reports.quarantine_app_records(spark, folder)
        assert rows.columns == ["source_file", "line_no", *REQUIRED_KEYS, "bad_record_reason", "extra"]
        rows = rows.collect()
        assert rows and any(r["extra"] for r in rows)
        for r in rows:
            assert (json.loads(r["extra"]) if r["extra"] else None) == carried(text[r["source_file"], r["line_no"]])

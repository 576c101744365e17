"""Reports see landed files that are added while a session runs."""

from clickweave.plans.inputs import cleaned_events, raw_events
from clickweave.session import run_folder


def test_new_files_are_cleaned_too(spark, small_dir):
    folder = run_folder(spark, "growing")
    raw = raw_events(spark, small_dir)
    first = raw.where("source_file < 'web/date=2026-04-10'")
    first.write.parquet(f"{folder}/raw_events.parquet")
    before = cleaned_events(spark, folder)
    assert cleaned_events(spark, folder) is before
    raw.join(first, ["source_file", "line_no"], "left_anti").select(raw.columns).write.mode("append").parquet(f"{folder}/raw_events.parquet")
    assert cleaned_events(spark, folder).count() == cleaned_events(spark, small_dir).count() > before.count()

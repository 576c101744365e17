"""Incremental loading of landed files with a durable record of loaded files.

A run takes every listed file that no commit names and loads them as one batch
of an :class:`~clickweave.streaming.cleaner.OnlineCleaner`, in the order of
their first listing.  The batch's file names are stored with it and count once
it is committed.  After a stop at any point the next run loads all files that
are still missing, so it ends as one uninterrupted run.  A second listing of a
loaded path changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import stage
from clickweave.streaming.cleaner import OnlineCleaner
from clickweave.streaming.landing import first_listings


class IncrementalLoader:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.cleaner = OnlineCleaner(spark, state_dir)

    def pending(self, input_files: DataFrame, feed: str = "web") -> DataFrame:
        """Listed files that no commit names, with their first arrival."""
        listed, loaded = first_listings(input_files, feed), self.cleaner.committed_files()
        return listed if loaded is None else listed.join(loaded, "source_file", "left_anti")

    def run(self, raw: DataFrame, input_files: DataFrame, feed: str = "web") -> int:
        """Load all pending files as one commit; returns how many there were."""
        pending = stage(self.pending(input_files, feed), "pending-files")
        count = pending.count()
        if count:
            batch = self.cleaner.next_batch()
            self.cleaner.name_files(pending.select("source_file"), batch)
            self.cleaner.process(raw.join(pending, "source_file"), batch)
        return count

    def cleaned(self) -> DataFrame:
        """Cleaned events over everything committed, with ``source_file``."""
        return self.cleaner.cleaned()

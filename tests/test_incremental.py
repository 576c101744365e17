"""Incremental loading: stops and restarts end as one uninterrupted run."""

import pytest
from pyspark.sql import functions as F
from clickweave.plans.incremental import IncrementalLoader
from clickweave.session import run_folder
from clickweave.sources.tables import read_table


@pytest.fixture(scope="module")
def feed(spark, sf_dir):
    return read_table(spark, sf_dir, "raw_events"), read_table(spark, sf_dir, "input_files")


def test_relisted_path_is_ignored(spark, feed):
    raw, files = feed
    later = F.col("arrived_at") + F.expr("INTERVAL 400 DAYS")
    again = files.where(F.col("feed") == "web").limit(3).withColumn("arrived_at", later)
    loader = IncrementalLoader(spark, run_folder(spark, "inc-relist"))
    loader.run(raw, files)
    assert loader.run(raw, files.unionByName(again)) == 0

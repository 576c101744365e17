"""Session settings the jobs rely on, and lineage cuts through shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC instants, adaptive execution with skew
# splitting for joins on hot keys (placeholder sessions, anonymous users).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key also where its join feeds an aggregate on the same key, at
    # the price of one more shuffle of partial results.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State of many batches lies in many small folders: list them in few tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a running session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write there, so the folder must be
    visible to every executor; the cluster (or a test) names it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame that
    reads it back, so lost executors never replay a long plan."""
    spark = df.sparkSession
    path = checkpoint_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared checkpoint folder."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_dir(spark).rstrip('/')}/clickweave-runs/{app}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return
    a frame reading it back.

    Used where one expensive intermediate feeds several branches (session
    bounds, sequence offsets, funnel stages): the branches then scan the
    staged copy, with column pruning, instead of each replaying the plan,
    and a lost executor never has to recompute the upstream stages.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/clickweave-stage/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""What several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(folds: int, fold: int, column: str = "doc_id") -> Column:
    """Whether a document falls into one of ``folds`` equal parts, by the
    CRC-32 of its id's text.  A null id is in none."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))

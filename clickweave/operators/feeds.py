"""Combining feeds: the web feed and the parsed app feed as one input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.sources.lines import ingest_event_lines


def arrival_rank(df: DataFrame, order_cols=("feed_order", "source_file", "line_no")) -> DataFrame:
    """Add ``arrival_rank``: dense 1-based position in ``order_cols`` order.

    Rows are ranked inside their file (a file is a bounded unit of
    delivery), and each file is offset by the row counts of the files
    before it; only the per-file counts -- one row per file -- are ordered
    in a single window.
    """
    file_keys = list(order_cols[:-1])
    line = order_cols[-1]
    within = df.withColumn("_in_file", F.row_number().over(Window.partitionBy(*file_keys).orderBy(line)))
    sizes = df.groupBy(*file_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*file_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*file_keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = within.join(offsets, on=file_keys)
    return ranked.withColumn("arrival_rank", (F.col("_offset") + F.col("_in_file")).cast("long")).drop(
        "_in_file", "_offset"
    )


def union_event_batches(web: DataFrame, app_lines: DataFrame) -> DataFrame:
    """Every web row, then every readable app row, matched by column name;
    ``feed`` tells them apart and ``arrival_rank`` orders them all."""
    app = ingest_event_lines(app_lines)
    both = web.withColumn("feed", F.lit("web")).withColumn("feed_order", F.lit(0)).unionByName(
        app.withColumn("feed", F.lit("app")).withColumn("feed_order", F.lit(1)), allowMissingColumns=True
    )
    ranked = arrival_rank(both)
    cols = ["feed", "arrival_rank", "source_file", "line_no", *[c for c in app.columns if c not in ("source_file", "line_no")]]
    return ranked.select(*cols)

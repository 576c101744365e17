"""Mixing sources to target weights.

The mix has as many words as the corpus.  Each source's share follows its
weight, but no source gives more than ``max_epochs`` times its own words; what
it can't give is shared by the others, by weight, until none is above its
limit (water-filling).  A source then gives whole repetitions of all its
documents and one more pass, in seeded order, that ends at the word where the
target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import text_or_empty
from clickweave.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
# Documents of a source are ordered in so many parts, so that no task orders a
# whole source.
PART_SHIFT = 52
PARTS = 1 << (64 - PART_SHIFT)
# Plans of more sources than this are joined by shuffling instead.
MOST_BROADCAST_SOURCES = 10_000


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from one row per
    source.  Sources take the weights in turn, by code point, null last.

    A source is at its limit if the water level, words per unit of weight,
    stands above its limit by weight.  In order of that quotient, the level
    after clamping all sources before a row is what is left over by the weight
    that is left, and its maximum is the final level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn)
    limit = F.col("source_size") * float(max_epochs)
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    clamped = F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumn("level", (total - clamped) / open_weight)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _sized(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """Documents with their size, a seeded draw that orders them, and the part
    of the order they fall into."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return docs.select("doc_id", "source", word_count().alias("size"), draw.alias("draw"), *more).withColumn(
        "part", F.shiftrightunsigned("draw", PART_SHIFT).cast("int")
    )


def source_plan(rows: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """What each source gives (``of`` names it): ``source_size``, ``target``,
    ``passes`` over all its documents, and a last pass over the parts before
    ``cut_part`` and over ``cut_words`` words of that part."""
    parts = cut_lineage(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_epochs
    ).withColumnRenamed("source", "of")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    last_pass = F.round("target").cast("long") - passes * F.col("source_size")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = last_pass - F.coalesce(F.sum("part_size").over(earlier), F.lit(0))
    cut = (F.col("left") >= 0) & (F.col("left") < F.col("part_size"))
    return cut_lineage(
        parts.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumns({"passes": passes, "left": left})
        .groupBy("of", "source_size", "target", "passes")
        .agg(
            F.coalesce(F.max(F.when(cut, F.col("part"))), F.lit(PARTS)).alias("cut_part"),
            F.max(F.when(cut, F.col("left"))).alias("cut_words"),
        )
    )


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the figures of their source and ``extra``, the words that
    its last pass takes of them.  Only the part in which that pass ends is
    ordered document by document."""
    few = plan.count() <= MOST_BROADCAST_SOURCES
    planned = rows.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("of")))
    whole = F.when(F.col("part") < F.col("cut_part"), F.col("size")).otherwise(F.lit(0)).cast("long")
    earlier = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("cut_words") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return (
        planned.where("part != cut_part")
        .withColumn("extra", whole)
        .unionByName(
            planned.where("part = cut_part").withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left)))
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 7
) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words that its source gives) and ``taken``
    (words that the mix takes of it, repeats counted).

    The taken words of a source add up to its rounded target.  A document is
    taken ``max_epochs`` times at most.  The same rows and seed give the same
    mix.  Null texts have no words, a null source is a source of its own, and
    repeated rows count as documents.  An empty table gives no rows.
    """
    rows = cut_lineage(_sized(docs, seed))
    taken = F.col("passes") * F.col("size") + F.col("extra")
    return _taken(rows, source_plan(rows, weights, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 7
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its
    columns and its whole text.  The one document of a source in which the last
    pass ends is taken with a chance of the share of its words that are due.  So
    a source misses its target by less than a document, and many small sources
    together meet theirs.  Documents without words are not part of a mix.
    """
    plan = source_plan(_sized(docs, seed), weights, max_epochs)
    rows = _sized(docs, seed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.col("passes") + (drawn * F.col("size") < F.col("extra")).cast("int")
    taken = _taken(rows, plan).where("size > 0").select("whole", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return taken.select(*(F.col(f"whole.`{c}`") for c in docs.columns))

"""Documents that resemble a target text collection, by importance resampling.

A text's features are its words and runs of words.  They are counted in a fixed
number of buckets, over all documents and over the target.  A bucket that the
target uses more than the documents do has a positive gain, and a document's
weight is the sum of the gains of its features.  Documents are then drawn without
replacement, in proportion to the exponential of their weight: each weight gets
seeded Gumbel noise, and the highest sums win.

Words come from the ``tokenizers`` library's splitting step, which needs no
training and tells where each word lies.  A run of words is what lies between the
start of its first word and the end of its last.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import free_name
from clickweave.session import cut_lineage, stage

# Words are made of digits, letters and everything beyond ASCII.  All else becomes
# one space, so that the splitting pattern is short, which halves its time.
BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = "[^ ]+"
LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
# Characters split at once, so that a very long text needs little memory.
PIECE = 1 << 13
PLACE_BITS = 33  # of a row inside its partition, in Spark's increasing ids


class FeatureCounter:
    """Counts a text's features by bucket."""

    def __init__(self, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN):
        from tokenizers import Regex, pre_tokenizers

        self.buckets, self.longest_run = buckets, longest_run
        self.split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)

    def features(self, text: str | None) -> Iterator[list[str]]:
        """All runs of up to ``longest_run`` words, joined by one space; first
        the words of a piece of the text, then its longer runs."""
        # bytes.lower changes A to Z only.
        spaced = BETWEEN_WORDS.sub(b" ", (text or "").encode().lower()).decode()
        at, before = 0, []
        while at < len(spaced):
            end = spaced.find(" ", at + PIECE)
            end = len(spaced) if end < 0 else end
            new = [(at + first, at + last) for _, (first, last) in self.split.pre_tokenize_str(spaced[at:end])]
            places = before + new
            for run in range(1, self.longest_run + 1):
                last = max(len(before), run - 1)
                pairs = zip(places[last - run + 1 :], places[last:], strict=False)
                yield [spaced[start:stop] for (start, _), (_, stop) in pairs]
            before = places[max(0, len(places) - self.longest_run + 1) :] if self.longest_run > 1 else []
            at = end

    def count(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """(words, buckets that occur, features in each of them)."""
        words, found = 0, [np.zeros(0, np.int64)]
        for i, features in enumerate(self.features(text)):
            words += len(features) if i % self.longest_run == 0 else 0
            found.append(np.fromiter((zlib.crc32(f.encode()) for f in features), np.int64, len(features)) % self.buckets)
        return words, *np.unique(np.concatenate(found), return_counts=True)


def count_features(texts: DataFrame, key: str, buckets: int, longest_run: int) -> DataFrame:
    """``key``, ``n_words``, and ``bucket`` and ``times``, two lists of the same
    length: how many of the text's features fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = FeatureCounter(buckets, longest_run)
        for batch in batches:
            words, found, times = zip(*map(counter.count, batch.column(1).to_pylist()), strict=True) if batch.num_rows else ((), (), ())
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([[], *x]), pa.int64())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), *lists], [key, "n_words", "bucket", "times"]
            )

    key_type = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(
        counted, f"{key} {key_type}, n_words long, bucket array<long>, times array<long>"
    )


def histogram(counted: DataFrame, buckets: int) -> list[int]:
    """Features of all texts in each bucket.  There is one row for each bucket,
    so the driver's part doesn't grow with the texts."""
    each = counted.select(F.explode(F.arrays_zip("bucket", "times")).alias("f")).select("f.bucket", "f.times")
    total = dict(each.groupBy("bucket").agg(F.sum("times")).collect())
    return [total.get(b, 0) for b in range(buckets)]


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each
    bucket, with one feature added to every bucket of both."""
    size, target_size = sum(documents) + len(documents), sum(target) + len(target)
    ratios = (float(t + 1) * size / (float(s + 1) * target_size) for s, t in zip(documents, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def sum_gains(counted: DataFrame, key: str, gains: np.ndarray) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of each text."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, times = batch.column(2).offsets.to_numpy(), batch.column(3).values.to_numpy()
            gained = gains[batch.column(2).values.to_numpy()] * times
            sums = [pa.array(np.diff(np.cumsum([0, *x])[ends])) for x in (times, gained)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sums], [key, "n_words", "n_features", "weight"])

    key_type = counted.schema[key].dataType.simpleString()
    return counted.mapInArrow(weighed, f"{key} {key_type}, n_words long, n_features long, weight long")


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw that seed and id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.ln(-F.ln(drawn))).cast("long")


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, from 1 in ``order`` over the whole table.  Rows are
    dealt to tasks by ranges of the order, and each task's rows are numbered
    behind those of the tasks before it."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(sorted_rows.withColumn("place", F.monotonically_increasing_id())).withColumns(
        {"part": F.shiftright("place", PLACE_BITS), "nth": F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)}
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").select(*rows.columns, (F.col("before") + F.col("nth") + 1).alias("rank"))


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest_run: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``
    (weight with noise) and ``rank``: 1 for the first document drawn, null for
    those not drawn.

    Of the documents with at least ``least_words`` words, ``share_percent`` in a
    hundred are drawn, rounded down.  Equal scores go to the smaller ``doc_id``.
    Null and empty texts have no features and a weight of 0.  Repeated rows count
    as documents; their noise is the same.  With an empty target, all documents
    are weighed against equally filled buckets; without documents there are no
    rows.  Other columns are ignored.
    """
    key = free_name(target, "item")
    items = target.select(F.lit(0).alias(key), "text")
    counted = stage(count_features(docs, "doc_id", buckets, longest_run), "features")
    gains = bucket_gains(histogram(counted, buckets), histogram(count_features(items, key, buckets, longest_run), buckets))
    scored = stage(
        sum_gains(counted, "doc_id", gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scores"
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * share_percent // 100
    ranked = with_rank(scored.where(enough).select(*columns), [F.col("score").desc(), F.col("doc_id").asc_nulls_first()])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )

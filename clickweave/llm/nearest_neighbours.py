"""Nearest neighbours of vectors, by multi-index hashing of binary codes.

A rotation learned from a sample turns each vector into a code of one bit for
each direction, so that near vectors have codes that differ in few bits.  Codes
are cut into substrings of eight bits, and each substring has an index.  Two codes
that differ in at most r bits differ in at most r / m bits in one of their m
substrings (pigeonhole), so looking up all values that near in every index
retrieves each code within r bits.  The vectors of these codes are then ranked by
their exact distance.

The radius r is the one within which a few sampled vectors, searched exactly over
all rows, have nearly all of their neighbours.

Rows and queries are dealt to blocks of bounded size, and each block of queries
meets each block of rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import stage

NEIGHBOURS = 10
MOST_BITS = 64
# Vectors that the rotation is learned from, and those that the radius is.
SAMPLE = 20_000
PROBES = 300
PROBE_RECALL = 0.97
ROTATION_STEPS = 30
BLOCK_ROWS = 50_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def bits_apart(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=-1, dtype=np.int64)


def distances(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - vector).sum(axis=1))


class BinaryCodes:
    """Codes whose bits tell on which side of learned planes a vector lies."""

    def __init__(self, sample: np.ndarray):
        """Rotate the sample's principal directions until its vectors lie as near
        as possible to the corners of a cube."""
        self.bits = min(MOST_BITS, sample.shape[1])
        self.centre = sample.mean(axis=0)
        _, _, directions = np.linalg.svd(np.cov(sample.T, ddof=0).reshape(sample.shape[1], -1))
        self.planes = directions[: self.bits].T
        projected = (sample - self.centre) @ self.planes
        turn = np.linalg.qr(np.random.default_rng(1).normal(size=(self.bits, self.bits)))[0]
        for _ in range(ROTATION_STEPS):
            corners = np.where(projected @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ corners)
            turn = left @ right
        self.planes = self.planes @ turn

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector; each byte is a substring."""
        return np.packbits((vectors - self.centre) @ self.planes > 0, axis=1)


# For each number of bits, the bytes with at most that many.
BYTES_WITHIN = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) <= n).astype(np.uint8) for n in range(9)]


class SubstringIndexes:
    """For each substring of the codes, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[r], np.arange(257)).tolist() for c, r in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        With radius = m * each + more, a code that near is within ``each`` bits in
        one of the first more + 1 substrings, or within one bit less in another.
        """
        each, more = divmod(radius, len(code))
        met = np.zeros(len(self.codes), bool)
        for i, value in enumerate(code):
            flips = min(8, each if i <= more else each - 1)
            rows, starts = self.rows[i], self.starts[i]
            for v in (value ^ BYTES_WITHIN[flips]).tolist() if flips >= 0 else ():
                met[rows[starts[v] : starts[v + 1]]] = True
        near = np.flatnonzero(met)
        return near[bits_apart(self.codes[near], code) <= radius]


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a direction: not null, not zero,
    with finite components only, and as long as most vectors."""
    v = F.col(vector)
    found = rows.select(F.col(key).alias("id"), v.cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    )
    lengths = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return found.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def nearest_of(found: DataFrame, neighbours: int) -> DataFrame:
    """The nearest rows found for each query, with ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def _top(ids: np.ndarray, scores: np.ndarray, neighbours: int) -> np.ndarray:
    return np.lexsort((ids, scores))[:neighbours]


def learn_radius(rows: DataFrame, codes: BinaryCodes, probes: list, neighbours: int) -> int:
    """Bits within which the ``probes`` have a share of ``PROBE_RECALL`` of their
    true neighbours among all rows."""
    ids, vectors = np.array([p["id"] for p in probes]), np.array([p["vector"] for p in probes])
    probe_codes = codes.of(vectors)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            own, there = batch.column(0).to_numpy(), _matrix(batch.column(1))
            there_codes = codes.of(there)
            for i, (known, scores, apart) in enumerate(best):
                others = own != ids[i]
                known = np.concatenate([known, own[others]])
                scores = np.concatenate([scores, distances(there[others], vectors[i])])
                apart = np.concatenate([apart, bits_apart(there_codes[others], probe_codes[i])])
                top = _top(known, scores, neighbours)
                best[i] = known[top], scores[top], apart[top]
        queries = np.repeat(ids, [len(b[0]) for b in best])
        columns = [queries, *(np.concatenate(c) for c in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score", "apart"])

    found = rows.mapInArrow(nearest, "query_id long, vec_id long, score double, apart long")
    apart = sorted(r["apart"] for r in nearest_of(found, neighbours).select("apart").collect())
    return apart[math.ceil(PROBE_RECALL * len(apart)) - 1] if apart else codes.bits


def search(queries: DataFrame, rows: DataFrame, codes: BinaryCodes, radius: int, neighbours: int, counts: tuple[int, int]) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the nearest rows of each block whose
    codes are within ``radius`` of a query's.  ``counts`` are those of queries and
    rows."""
    spread = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks, row_blocks = (math.ceil(n / BLOCK_ROWS) for n in counts)
    row_blocks = max(row_blocks, min(spread, math.ceil(counts[1] / 1000)))

    def block(of: int, salt: int) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(max(1, of))).cast("int")

    def every(of: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, of) - 1)))

    asked = queries.select("id", "vector", block(query_blocks, 1).alias("query_block"), every(row_blocks).alias("row_block"))
    there = rows.select("id", "vector", every(query_blocks).alias("query_block"), block(row_blocks, 2).alias("row_block"))

    def nearest(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and there.num_rows:
            ids, vectors = there["id"].to_numpy(), _matrix(there["vector"])
            indexes, wanted = SubstringIndexes(codes.of(vectors)), _matrix(asked["vector"])
            for query, vector, code in zip(asked["id"].to_numpy(), wanted, codes.of(wanted), strict=True):
                near = indexes.within(code, radius)
                near = near[ids[near] != query]
                scores = distances(vectors[near], vector)
                top = _top(ids[near], scores, neighbours)
                found.append((np.full(len(top), query), ids[near][top], scores[top]))
        columns = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    blocks = ["query_block", "row_block"]
    return asked.groupBy(*blocks).cogroup(there.groupBy(*blocks)).applyInArrow(nearest, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``neighbours`` nearest rows of ``vectors`` for each row of ``queries``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Nearly all true neighbours are found, and what is found has its exact distance.
    Ties go to the smaller id.  A query doesn't find rows with its own id.  If fewer
    than ``neighbours`` rows have codes near enough, all rows are ranked, so only a
    table with fewer rows gives fewer.  Ids are whole numbers and not null.

    Vectors that are null, zero, of unusual length, or hold null or infinite
    components take no part.  Repeated rows are candidates of their own; a repeated
    query is answered once, for its smallest vector.  An empty table gives no rows.
    """
    rows = stage(usable(vectors.where(F.col(key).isNotNull()), key, vector), "vectors")
    asked = queries.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).join(
        rows.select("id").distinct(), "id", "left_semi"
    )
    asked = stage(asked.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    counts = asked.count(), rows.count()
    result = ["query_id", "rank", "vec_id", "score"]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not counts[0]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = BinaryCodes(np.array([r["vector"] for r in sample]))
    radius = learn_radius(rows, codes, sample[:PROBES], neighbours)
    found = stage(nearest_of(search(asked, rows, codes, radius, neighbours, counts), neighbours), "near")
    answered = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("id"))
    left = stage(asked.join(answered, "id", "left_anti"), "left")
    rest = left.count()
    if not rest:
        return found.select(*result)
    everything = nearest_of(search(left, rows, codes, codes.bits, neighbours, (rest, counts[1])), neighbours)
    return found.join(left, found["query_id"] == left["id"], "left_anti").select(*result).unionByName(everything.select(*result))

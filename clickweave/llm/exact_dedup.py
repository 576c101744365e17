"""Exact duplicates, found by a minimal perfect hash over known digests.

The index holds the distinct SHA-256 digests of the texts seen so far.  It is
cut into blocks by the digest's first bits.  In each block a minimal perfect
hash gives every digest its own slot, without gaps; the slot holds the whole
digest and the locator of the winner, the row that stays.  A text is looked up
by hashing its digest to a slot and comparing all bytes there: equal bytes mean
a repeat of a known text, other bytes a text that the index does not know.
Unknown texts are grouped among themselves.

The perfect hash is built in levels.  At each level the keys left hash into a
bit field; keys alone in their place stay there, the others go to the next
level.  A key's slot is the rank of its bit over all levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import text_or_empty
from clickweave.session import cut_lineage, stage

DIGEST_BYTES = 32
KEYS_PER_BLOCK = 20_000
PLACES_PER_KEY = 2
# A digest with more than this share of all rows, or with more than this many
# rows, is looked up where its rows are.  Of n rows there are fewer such digests
# than 1 / HOT_SHARE + n / HOT_ROWS: 101,000 for a hundred billion rows.
HOT_SHARE = 0.001
HOT_ROWS = 1_000_000


class PerfectHash:
    """Slots 0 to n - 1 for n distinct digests, an (n, 32) array of bytes."""

    def __init__(self, digests: np.ndarray):
        if len(np.unique(digests, axis=0)) < len(digests):
            raise ValueError("an index holds a digest twice; merge_indexes joins the indexes of several loads")
        self.levels: list[np.ndarray] = []
        left = np.arange(len(digests))
        while len(left):
            places = self._places(digests[left], len(self.levels), PLACES_PER_KEY * len(left))
            alone = np.bincount(places, minlength=PLACES_PER_KEY * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[places]]
        self.ranks = [np.cumsum(x) for x in self.levels]
        self.before = np.cumsum([0, *(int(r[-1]) for r in self.ranks)])

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Digests are uniform already: two of their words, mixed anew at each level."""
        words = np.ascontiguousarray(digests).view("<u8")
        mixed = (words[:, 1] + words[:, 2] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each known digest; some slot, or -1, for any other."""
        slots = np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, taken in enumerate(self.levels):
            places = self._places(digests[left], level, len(taken))
            here = taken[places]
            slots[left[here]] = self.before[level] + self.ranks[level][places[here]] - 1
            left = left[~here]
        return slots


class Block:
    """Digests and what their slots hold: winner id, winner row and group size."""

    def __init__(self, digests: np.ndarray, values: pa.Table):
        self.hash = PerfectHash(digests)
        order = np.empty(len(digests), np.int64)
        order[self.hash.slots(digests)] = np.arange(len(digests))
        self.digests, self.values = digests[order], values.take(pa.array(order))

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot whose digest equals in all bytes, or -1."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        slots = self.hash.slots(digests)
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def _bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, DIGEST_BYTES)


SLOT = ["keep_id", "keep_row", "group_size"]


def digest_groups(rows: DataFrame) -> DataFrame:
    """Winner and size of each distinct ``digest``: the largest ``doc_id``
    wins, of equal ids the largest ``row``.  Null ids lose to all others."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("w"), F.count(F.lit(1)).alias("group_size")).select(
        "digest", F.col("w.doc_id").alias("keep_id"), F.col("w.row").alias("keep_row"), "group_size"
    )


def merge_indexes(*indexes: DataFrame) -> DataFrame:
    """One index of several loads, the earliest first.  Of a text that several of
    them know, the winner of the earliest stays; group sizes add up."""
    loads = [index.select(F.lit(load).alias("load"), "digest", *SLOT) for load, index in enumerate(indexes)]
    return reduce(DataFrame.unionByName, loads).groupBy("digest").agg(
        *(F.min_by(c, "load").alias(c) for c in ("keep_id", "keep_row")), F.sum("group_size").alias("group_size")
    )


def _block(digest: str, blocks: int) -> Column:
    return (F.conv(F.substring(F.hex(digest), 1, 8), 16, 10).cast("long") % blocks).cast("int")


def look_up(rows: DataFrame, index: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``rows`` (doc_id, row, digest) with ``keep_id``, ``keep_row`` and
    ``group_size`` from ``index`` (digest and these three), null where the index
    does not know the digest.

    Rows and index meet block by block.  The few digests with a large share of
    ``rows`` have an index of their own, which goes to every task, so that their
    rows are answered where they are, known or not.  ``sizes`` tells how many rows
    have each digest (``n``), if that is known.
    """
    if sizes is None:
        sizes = cut_lineage(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")))
    total = sizes.agg(F.sum("n")).head()[0] or 0
    blocks = max(1, -(-index.count() // KEYS_PER_BLOCK))
    id_type = index.schema["keep_id"].dataType.simpleString()
    often = sizes.where(F.col("n") > min(HOT_ROWS, max(1.0, HOT_SHARE * total))).select("digest")
    hot = often.join(index, "digest", "left").toArrow()
    hot_block = Block(_bytes(hot["digest"]), hot.select(SLOT))
    schema = f"doc_id {id_type}, row long, digest binary, keep_id {id_type}, keep_row long, group_size long"

    def answer(table: pa.Table, block: Block) -> pa.Table:
        slots = block.find(_bytes(table["digest"]))
        found = block.values.take(pa.array(slots, mask=slots < 0))
        return pa.table({**{c: table[c] for c in ("doc_id", "row", "digest")}, **{c: found[c] for c in SLOT}})

    def answer_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            is_hot = pa.array(hot_block.find(_bytes(table["digest"])) >= 0)
            yield from answer(table, hot_block).append_column("hot", is_hot).combine_chunks().to_batches()

    def answer_block(asked: pa.Table, slots: pa.Table) -> pa.Table:
        return answer(asked, Block(_bytes(slots["digest"]), slots.select(SLOT)))

    first = stage(rows.select("doc_id", "row", "digest").mapInArrow(answer_hot, f"{schema}, hot boolean"), "answered")
    asked = first.where("not hot").select("doc_id", "row", "digest", _block("digest", blocks).alias("block"))
    slots = index.withColumn("block", _block("digest", blocks))
    rest = asked.groupBy("block").cogroup(slots.groupBy("block")).applyInArrow(answer_block, schema)
    return first.where("hot").drop("hot").unionByName(rest)


def digest_rows(docs: DataFrame) -> DataFrame:
    """The digest of each text (null: empty) under a fixed row number."""
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    return stage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), digest.alias("digest")), "digests")


def exact_duplicates(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document that stays
    of those with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    ``index`` holds the digests known from earlier loads, as
    :func:`digest_groups` and :func:`merge_indexes` give them; repeats of those
    texts are not kept.
    Without it, the index is made of the documents themselves, so each text's
    winner is among them.

    The largest ``doc_id`` stays.  Of repeated rows with that id exactly one is
    kept.  A null text counts as empty, a null ``doc_id`` as smaller than any.
    An empty table gives no rows.  Other columns are ignored.
    """
    rows = digest_rows(docs)
    own = index is None
    if own:
        index = cut_lineage(digest_groups(rows))
    answers = look_up(rows, index, index.select("digest", F.col("group_size").alias("n")) if own else None)
    if own:
        kept = F.col("row") == F.col("keep_row")
    else:
        answers = stage(answers.withColumn("old", F.col("keep_row").isNotNull()), "looked_up")
        fresh = answers.where("not old").select("doc_id", "row", "digest")
        groups = cut_lineage(digest_groups(fresh))
        grouped = fresh.join(groups, "digest").withColumn("old", F.lit(False))
        answers = answers.where("old").unionByName(grouped)
        kept = ~F.col("old") & (F.col("row") == F.col("keep_row"))
    return answers.select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )

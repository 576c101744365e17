"""Shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring (virtual nodes).  A document's key
hashes to a place and belongs to the next shard clockwise.  A shard takes its
own documents until it is full; the others go on clockwise to the next shard
with room.  The rooms add up to the number of documents, so every shard ends
full and counts differ by one at most, while only the overflow leaves its place
on the ring.

The ring is cut into equal cells, a few for each virtual node.  Only the count of
each cell reaches the driver, which decides how many documents of each cell go
where.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import text_or_empty
from clickweave.session import cut_lineage

LEAST_CELL_BITS = 14
CELLS_PER_NODE = 4
VIRTUAL_NODES = 64


def cell_bits(shards: int) -> int:
    """Bits of a hash that name its cell: enough for all virtual nodes."""
    return max(LEAST_CELL_BITS, (shards * VIRTUAL_NODES * CELLS_PER_NODE - 1).bit_length())


def ring(shards: int) -> list[int]:
    """The shard that owns each cell.  Each node has a cell of its own: the one it
    hashes to, or the next free one.  A new shard changes only the owner of cells
    that become its own, as long as the number of cells stays."""
    bits = cell_bits(shards)
    owner: list[int | None] = [None] * (1 << bits)
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            place = zlib.crc32(f"shard {shard} node {node}".encode()) >> (32 - bits)
            while owner[place] is not None:
                place = (place + 1) % len(owner)
            owner[place] = shard
    nearest = next(x for x in owner if x is not None)
    for cell in range(len(owner) - 1, -1, -1):
        nearest = owner[cell] = nearest if owner[cell] is None else owner[cell]
    return owner


def bounded_loads(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (cell, first, end, shard, slot): of the documents of the cell, in
    ring order, those from ``first`` to before ``end`` go to the shard, the first
    of them into ``slot``."""
    total, owner = sum(counts.values()), ring(shards)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, pieces, overflow = [0] * shards, [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        here = min(end - first, room[shard] - filled[shard])
        if here:
            pieces.append((cell, first, first + here, shard, filled[shard]))
            filled[shard] += here
        return first + here

    for cell, count in sorted(counts.items()):
        if (first := put(cell, 0, count, owner[cell])) < count:
            overflow.append((cell, first, count))
    # For each cell one further clockwise; full shards are passed over for good.
    onward = list(range(len(owner)))

    def with_room(cell: int) -> int:
        passed = []
        while onward[cell] != cell or filled[owner[cell]] == room[owner[cell]]:
            passed.append(cell)
            cell = onward[cell] if onward[cell] != cell else (cell + 1) % len(owner)
        for c in passed:
            onward[c] = cell
        return cell

    for cell, first, end in overflow:
        while first < end:
            first = put(cell, first, end, owner[with_room(cell)])
    return pieces


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` and ``slot``, its place in the shard,
    without gaps from 0.

    Counts of shards differ by one at most.  Null texts count as empty.
    Repeated rows are documents of their own.  An empty table gives no rows.
    Other columns are ignored.
    """
    text = text_or_empty()
    place = F.xxhash64(F.col("doc_id"), text)
    bits = cell_bits(shards)
    keyed = cut_lineage(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), place.alias("place"))
        .withColumn("cell", F.shiftrightunsigned("place", 64 - bits).cast("int"))
    )
    counts = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().collect()}
    pieces = docs.sparkSession.createDataFrame(
        bounded_loads(counts, shards), "of int, first long, end long, shard int, first_slot long"
    )
    nth = F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id")) - 1
    nth_of_cell = keyed.withColumn("nth", nth)
    # At most one piece for each cell and move: small enough for every task.
    return nth_of_cell.join(
        F.broadcast(pieces), (F.col("cell") == F.col("of")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end"))
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth") - F.col("first")).alias("slot"))

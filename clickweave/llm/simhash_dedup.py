"""Near-duplicate documents by SimHash fingerprints and anchor points.

Each text gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in few bits are linked, and linked documents, directly or
through others, form one component.

Pairs are found with a covering code.  The fingerprint is cut into six blocks
and read through six triples of blocks.  Four or fewer differing bits leave at
least one triple with at most one differing bit (``TRIPLES`` is such a set).
In each triple the anchors are the codewords of the [31, 26] Hamming code, a
perfect code: every 31-bit word lies within 1 of exactly one anchor.  A
fingerprint is copied to every anchor within covering radius plus threshold,
1 + 1 = 2 bits, which is 16 anchors at most.  So each pair within four bits
meets at an anchor, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.llm.common import free_name
from clickweave.operators.graph import connected_components
from clickweave.session import cut_lineage, stage

BITS = 64
HASH_SEED = 42
# Start and width of each block of the fingerprint, and the triples of blocks
# that are read as one word.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
MOST_BITS = 4
CODE_LENGTH = 31
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: ASCII letters lower-cased, words split at
    ASCII white space, repeated shingles counted each time.  Fewer words than
    a shingle has are one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = max(0, len(words) - shingle_words)
    starts, ends = starts[: last + 1].tolist(), ends[-(last + 1) :].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last + 1, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(line[a : b - 1], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    majority = np.packbits(2 * ones > last + 1, bitorder="little")
    return int(majority.view("<i8")[0])


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as the long column ``name``.
    A null text counts as empty."""
    schema = StructType([*docs.schema.fields, StructField(name, LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            prints = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints, pa.int64())], [*batch.schema.names, name]
            )

    return docs.mapInArrow(add, schema)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint its anchors in all triples: (anchor keys, index of
    the fingerprint each belongs to)."""
    bit = np.concatenate([[0], 1 << np.arange(CODE_LENGTH)]).astype(np.int64)
    keys, owners = [], []
    own = np.arange(len(prints))
    for number, triple in enumerate(TRIPLES):
        word, width = np.zeros(len(prints), np.int64), 0
        for start, size in (BLOCKS[b] for b in triple):
            word |= ((prints >> np.uint64(start)) & np.uint64((1 << size) - 1)).astype(np.int64) << width
            width += size
        word &= (1 << CODE_LENGTH) - 1
        # The syndrome: the place of the single bit that turns a word into a
        # codeword, 0 for a codeword.  Flipping places i and i ^ syndrome
        # always gives a codeword.
        syndrome = np.zeros(len(prints), np.int64)
        for place in range(1, CODE_LENGTH + 1):
            syndrome ^= ((word >> (place - 1)) & 1) * place
        for i in range(CODE_LENGTH + 1):
            other = i ^ syndrome
            use = (i < other) | ((i == 0) & (other == 0))
            keys.append((word ^ bit[i] ^ bit[other])[use] | (number << CODE_LENGTH))
            owners.append(own[use])
    return np.concatenate(keys), np.concatenate(owners)


def links_at_anchors(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at the same anchor (``keys`` are sorted).
    Every pair at an anchor is compared; of the pairs found, as many are
    returned as connect each group to its first member, so a dense group of n
    gives n - 1."""
    root = np.arange(len(keys))
    at, lag = np.arange(len(keys)), 1
    while len(at := at[at + lag < len(keys)]) and len(at := at[keys[at] == keys[at + lag]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= most_bits]
        near = near[root[near] != root[near + lag]]
        for a, b in zip(near.tolist(), (near + lag).tolist(), strict=True):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if len(near):
            while (root != (up := root[root])).any():
                root = up
        lag += 1
    joined = np.flatnonzero(root != np.arange(len(keys)))
    return prints[joined], prints[root[joined]]


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``src``, ``dst``, both ways) that connect all distinct
    fingerprints ``print`` within ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the anchors find pairs up to {MOST_BITS} bits apart")

    def copy_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                keys, owners = anchors(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners].view(np.int64))], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(k: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            a, b = links_at_anchors(k, v, most_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            last = np.searchsorted(keys, keys[-1])  # the last anchor may go on in the next batch
            yield found(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
        yield found(keys, values)

    at_anchors = prints.select("print").mapInArrow(copy_out, "anchor long, print long")
    links = at_anchors.repartition("anchor").sortWithinPartitions("anchor", "print").mapInArrow(compare, "src long, dst long")
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    return links.distinct().select(both.alias("link")).select("link.src", "link.dst")


def print_components(prints: DataFrame, id_column: str, most_bits: int) -> DataFrame:
    """For each distinct fingerprint ``print`` of the staged rows ``prints``:
    ``component_id``, the smallest id reachable over links."""
    groups = cut_lineage(prints.groupBy("print").agg(F.min(id_column).alias("first_id")))
    links = cut_lineage(fingerprint_links(groups, most_bits))
    linked = links.select(F.col("src").alias("id")).distinct()
    labels = connected_components(linked, links).withColumnRenamed("id", "print")
    reached = labels.join(groups, "print").groupBy("label").agg(F.min("first_id").alias("reached_id"))
    joined = labels.join(reached, "label").select("print", "reached_id")
    return cut_lineage(
        groups.join(joined, "print", "left").select(
            "print", F.coalesce("reached_id", "first_id").alias("component_id")
        )
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of its component.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each give a row.  Rows with a null ``doc_id`` take part; the
    component of such rows alone is null.  An empty table gives no rows.  Other
    columns are ignored.
    """
    prints = stage(
        with_fingerprints(docs.select("doc_id", "text"), "print", shingle_words).select("doc_id", "print"), "fingerprints"
    )
    components = print_components(prints, "doc_id", most_bits)
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each component of near duplicates: the
    first in an arbitrary but fixed numbering of the rows.  All columns stay
    as they are."""
    own, row = free_name(docs, "print"), free_name(docs, "row")
    numbered = stage(
        with_fingerprints(docs, own, shingle_words).withColumn(row, F.monotonically_increasing_id()), "numbered_documents"
    )
    prints = numbered.select(F.col(own).alias("print"), F.col(row).alias("row"))
    kept = print_components(prints, "row", most_bits).select(F.col("component_id").alias(row)).distinct()
    return numbered.join(kept, row, "left_semi").select(*docs.columns)

"""Token ids in ORC files, in the order of document ids.

Documents are dealt to files by ranges of ``doc_id`` and sorted inside each
file.  ORC cuts a file into stripes that readers take in parallel, stores the
ids in its integer run-length encoding, and keeps minima and maxima for every
``ROWS_PER_INDEX`` rows and a Bloom filter on ``doc_id``, so a reader that looks
for some documents skips all other stripes.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import cut_lineage, run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1000
TEXTS_AT_ONCE = 200
WORD = re.compile(r"[ \n]*+[^ \n]++|[ \n]++")
LONG_SPACES = tuple(a + b + c for a in " \n" for b in " \n" for c in " \n")
OTHER_SPACE = re.compile(r"[\t\r\v\f\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Words remembered by a worker, and the longest of them.
MOST_KNOWN = 400_000
LONGEST_KNOWN = 40


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others for those from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(0x100) if b not in own]
    return {b: b for b in own} | {b: 0x100 + i for i, b in enumerate(others)}


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class KnownWords(dict):
    """Token ids, as bytes, of words with the spaces before them; unknown words are
    encoded when they are first asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.older: dict[str, bytes] = {}  # words used again come back

    def whole(self, text: str) -> bytes:
        """Ids of a text that is encoded as it is."""
        return array("i", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encoded(self, word: str) -> bytes:
        """Letters with at most one space before them are never cut, so they go
        straight to the vocabulary's merges.  Marks after letters, and a line end
        before a word, are always cut off."""
        if word.isalpha() or (word[:1] == " " and word[1:].isalpha()):
            return array("i", [t.id for t in self.merge(word.encode().decode("latin-1").translate(self.letters))]).tobytes()
        letters = word.rstrip(string.punctuation)
        if letters != word and letters[-1:].isalpha():
            return self[letters] + self[word[len(letters) :]]
        if word[0] == "\n" and word[1:2].isalpha():
            return self["\n"] + self[word[1:]]
        return self.whole(word)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encoded(word) if word else b""
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def forget_old(self) -> None:
        if len(self) > MOST_KNOWN:
            self.older = dict(self)
            self.clear()


class Encoder:
    """Token ids by the ``tokenizers`` library, with a memory for words.

    Byte-level vocabularies never join a word with white space or punctuation
    after it, so a text's ids are those of its words, each with the spaces and
    line ends before it, one after another.  Each word is encoded once while it
    is remembered.  Texts with other white space, whose runs may be cut
    elsewhere, are encoded whole.
    """

    def __init__(self, path: str):
        self.known = KnownWords(path)

    def _words(self, text: str) -> list[str]:
        """The text cut before each space and line end.  Runs of three or more, and
        of two at the end, may be one token, so they stay together."""
        if "\0" in text or text[-2:].isspace() or any(map(text.__contains__, LONG_SPACES)):
            return WORD.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, and the end id.  Null counts as empty."""
        self.known.forget_old()
        end, ids, known = np.array([END_ID], "<i4").tobytes(), [], self.known.__getitem__
        for text in texts:
            if text and OTHER_SPACE.search(text):
                raw = self.known.whole(text)
            else:
                raw = b"".join(map(known, self._words(text or "")))
            ids.append(np.frombuffer(raw + end, "<i4"))
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One for all tasks of a Python worker, which then share known words."""
    return Encoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write ``doc_id`` and ``ids`` of every document to ORC files under
    ``path``, a new folder, with ``file_no`` in the order of ``doc_id`` and
    ``row_no`` in the file.

    Null ids come first; documents with the same id lie in the order of their
    texts' hashes.  An empty table gives files without rows.
    """
    vocabulary = tokenizer or tokenizer_path()
    field = docs.schema["doc_id"]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, encoder = 0, _encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = encoder.encode(part.column(1).to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                rows = pa.array(np.arange(row, row := row + part.num_rows))
                yield pa.RecordBatch.from_arrays([rows, part.column(0), lists], ["row_no", "doc_id", "ids"])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(tokens, f"row_no long, doc_id {field.dataType.simpleString()}, ids array<int>")
        .withColumn("file_no", F.spark_partition_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .orc(path)
    )


def read_positions(stored: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of the ids as little-endian
    unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            counts = pa.array(np.diff(ends).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], counts, pa.array(crcs, pa.int64())],
                ["file_no", "row_no", "doc_id", "n_tokens", "ids_crc32"],
            )

    id_type = stored.schema["doc_id"].dataType.simpleString()
    schema = f"file_no int, row_no long, doc_id {id_type}, n_tokens long, ids_crc32 long"
    rows = cut_lineage(stored.select("file_no", "row_no", "doc_id", "ids").mapInArrow(sums, schema))
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("before_file"))
    inside = Window.partitionBy("file_no").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return (
        rows.withColumn("before", before)
        .join(files, "file_no")
        .select("doc_id", (F.col("before_file") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def store_tokens(docs: DataFrame, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids and return their positions, read back
    from the files.  Without ``path``, the files go to a new folder under the
    session's checkpoint folder.  An empty table gives no rows."""
    spark = docs.sparkSession
    path = path or run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer)
    return read_positions(spark.read.orc(path))

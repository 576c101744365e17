"""Token files: ids against the tokenizer itself, positions, and metadata."""

import zlib

import numpy as np
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm import token_store as ts
from clickweave.session import run_folder
from tests.llm.rows import ODD_TEXTS, documents, words

TEXTS = [*ODD_TEXTS, "a  b \n c\n\n  d ", "don't 's ... x\t  y", "end \n", "½, x²! no.Space", *(" ".join(words(50, i)) for i in range(150))]


def test_positions_match_whole_encoding(spark):
    tokenizer, start = Tokenizer.from_file(ts.tokenizer_path()), 0
    rows = {r["doc_id"]: r for r in ts.store_tokens(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_files_are_ordered_orc(spark):
    path = run_folder(spark, "token-test")
    ts.write_tokens(documents(spark, TEXTS), path)
    stored = spark.read.orc(path)
    ranges = stored.groupBy("file_no").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("file_no").collect()
    assert all(a["high"] < b["low"] for a, b in zip(ranges, ranges[1:], strict=False))
    file = stored.select(F.input_file_name()).head()[0].removeprefix("file://")
    assert orc.ORCFile(file).nstripes >= 1
    assert stored.where("doc_id = 20").count() == 1


def test_null_and_repeated_ids(spark):
    docs = documents(spark, ["a", "b b", "c", "c"]).withColumn("doc_id", F.when(F.col("text") != "c", 5))
    rows = ts.store_tokens(docs).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 5, 5]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    assert ts.store_tokens(documents(spark, [])).count() == 0

"""Exact duplicates and their perfect-hash index."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import exact_dedup as ed
from tests.llm.rows import ODD_TEXTS, documents


def digests(count):
    return np.stack([np.frombuffer(hashlib.sha256(str(i).encode()).digest(), np.uint8) for i in range(count)])


def test_perfect_hash_is_minimal_and_tells_strangers():
    known = digests(5000)
    table = ed.PerfectHash(known)
    assert sorted(table.slots(known)) == list(range(5000))
    import pyarrow as pa

    block = ed.Block(known[:4000], pa.table({"keep_id": np.arange(4000)}))
    slots = block.find(known)
    assert (slots[4000:] == -1).all()
    assert block.values["keep_id"].to_numpy()[slots[:4000]].tolist() == list(range(4000))


def test_largest_id_of_equal_texts_stays(spark):
    texts = [*ODD_TEXTS, *(f"text {i % 40}" for i in range(300))]
    rows = {r["doc_id"]: r for r in ed.exact_duplicates(documents(spark, texts)).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(rows[i])[1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_repeated_rows_and_null_ids_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = ed.exact_duplicates(docs)
    assert rows.groupBy("text_sha256").agg(F.sum(F.col("kept").cast("int")).alias("n")).where("n = 1").count() == 2


def test_earlier_loads_win(spark):
    old = ed.digest_groups(ed.digest_rows(documents(spark, ["a", "b"])))
    new = documents(spark, ["b", "c", "c"]).withColumn("doc_id", F.col("doc_id") + 10)
    kept = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in ed.exact_duplicates(new, old).collect()}
    assert kept == {10: (1, False), 11: (12, False), 12: (12, True)}


def test_empty_table(spark):
    assert ed.exact_duplicates(documents(spark, [])).count() == 0


def test_loads_in_turn_equal_one_load_over_all(spark):
    """The second load is mostly one text that is new to the index."""
    loads = [[f"text {i % 30}" for i in range(60)], ["a new text"] * 400 + ["text 3", "other"], ["other", "a new text", "last", None]]
    first_id, index, kept = 0, None, []
    for texts in loads:
        docs = documents(spark, texts).withColumn("doc_id", F.col("doc_id") + first_id)
        found = ed.exact_duplicates(docs, index)
        assert found.count() == len(texts)
        kept += [r["text_sha256"] for r in found.where("kept").collect()]
        groups = ed.digest_groups(ed.digest_rows(docs))
        index = ed.cut_lineage(groups if index is None else ed.merge_indexes(index, groups))
        first_id += len(texts)
    every = [t for texts in loads for t in texts]
    whole = {r["digest"].hex(): r["group_size"] for r in ed.digest_groups(ed.digest_rows(documents(spark, every))).collect()}
    assert sorted(kept) == sorted(whole)
    assert {r["digest"].hex(): r["group_size"] for r in index.collect()} == whole
    assert {r["keep_id"] for r in index.where("group_size > 300").collect()} == {459}


def test_an_index_with_equal_digests_is_refused():
    with pytest.raises(ValueError, match="merge_indexes"):
        ed.PerfectHash(np.concatenate([digests(3), digests(2)]))

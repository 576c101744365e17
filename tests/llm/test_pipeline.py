"""All stages in a row: repeats, leaks and texts without letters go, clean
documents stay."""

import corpus_pipeline
from clickweave.session import run_folder
from tests.llm.rows import documents, words


def test_stages(spark):
    item = " ".join(words(30, 77))
    clean = [" ".join(words(120, i)) for i in range(40)]
    texts = [*clean, clean[0], f"{clean[1]} {item} {clean[2]}", "123 456", None]
    folder = run_folder(spark, "pipeline-test")
    docs = documents(spark, texts, ["a"] * len(texts)).drop("size", "row")
    docs.selectExpr("doc_id", "text", "'xx' AS lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = {r["text"] for r in docs.collect()}
    assert kept == set(clean)
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert len(rows) == len(clean) and rows[0]["start"] == 0


def test_tables_without_documents(spark):
    folder = run_folder(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0

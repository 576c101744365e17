"""Language profiles and the quality network, on rows kept out of learning."""

import random

import numpy as np
from pyspark.sql import functions as F

from clickweave.llm import language_id, quality_model
from tests.llm.rows import ODD_TEXTS, documents, words

LETTERS = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "αβγδεζηθ"}


def test_languages_of_unseen_texts(spark):
    texts, languages = [], []
    for i in range(150):
        language = sorted(LETTERS)[i % 3]
        texts.append(" ".join(words(60, i, LETTERS[language])))
        languages.append(language)
    labelled = spark.createDataFrame(list(zip(texts[:90], languages[:90], strict=True)) + [("??", None), (None, "xa")], "text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    rows = {r["doc_id"]: r for r in language_id.identify(documents(spark, texts[90:]), profiles).collect()}
    assert [rows[i]["lang_pred"] for i in range(60)] == languages[90:]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_distance_is_out_of_place(spark):
    profiles = language_id.Profiles([("aa", ord("x"), 0), ("aa", ord("y"), 1), ("bb", ord("y"), 0)], 2)
    # "xx": x three times or more, then the pair of space and x.
    assert profiles.nearest("x")[0] == "aa"
    assert profiles.nearest("12 !?") == ("und", 0.0) == profiles.nearest(None)
    long, count = language_id.grams("ab " * (language_id.CHARS_AT_ONCE // 2))
    assert abs(count[long == ord("a")][0] - language_id.CHARS_AT_ONCE // 2) <= 1


def test_odd_rows_have_languages_or_none(spark):
    docs = documents(spark, ODD_TEXTS)
    profiles = language_id.learn_profiles(spark.createDataFrame([("one two text", "en")], "text string, lang string"))
    rows = language_id.identify(docs, profiles).collect()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {0, 1, 2}
    kept = language_id.with_known_language(docs, profiles)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS) - 3
    empty = language_id.learn_profiles(docs.select("text", "lang"))
    assert language_id.identify(docs, empty).where("lang_pred <> 'und'").count() == 0


def test_only_documents_in_known_languages_stay(spark):
    profiles = language_id.learn_profiles(
        spark.createDataFrame([("one two text", "en"), ("αβγ δεζ", "el")], "text string, lang string")
    )
    docs = documents(spark, ["two", "βγ", "日本語", "12", None])
    assert [r["doc_id"] for r in language_id.with_known_language(docs, profiles).orderBy("doc_id").collect()] == [0, 1]
    assert [r["doc_id"] for r in language_id.with_known_language(docs, profiles, {"el"}).collect()] == [1]


def test_quality_of_unseen_texts(spark):
    draw, texts = random.Random(4), []
    common = words(40, 9)
    for i in range(400):  # even: prose of common words; odd: one word again and again
        texts.append(" ".join(draw.choices(common, k=50)) if i % 2 == 0 else " ".join([draw.choice(common)] * 50))
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = docs.where("doc_id < 300").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_model.learn_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)]) > 0.95
    assert len(scores) == len(docs.collect()) and all(0 <= s <= 1 for s in scores.values())


def test_frequent_words_have_vectors_of_their_own(spark, monkeypatch):
    docs = documents(spark, ["b a a", None, "", "c b a", "d c"])
    own = quality_model.frequent_words(docs, 3)
    assert own == ["a", "b", "c"] and quality_model.frequent_words(docs.limit(0)) == []
    monkeypatch.setattr(quality_model, "WORDS_REMEMBERED", 1)
    rows = quality_model.WordRows(own)
    found = rows.of("a d e f b c a").tolist()
    assert [found[i] for i in (0, 4, 5, 6)] == [0, 1, 2, 0] and min(found[1:4]) >= 3
    vectors = quality_model.word_vectors(docs, own)
    assert vectors.shape == (3 + quality_model.SHARED_VECTORS, quality_model.DIMENSIONS)
    assert np.allclose(np.linalg.norm(vectors[:3], axis=1), 1)


def test_no_labels_give_one_half(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, none)
    assert {r["score"] for r in quality_model.score_quality(docs, model).collect()} == {0.5}


def test_temperature_softens_overconfident_margins():
    draw = np.random.default_rng(1)
    true = draw.normal(0, 1, 5000)
    y = (draw.random(5000) < 1 / (1 + np.exp(-true))).astype(float)
    assert 3 < quality_model.fit_temperature(4 * true, y) < 5.5


def test_tables_without_documents(spark):
    none = documents(spark, [])
    assert language_id.identify(none, language_id.learn_profiles(none)).count() == 0
    assert language_id.with_known_language(none, language_id.learn_profiles(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.score_quality(none, quality_model.learn_quality(none, labels)).count() == 0

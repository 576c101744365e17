"""Importance resampling against a plain version of its formulas."""

import hashlib
import math
import re
import zlib
from collections import Counter

from clickweave.llm import target_resampling as tr
from tests.llm.rows import ODD_TEXTS, documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, longest):
    found = WORD.findall((text or "").translate(LOWER))
    return [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain(texts, target, longest, buckets, least):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    seen, wanted = (Counter(bucket(f) for t in some for f in runs(t, longest)) for some in (texts, target))
    total, wanted_total = sum(seen.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((seen[b] + 1) * (wanted_total + buckets))))

    rows = {}
    for i, text in enumerate(texts):
        features = runs(text, longest)
        weight = sum(gain(bucket(f)) for f in features)
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))), None]
    enough = sorted((i for i in rows if len(runs(texts[i], 1)) >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(enough[: 30 * len(enough) // 100], 1):
        rows[i][3] = rank
    return rows


def test_weights_scores_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(tr, "PIECE", 50)
    texts = [*ODD_TEXTS, *(", ".join(words(5 + i % 40, i)) for i in range(200)), *["the SAME Text again\x7fand again 12 Äé"] * 40]
    target = ["again and again the same", None, "", "Äé 12"]
    for longest in (1, 3):
        found = tr.resample_to_target(
            documents(spark, texts), documents(spark, target), share_percent=30, least_words=7, buckets=500, longest_run=longest
        )
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == plain(texts, target, longest, 500, 7)


def test_documents_like_the_target_are_drawn(spark):
    texts = [" ".join(words(60, i, "abcd" if i % 10 else "wxyz")) for i in range(300)]
    found = tr.resample_to_target(documents(spark, texts), documents(spark, [" ".join(words(900, 1000, "wxyz"))]), buckets=200)
    drawn = [r["doc_id"] for r in found.where("rank is not null").collect()]
    assert len(drawn) == 30 and sum(i % 10 == 0 for i in drawn) >= 27


def test_empty_tables(spark):
    some, none = documents(spark, ["a b c"] * 3), documents(spark, [])
    assert tr.resample_to_target(none, some).collect() == []
    rows = tr.resample_to_target(some, none, share_percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]

"""SimHash fingerprints and components against direct computation."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from clickweave.llm import simhash_dedup as sd
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_fingerprint(text, size=4):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + size]) for i in range(max(1, len(parts) - size + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=4):
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= most:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return [top(i) for i in range(len(prints))]


def test_every_pair_within_four_bits_meets_at_an_anchor():
    draw = random.Random(1)
    for bits in range(5):
        for _ in range(300):
            a = draw.getrandbits(64)
            b = a ^ sum(1 << i for i in draw.sample(range(64), bits))
            keys, owners = sd.anchors(np.array([a, b], np.uint64))
            assert set(keys[owners == 0]) & set(keys[owners == 1])
            assert len(keys) <= 2 * 16 * len(sd.TRIPLES)


def test_components_match_comparison_of_all_pairs(spark):
    base = words(300, 1)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 300, 12)]
    texts = [*ODD_TEXTS, *near, *(" ".join(words(n, n)) for n in range(3, 60))]
    got = {r["doc_id"]: r for r in sd.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints)


def test_dense_group_gives_few_links():
    draw = random.Random(2)
    prints = np.unique(np.array([sum(1 << i for i in draw.sample(range(20), 2)) for _ in range(500)], np.uint64))
    a, b = sd.links_at_anchors(np.zeros(len(prints), np.int64), prints, 4)
    assert len(a) == len(prints) - 1 and set(b) == {prints[0]}


def test_one_document_of_each_component_stays(spark):
    texts = [*ODD_TEXTS, " ".join(words(200, 3)), " ".join(words(200, 3))]
    docs = documents(spark, texts)
    kept = sd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = plain_components([plain_fingerprint(t) for t in texts])
    assert sorted(groups[r["doc_id"]] for r in kept.collect()) == sorted(set(groups))


def test_empty_table_and_wide_threshold(spark):
    assert sd.near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        sd.near_duplicates(documents(spark, ["a"]), most_bits=5)

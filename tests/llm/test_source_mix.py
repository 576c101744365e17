"""Mixing sources: targets by plain water-filling, and the words taken."""

from collections import Counter

from clickweave.llm import source_mix as sm
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_targets(sizes, most):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: float(i % 3 + 1) for i, s in enumerate(names)}
    open_, target, left = set(names), {}, float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def sample():
    texts = [*ODD_TEXTS, *(" ".join(words(n, n)) for n in range(1, 240))]
    sources = ["huge" if i % 2 else ["b", "a", None, "é", "tiny"][i % 10 // 2] if i < 60 else "a" for i in range(len(texts))]
    return texts, sources


def test_targets_and_words_taken(spark):
    texts, sources = sample()
    rows = sm.mix_sources(documents(spark, texts, sources)).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = plain_targets(sizes, 3)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * (1 + r["target"])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = sm.mix_sources(documents(spark, texts, sources).repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_mixed_documents_are_whole_and_hold_the_words_taken(spark):
    texts, sources = sample()
    docs = documents(spark, texts, sources)
    taken = {r["doc_id"]: r["taken"] for r in sm.mix_sources(docs).collect()}
    mixed = sm.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for r in mixed.collect():
        assert texts[r["doc_id"]] == r["text"]
        found[r["doc_id"]] += len(r["text"].encode().split())
    size = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    ends = [i for i, n in taken.items() if size[i] and n % size[i]]
    assert len({sources[i] for i in ends}) == len(ends)  # one document of a source at most
    assert all(abs(found[i] - taken[i]) < size[i] and found[i] <= 3 * size[i] for i in ends)
    assert all(found[i] == n for i, n in taken.items() if i not in ends)


def test_small_sources_meet_their_targets_together(spark):
    texts = [" ".join(words(20, i)) for i in range(600)]
    docs = documents(spark, texts, [f"source {i}" for i in range(600)])
    assert abs(sm.mixed_documents(docs).count() - 600) < 60


def test_empty_table(spark):
    assert sm.mix_sources(documents(spark, [])).count() == 0
    assert sm.mixed_documents(documents(spark, [])).count() == 0

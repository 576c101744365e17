"""Nearest neighbours against an exact search."""

import math

import numpy as np

from clickweave.llm import nearest_neighbours as nn

SCHEMA = "vec_id long, embedding array<float>, vector string, rank int"


def table(spark, vectors):
    """Vectors with extra columns whose names the operator uses itself."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "extra", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def exact(vectors, query, k):
    ids = np.array([i for i in range(len(vectors)) if i != query])
    far = np.sqrt(((vectors[ids].astype(np.float32).astype(float) - vectors[query].astype(np.float32)) ** 2).sum(1))
    top = np.lexsort((ids, far))[:k]
    return dict(zip(ids[top].tolist(), far[top].tolist(), strict=True))


def test_all_codes_within_a_radius_are_retrieved():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 5), np.uint8)
    codes[:1000] = codes[0]  # one very common code
    indexes = nn.SubstringIndexes(codes)
    for radius in (0, 1, 4, 9, 14, 17, 40):
        for code in codes[::500]:
            assert indexes.within(code, radius).tolist() == np.flatnonzero(nn.bits_apart(codes, code) <= radius).tolist()


def test_recall_against_an_exact_search(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(60, 24))[draw.integers(0, 60, 3000)] + 0.4 * draw.normal(size=(3000, 24))
    vectors[1000:2000] = vectors[1000]  # a third of all rows is one vector
    rows = table(spark, vectors)
    found = {}
    for r in nn.nearest_neighbours(rows, rows.where("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        assert sorted(near) == list(range(1, 11))
        ranked = [near[r] for r in range(1, 11)]
        assert ranked == sorted(ranked, key=lambda x: (x[1], x[0]))
        best = exact(vectors, query, 10)
        hits += sum(i in best for i, _ in ranked)
        assert all(math.isclose(s, best.get(i, s), rel_tol=1e-9, abs_tol=1e-12) for i, s in ranked)
    assert hits >= 0.9 * 10 * len(found)
    assert [near for near, _ in (found[1000][r] for r in range(1, 11))] == list(range(1001, 1011))


def test_odd_vectors_take_no_part_and_few_rows_give_few(spark):
    good = [[1, 0, 0], [0, 1, 0], [1, 1, 0], [1, 1, 0]]
    rows = table(spark, [*good, None, [0, 0, 0], [1, None, 0], [1, float("nan"), 0], [float("inf"), 0, 0], [1, 2], []])
    found = nn.nearest_neighbours(rows, rows).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [
        (0, 2), (0, 3), (0, 1), (1, 2), (1, 3), (1, 0), (2, 3), (2, 0), (2, 1), (3, 2), (3, 0), (3, 1)
    ]
    repeated = rows.union(rows.where("vec_id = 2"))
    near = nn.nearest_neighbours(repeated, repeated.where("vec_id = 3")).orderBy("rank").collect()
    assert [r["vec_id"] for r in near] == [2, 2, 0, 1]


def test_tables_without_rows_or_queries(spark):
    rows = table(spark, [[1, 2], [2, 3]])
    assert nn.nearest_neighbours(rows.where("false"), rows).collect() == []
    assert nn.nearest_neighbours(rows, rows.where("false")).collect() == []
    assert nn.nearest_neighbours(rows.where("vec_id = 0"), rows).collect() == []

"""Graph jobs against brute-force solutions on the driver (small data)."""

import numpy as np
from pyspark.sql import functions as F

from clickweave.operators import graph
from clickweave.plans.inputs import cleaned_events


def _union_find_components(cleaned_rows, max_users):
    users = {r["user_id"] for r in cleaned_rows if r["user_id"] is not None}
    by_session = {}
    for r in cleaned_rows:
        if r["user_id"] is not None and r["session_id"] is not None:
            by_session.setdefault(r["session_id"], set()).add(r["user_id"])
    parent = {u: u for u in users}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for members in by_session.values():
        if 2 <= len(members) <= max_users:
            m = sorted(members)
            for u in m[1:]:
                a, b = find(u), find(m[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {u: find(u) for u in users}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {u: (min(x for x in users if comp[x] == comp[u]), size[comp[u]]) for u in users}


def test_identity_components_match_union_find(spark, sf_dir):
    cleaned = cleaned_events(spark, sf_dir)
    rows = cleaned.select("user_id", "session_id").collect()
    want = _union_find_components(rows, 10)
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.user_identity_components(cleaned).collect()}
    assert got == want


def test_identity_components_made_up_chain(spark):
    # Made-up rows: a-b share s1, b-c share s2, d alone, s3 has too many users.
    rows = [("s1", "a"), ("s1", "b"), ("s2", "b"), ("s2", "c"), ("s4", "d")] + [("s3", f"z{i}") for i in range(12)] + [("s3", "a")]
    df = spark.createDataFrame(rows, "session_id string, user_id string")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.user_identity_components(df).collect()}
    assert got["c"] == ("a", 3) and got["d"] == ("d", 1) and got["z3"] == ("z3", 1)

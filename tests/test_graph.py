"""Graph jobs against brute-force answers on small graphs built here."""

from __future__ import annotations

from collections import deque

import numpy as np

from aerolake.operators import graph

EDGES = [
    ("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("C", "D", 1), ("D", "E", 5),
    ("F", "G", 1), ("H", "A", 2), ("E", "Z", 1),
]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, weight long")


def test_min_hops_matches_bfs(spark):
    got = {r["airport_code"]: r["hops"] for r in graph.min_hops(_edges(spark), "A").collect()}
    adj = {}
    for s, d, _ in EDGES:
        adj.setdefault(s, []).append(d)
    want, queue = {"A": 0}, deque(["A"])
    while queue:
        n = queue.popleft()
        for m in adj.get(n, []):
            if m not in want:
                want[m] = want[n] + 1
                queue.append(m)
    assert got == want


def test_components_match_union_find(spark):
    got = {r["airport_code"]: (r["component"], r["component_size"]) for r in graph.connected_components(_edges(spark)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d, _ in EDGES:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in {x for e in EDGES for x in e[:2]}:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(members), len(members)) for members in groups.values() for n in members}
    assert got == want


def test_random_walk_scores_match_dense_solution(spark):
    nodes = sorted({x for e in EDGES for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in EDGES:
        w[idx[s], idx[d]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += r[a] * w[a] / out[a]
            else:
                flow += r[a] / n
        r = 0.15 / n + 0.85 * flow
    got = {row["node"]: row["score"] for row in graph.random_walk_scores(_edges(spark)).collect()}
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_rank_counts_strictly_higher(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.5), ("d", 0.1)], "node string, score double")
    got = {r["node"]: r["rank"] for r in graph.rank_desc(df, "score").collect()}
    assert got == {"a": 1, "c": 1, "b": 3, "d": 4}

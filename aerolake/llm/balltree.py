"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

No vector in a ball of centre c and radius r scores more than q.c + |q| r with a
query q. Balls below a query's current kth score are skipped with all they hold,
the others are read from the highest bound down. A query first searches one
shard, and takes its kth score from there to all others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import shards
from aerolake.llm.storage import stored

LEAF_ROWS = 128
NO_ID = np.iinfo(np.int64).max


class BallTree:
    """Balls in breadth-first order; each inner ball splits its vectors in two equal halves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order, spans, children, at = np.arange(len(vectors)), [(0, len(vectors))], [], 0
        centres, radii = [], []
        while at < len(spans):
            start, end = spans[at]
            members = vectors[order[start:end]]
            centre = members.mean(axis=0)
            apart = np.linalg.norm(members - centre, axis=1)
            centres.append(centre)
            radii.append(apart.max())
            children.append(-1)
            if end - start > LEAF_ROWS:
                # Split across the line from the farthest member to the one farthest from it.
                first = members[apart.argmax()]
                second = members[np.linalg.norm(members - first, axis=1).argmax()]
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(members @ (second - first), half)]
                children[at] = len(spans)
                spans += [(start, start + half), (start + half, end)]
            at += 1
        self.vectors, self.ids, self.spans = vectors[order], ids[order], spans
        self.centres, self.radii, self.children = np.array(centres), np.array(radii), np.array(children)

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> tuple:
        """(query numbers, ids, scores) of the k best of each query that reach its floor, itself left out."""
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), NO_ID)
        lowest = floors.copy()
        norms = np.linalg.norm(queries, axis=1)

        query, ball = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        leaves = []
        while len(query):  # one level of the tree at a time
            bound = np.einsum("ij,ij->i", queries[query], self.centres[ball]) + norms[query] * self.radii[ball]
            bound += 1e-9 * (1 + np.abs(bound))  # rounding must not hide a result
            near = bound >= lowest[query]
            query, ball, bound = query[near], ball[near], bound[near]
            inner = self.children[ball] >= 0
            leaves.append((query[~inner], ball[~inner], bound[~inner]))
            query = np.repeat(query[inner], 2)
            ball = np.repeat(self.children[ball[inner]], 2)
            ball[1::2] += 1
        query, ball, bound = (np.concatenate(x) for x in zip(*leaves))
        order = np.lexsort((-bound, query))
        query, ball, bound = query[order], ball[order], bound[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        order = np.lexsort((ball, turn))
        query, ball, bound, turn = query[order], ball[order], bound[order], turn[order]
        # Every query reads its best leaf, then its second best, and so on.
        cuts = np.flatnonzero((np.diff(turn) != 0) | (np.diff(ball) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(query)]):
            asking = query[start:end]
            asking = asking[bound[start:end] >= lowest[asking]]
            if not len(asking):
                continue
            first, last = self.spans[ball[start]]
            found = queries[asking] @ self.vectors[first:last].T
            found[own[asking, None] == self.ids[None, first:last]] = -np.inf
            better = found.max(axis=1) >= lowest[asking]
            asking, found = asking[better], found[better]
            names = np.broadcast_to(self.ids[first:last], found.shape)
            scores[asking], ids[asking] = shards.merge_best(scores[asking], ids[asking], found, names)
            lowest[asking] = np.maximum(lowest[asking], scores[asking, -1])
        row, column = np.nonzero((scores >= floors[:, None]) & (scores > -np.inf))
        return row, ids[row, column], scores[row, column]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, rows_per_shard: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of highest inner product, exactly.

    Both tables have (vec_id, vector), as ``shards.usable`` makes them. A query
    isn't compared with the vector of its own id, and ties go to the smaller id.
    A query with fewer than k others gets them all; an empty table gives no
    rows. Of repeated query ids the smallest vector counts. Scores are exact
    while they are whole numbers below 2**53.
    """

    def build(values, ids):
        tree = BallTree(values, ids)
        return lambda asked, own, floors: tree.search(asked, own, floors, k)

    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    held, count = shards.in_shards(shards.first_copies(vectors, k), rows_per_shard)
    home = F.pmod(F.xxhash64("query_id"), F.lit(count)).cast("int")
    asked = queries.withColumn("home", home)
    first = stored(
        shards.search(held, asked.withColumns({"shard": F.col("home"), "floor": F.lit(float("-inf"))}), count, build),
        "first-shard",
    )
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    floor = F.when(F.col("n") >= k, F.col("kth")).otherwise(float("-inf"))
    others = (
        asked.join(kth, "query_id", "left")
        .withColumns({"floor": floor, "shard": F.explode(F.sequence(F.lit(0), F.lit(count - 1)))})
        .filter("shard != home")
    )
    return shards.best(first.union(shards.search(held, others, count, build)), k)

"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Each layer is a flat array of neighbour numbers. Points are inserted in blocks:
a block's beam searches run side by side, then its links are written. Inner
products are searched as nearness between vectors of one length, which a further
component provides, so long vectors don't swallow all links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import shards

#: Neighbours of a point on the upper layers; the lowest has twice as many.
LINKS = 16
#: Points expanded together in one step of a beam.
STEP = 4


class SmallWorld:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray, beam: int = 64, block: int = 512):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(norms.max() - norms, 0))
        self.original, self.ids = vectors, ids
        self.vectors = np.column_stack((vectors, rest)).astype(np.float32)
        n, random = len(vectors), np.random.default_rng(len(vectors))
        order = random.permutation(n)
        heights = np.minimum(-np.log(1 - random.random(n)) / np.log(LINKS), 12).astype(int)
        heights[order[0]] = heights.max()  # the entry point is on every layer
        self.layers = [np.full((n, 2 * LINKS if h == 0 else LINKS), -1, np.int32) for h in range(heights.max() + 1)]
        self.entry, done = order[0], 1
        while done < n:
            new = order[done : done + min(done, block)]
            done += len(new)
            near = np.full(len(new), self.entry)
            for height in range(len(self.layers) - 1, -1, -1):
                joins = heights[new] >= height
                passing = ~joins
                if passing.any():
                    near[passing] = self.beam(self.vectors[new[passing]], near[passing], height, STEP)[0][:, 0]
                if joins.any():
                    found, close = self.beam(self.vectors[new[joins]], near[joins], height, beam)
                    near[joins] = found[:, 0]
                    self.link(new[joins], found, close, height)

    def beam(self, queries: np.ndarray, entry: np.ndarray, height: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest points found from ``entry`` for each query, closest first; -1 where fewer."""
        links, n, rows = self.layers[height], len(queries), np.arange(len(queries))[:, None]
        ids = np.full((n, width), -1, np.int64)
        close = np.full((n, width), -np.inf, np.float32)
        ids[:, 0] = entry
        close[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry])
        fresh = ids >= 0
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for no point
        seen[:, -1] = True
        seen[rows[:, 0], entry] = True
        active = np.arange(n)
        while len(active):
            waiting = np.where(fresh[active], close[active], -np.inf)
            pick = np.argpartition(-waiting, STEP - 1, axis=1)[:, :STEP]
            at, open_ = active[:, None], np.take_along_axis(waiting, pick, axis=1) > -np.inf
            fresh[at, pick] = False
            around = np.where(open_[:, :, None], links[ids[at, pick]], -1).reshape(len(active), -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[at, around]] = -1
            seen[at, around] = True
            row, column = np.nonzero(around >= 0)
            score = np.full(around.shape, -np.inf, np.float32)
            score[row, column] = np.einsum("ij,ij->i", queries[active[row]], self.vectors[around[row, column]])
            score = np.concatenate((close[active], score), axis=1)
            best = np.argpartition(-score, width - 1, axis=1)[:, :width]
            new = np.concatenate((fresh[active], around >= 0), axis=1)
            ids[active] = np.take_along_axis(np.concatenate((ids[active], around), axis=1), best, axis=1)
            close[active] = np.take_along_axis(score, best, axis=1)
            fresh[active] = np.take_along_axis(new, best, axis=1)
            active = active[fresh[active].any(axis=1)]
        order = np.argsort(-close, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(close, order, axis=1)

    def link(self, new: np.ndarray, found: np.ndarray, close: np.ndarray, height: int) -> None:
        links = self.layers[height]
        width = links.shape[1]
        links[new] = self.spread(found, close, width)
        row, column = np.nonzero(links[new] >= 0)
        target, source = links[new][row, column].astype(np.int64), new[row]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        points, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(points), count.max()), -1, np.int64)
        back[np.repeat(np.arange(len(points)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for start in range(0, len(points), 1024):
            some = points[start : start + 1024]
            around = np.concatenate((links[some], back[start : start + 1024]), axis=1)
            score = np.einsum("ij,ikj->ik", self.vectors[some], self.vectors[around])
            score[around < 0] = -np.inf
            order = np.argsort(-score, axis=1, kind="stable")[:, : 2 * width]
            links[some] = self.spread(np.take_along_axis(around, order, 1), np.take_along_axis(score, order, 1), width)

    def spread(self, around: np.ndarray, close: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` neighbours of each row: those closer to the point than to any neighbour chosen before.

        Free places go to the closest of the rest. ``around`` is sorted, closest first.
        """
        if (around[:, width:] < 0).all():
            return around[:, :width].astype(np.int32) if around.shape[1] >= width else np.pad(
                around, ((0, 0), (0, width - around.shape[1])), constant_values=-1
            )
        vectors = self.vectors[around]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(around.shape, bool)
        for i in range(around.shape[1]):
            hidden = (chosen[:, :i] & (between[:, i, :i] >= close[:, i, None])).any(axis=1)
            chosen[:, i] = (around[:, i] >= 0) & ~hidden
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(around, order, axis=1).astype(np.int32)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, beam: int) -> tuple:
        """(query numbers, ids, inner products) of up to k points found for each query, itself left out."""
        points = np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32)
        near = np.full(len(queries), self.entry)
        for height in range(len(self.layers) - 1, 0, -1):
            near = self.beam(points, near, height, STEP)[0][:, 0]
        found = self.beam(points, near, 0, max(beam, k + 1))[0]
        row, column = np.nonzero((found >= 0) & (self.ids[found] != own[:, None]))
        at = found[row, column]
        scores = np.einsum("ij,ij->i", queries[row], self.original[at])
        order = np.lexsort((self.ids[at], -scores, row))
        row, at, scores = row[order], at[order], scores[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[kept], self.ids[at[kept]], scores[kept]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, rows_per_shard: int = 16384
) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k vectors of high inner product found for each query.

    Both tables have (vec_id, vector), as ``shards.usable`` makes them; zero
    vectors take no part. All vectors are indexed. A wider ``beam`` finds more
    of the true neighbours and costs more. Scores are inner products of the
    given vectors in double precision, ties go to the smaller id, and a query
    isn't compared with the vector of its own id. Of repeated query ids the
    smallest vector counts. An empty table gives no rows.
    """

    def build(values, ids):
        graph = SmallWorld(values, ids)
        return lambda asked, own, floors: graph.search(asked, own, k, beam)

    nonzero = F.exists("vector", lambda x: x != 0)
    asked = queries.filter(nonzero).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    held, count = shards.in_shards(shards.first_copies(vectors.filter(nonzero), k), rows_per_shard)
    everywhere = asked.withColumns(
        {"floor": F.lit(float("-inf")), "shard": F.explode(F.sequence(F.lit(0), F.lit(count - 1)))}
    )
    return shards.best(shards.search(held, everywhere, count, build), k)

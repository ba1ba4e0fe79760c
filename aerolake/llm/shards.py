"""Vector search in shards: every query visits each shard, and the results are merged.

Rows reach a task sorted by shard, a shard's vectors before its queries, so a
task holds one shard and one block of queries at a time, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

FOUND = "query_id bigint, vec_id bigint, score double"
#: Queries searched together.
BLOCK = 1024


def usable(vectors: DataFrame, key: str, vector: Column) -> DataFrame:
    """(vec_id, vector) with components as doubles, without nulls and non-finite components."""
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """The k + 1 smallest ids of each distinct vector.

    Equal vectors score alike and ties go to the smaller id, so no other copy
    can be among the k best of any query, not even after the query itself is
    left out. Tasks reduce their own rows first.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.distinct().withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= k + 1).drop("copy")


def in_shards(vectors: DataFrame, rows_per_shard: int) -> tuple[DataFrame, int]:
    """The vectors, stored, with the number of the shard that each belongs to."""
    vectors = stored(vectors, "vectors")
    shards = -(-vectors.count() // rows_per_shard) or 1
    return vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), shards


def search(
    vectors: DataFrame,
    queries: DataFrame,
    shards: int,
    build: Callable[[np.ndarray, np.ndarray], Callable],
) -> DataFrame:
    """(query_id, vec_id, score) of what each query finds in the shards that it is sent to.

    ``vectors`` has (shard, vec_id, vector) and ``queries`` (shard, query_id,
    vector, floor), where ``floor`` is a score that results must reach.
    ``build(vectors, ids)`` indexes a shard and returns a function of (query
    vectors, query ids, floors) that gives (query numbers, ids, scores). Only
    vectors of a query's own length are compared.
    """
    rows = vectors.select("shard", F.size("vector").alias("dims"), F.lit(0).alias("kind"), "vec_id", "vector", F.lit(0.0).alias("floor"))
    rows = rows.union(queries.select("shard", F.size("vector"), F.lit(1), "query_id", "vector", "floor"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, members, find = None, [], None
        for batch in batches:
            shard, dims, kind, ids, flat, floors = (c for c in batch.columns)
            keys = np.stack([c.to_numpy() for c in (shard, dims, kind)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            ids, floors, lists = ids.to_numpy(), floors.to_numpy(), flat
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if start == end:
                    continue
                group, is_query = tuple(keys[start, :2]), keys[start, 2]
                if group != held:
                    held, members, find = group, [], None
                values = lists.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                if not is_query:
                    members.append((values, ids[start:end]))
                    continue
                if find is None and members:
                    find = build(np.concatenate([v for v, _ in members]), np.concatenate([i for _, i in members]))
                    members = []
                for at in range(0, end - start if find else 0, BLOCK):
                    part = slice(start + at, min(start + at + BLOCK, end))
                    number, found, scores = find(values[at : at + BLOCK], ids[part], floors[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part][number]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    dealt = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "dims", "kind")
    return dealt.mapInArrow(run, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k highest scores, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def merge_best(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the highest scores of both sides, as many as ``scores`` has; ties to the smaller id."""
    k = scores.shape[1]
    scores, ids = np.concatenate((scores, new_scores), axis=1), np.concatenate((ids, new_ids), axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)

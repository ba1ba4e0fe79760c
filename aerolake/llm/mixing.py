"""Mixes sources of documents to target weights and deals the mix out to shards.

Each source's documents are permuted by a hash and lie in equal hash ranges, its
blocks. A source's target gives its quota of blocks; a quota beyond one pass over
the source takes the first blocks again. A splitting tree then divides the quotas
among the output shards: at every node a multivariate hypergeometric draw decides
how many blocks of each source go left, as if all blocks were shuffled and dealt,
so shards are disjoint, equally large and each a fair sample of the mix. Within
a shard, rows are shuffled by a second hash.

Decisions need one row per source and some sums per block, never a sorted or
gathered source. What the mix takes of a document follows from the document's own
values and its source's row of the plan.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

#: Blocks of each source for one pass over it: this many at least, and some for every shard.
BLOCKS = 1024
BLOCKS_PER_SHARD = 16
BLOCK_BITS = 30
#: A table of at most this many blocks, some 20 MB, is sent to every task that deals documents.
BROADCAST_BLOCKS = 500_000
MAX_PASSES = 2


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict, weights: dict, total: float, most: float = MAX_PASSES) -> dict:
    """Shares ``total`` among sources by weight; none gets over ``most`` times its size.

    What a full source can't take is shared again among the others.
    """
    targets = {}
    free = set(sizes)
    while free:
        share = (total - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in free}
        targets |= {s: most * float(sizes[s]) for s in full}
        free -= full
    return targets


def shard_quotas(blocks: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deals ``blocks[s]`` blocks of each source s to ``shards`` shards of equal size: a (shards, sources) table."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate((shard_quotas(drawn, left, random), shard_quotas(blocks - drawn, shards - left, random)))


def _place(key: str, blocks: Column) -> Column:
    """A document's place in the permutation of its source, from its key alone, so that reruns agree."""
    return F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.shiftleft(blocks.cast("bigint"), BLOCK_BITS))


def plan_mix(
    docs: DataFrame, weights_of: Callable[[list], list], share: float, shards: int = 1, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """One row per source: source, source_size, target, passes, cut, blocks and ends.

    ``docs`` has (key, source, size); ``weights_of`` maps the sources, in
    code-point order with null last, to their weights. The mix holds ``share``
    times the size of all documents, none more than twice. It takes every
    document of a source ``passes`` times, and those placed before ``cut`` once
    more, which comes as close to the target as whole documents allow.
    ``ends`` has the number of the source's blocks that the shards up to each
    one hold. The sources, unlike their documents, must fit on the driver.
    """
    pass_blocks = max(BLOCKS, BLOCKS_PER_SHARD * shards)
    placed = docs.select("source", "size", _place(key, F.lit(pass_blocks)).alias("place"))
    placed = placed.withColumn("block", F.shiftright("place", BLOCK_BITS))
    blocks = stored(placed.groupBy("source", "block").agg(F.sum("size").alias("held")), "blocks")
    sizes = {r["source"]: r["size"] for r in blocks.groupBy("source").agg(F.sum("held").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, dict(zip(order, weights_of(order))), share * sum(sizes.values()))
    passes = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in order}
    rest = docs.sparkSession.createDataFrame(
        [(s, targets[s] - passes[s] * sizes[s]) for s in order],
        "source string, rest double",
    )
    # The block in which each target falls. Sources have a fixed number of blocks for each shard, whatever their rows.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    running = with_source(blocks.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))), rest)
    falls = running.filter("before < rest and rest <= before + held").select("source", "block", F.expr("rest - before").alias("left"))
    # Within that block documents are taken in order, the last one if that comes closer to the target.
    rows = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    first_left = (
        with_source(placed, falls.withColumnRenamed("block", "cut_block"))
        .filter("block = cut_block")
        .withColumn("fits", F.coalesce(F.sum("size").over(rows), F.lit(0)) + F.col("size") / 2 <= F.col("left"))
        .groupBy("source", "block")
        .agg(F.min(F.when(~F.col("fits"), F.col("place"))).alias("cut"))
    )
    cuts = {r["source"]: (r["block"] + 1) << BLOCK_BITS if r["cut"] is None else r["cut"] for r in first_left.collect()}
    taken = [passes[s] * pass_blocks + -(-cuts.get(s, 0) // (1 << BLOCK_BITS)) for s in order]
    quotas = shard_quotas(np.array(taken, np.int64), shards, np.random.default_rng(seed)) if order else []
    ends = np.cumsum(quotas, axis=0)
    return docs.sparkSession.createDataFrame(
        [
            (s, int(sizes[s]), float(targets[s]), passes[s], int(cuts.get(s, 0)), pass_blocks, ends[:, i].tolist())
            for i, s in enumerate(order)
        ],
        "source string, source_size bigint, target double, passes int, cut bigint, blocks int, ends array<bigint>",
    )


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Adds the columns of a table with one row per source, which the driver made; a null source is one too."""
    other = F.broadcast(per_source.withColumnRenamed("source", "_source"))
    return rows.join(other, rows["source"].eqNullSafe(other["_source"])).drop("_source")


def times_taken(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with their source's plan and ``copies``, how often the mix takes each."""
    more = (_place(key, F.col("blocks")) < F.col("cut")).cast("int")
    return with_source(docs, plan.drop("ends")).withColumn("copies", F.col("passes") + more)


def shards_of_blocks(plan: DataFrame) -> DataFrame:
    """(source, block, shard) for every block of the mix; the blocks of later passes follow those of the first."""
    held = F.transform("ends", lambda end, shard: F.struct(shard, F.coalesce(F.get("ends", shard - 1), F.lit(0)), end))
    held = plan.select("source", F.explode(held).alias("held")).select("source", F.col("held").cast("struct<shard:int,start:bigint,end:bigint>"))
    blocks = F.explode(F.sequence("held.start", F.col("held.end") - 1)).alias("block")
    return held.filter("held.end > held.start").select("source", blocks, "held.shard")


def deal(docs: DataFrame, plan: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    A document's copies lie in different passes and so mostly in different
    shards. Each shard is one partition, in shuffled order.
    """
    rows = docs.select(key, "source", F.struct(*docs.columns).alias("row"))  # columns of any name pass through
    each = times_taken(rows, plan, key).filter("copies > 0").withColumn("pass", F.explode(F.expr("sequence(0, copies - 1)")))
    block = (F.col("pass") * F.col("blocks") + F.shiftright(_place(key, F.col("blocks")), BLOCK_BITS)).alias("block")
    order = F.xxhash64(F.lit("shuffle"), F.col(key), F.col("pass")).alias("order")
    blocks = shards_of_blocks(plan).withColumnRenamed("source", "owner")
    if (plan.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0) <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    each = each.select("row", "source", block, order).join(blocks, ["block"]).filter(F.col("source").eqNullSafe(F.col("owner")))
    dealt = each.select("row", "shard", "order").repartitionById(shards, "shard")
    return dealt.sortWithinPartitions("order").select("row.*")

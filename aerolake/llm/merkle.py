"""A Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

Each group's rows stand in order and form a tree. Every eight consecutive nodes
become one until a single node, the subroot, is left; the subroots form a tree
of their own, up to the root. Whoever holds the root can check any row with its
proof alone.

A node's rank in its tree, written in base eight, says where it hangs: rows that
agree in all digits but the last share a parent. Grouping the last digit away
nests children in their parent, then the next digit goes, so a block of 4,096
neighbours becomes one row after one shuffle. The tops of the blocks are the
nodes of the next tier of blocks. Proofs come back the other way. Each block is
opened level by level, and every child takes its siblings along. Only rows of
whole blocks are joined, each to the path above it; the dataset's rows never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import stored

#: Children of a node, and levels nested in one row.
FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS

PROOF = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts together, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its byte count, a colon and its text, or ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, values))


def _ranked(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Rows as ``node``, with their group's number as ``tree``, their rank in it and its ``total`` of rows.

    The rows are sorted over many tasks and stored with their positions. A row's
    rank is then its position less that of its group's first row in the same
    task, plus the group's rows in earlier tasks.
    """
    by = [F.col(f"node.`{name}`") for name in (group, order, leaf)]
    placed = (
        rows.select(F.struct("*").alias("node"))
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumn("position", F.monotonically_increasing_id())
    )
    placed = stored(placed, "placed").withColumn("part", F.shiftright("position", 33))
    # One row for each task and group.
    pieces = placed.groupBy("part", by[0].alias("group")).agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("part").alias("in_part"),
        "group",
        (F.dense_rank().over(Window.orderBy("group")) - 1).cast("bigint").alias("tree"),
        F.sum("n").over(Window.partitionBy("group")).alias("total"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = (placed["part"] == pieces["in_part"]) & by[0].eqNullSafe(pieces["group"])
    return placed.join(pieces, same).select(
        "tree", (F.col("position") + F.col("shift")).alias("rank"), "total", F.col(f"node.`{leaf}`").alias("digest"), "node"
    )


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes, holding them nested by level; its ``digest`` is that of its top."""
    digits = [F.expr(f"rank div {FAN**level} % {FAN}").alias(f"digit{level}") for level in range(LEVELS)]
    block = F.expr(f"rank div {BLOCK}").alias("block")
    rows = nodes.select("tree", "total", block, *digits, "digest", "node").repartition("tree", "block")
    for level in range(LEVELS):
        above = [f"digit{i}" for i in range(level + 1, LEVELS)]
        child = F.struct(f"digit{level}", "digest", "node")
        rows = rows.groupBy("tree", "total", "block", *above).agg(F.sort_array(F.collect_list(child)).alias("node"))
        # A tree ends at the level where one node is left.
        top = F.when(F.col("total") > FAN**level, digest(F.array_join("node.digest", ""))).otherwise(F.col("node")[0]["digest"])
        rows = rows.withColumn("digest", top)
    return rows.select("tree", F.col("block").alias("rank"), "total", "digest", "node")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all tiers, lowest first; the last has one block for each tree."""
    tiers = []
    while True:
        tiers.append(stored(_nested(nodes), "blocks"))
        if (tiers[-1].agg(F.max("total")).first()[0] or 0) <= BLOCK:
            return tiers
        above = F.ceil(F.col("total") / BLOCK).alias("total")
        nodes = tiers[-1].select("tree", "rank", above, "digest", F.struct("tree", "rank").alias("node"))


def _opened(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """The nodes of the blocks, each with the proof that leads from it through the block and then on."""
    for level in reversed(range(LEVELS)):
        digests = F.col("node.digest")

        def with_proof(child: Column, i: Column) -> Column:
            left, right = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(FAN))
            siblings = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
            step = F.when(F.col("total") > FAN**level, F.array(siblings)).otherwise(F.array().cast(PROOF))
            return F.struct(child["node"].alias("node"), F.concat(step, F.col("proof")).alias("proof"))

        children = F.explode(F.transform("node", with_proof)).alias("child")
        blocks = blocks.select(*keep, "total", children).select(*keep, "total", "child.node", "child.proof")
    return blocks.select(*keep, "node", "proof")


def _proved(tiers: list[DataFrame], tops: DataFrame, keep: list[str]) -> DataFrame:
    """The lowest nodes with their proofs, from the proofs of the trees' tops."""
    for number, blocks in enumerate(reversed(tiers)):
        if number:
            tops = tops.select(*keep, "node.tree", "node.rank", "proof")
        tops = _opened(blocks.join(tops, ["tree", "rank"]), keep)
    return tops


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Every row as struct ``row``, with its group's ``subroot``, the ``root`` and its ``proof``.

    ``leaf`` names the column that holds a row's digest. Groups stand in
    ascending order, nulls first, and so do a group's rows by ``order``; rows
    alike in both stand by digest. A proof lists the siblings on both sides of
    the path from the row up to the root. There is one proof for each of
    repeated rows, and none for an empty table. The columns must have an order,
    so maps can't take part.
    """
    trees = _tiers(_ranked(rows, group, order, leaf))
    subroots = trees[-1].select("tree", "digest")
    count = subroots.agg(F.coalesce(F.max("tree") + 1, F.lit(0))).first()[0]
    crown = _tiers(
        subroots.select(
            F.lit(0).cast("bigint").alias("tree"),
            F.col("tree").alias("rank"),
            F.lit(count).cast("bigint").alias("total"),
            "digest",
            F.struct("tree", F.col("digest").alias("subroot")).alias("node"),
        )
    )
    top = crown[-1].select("tree", "rank", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = _proved(crown, top, ["root"])
    start = F.lit(0).cast("bigint").alias("rank")
    tops = groups.select("root", "node.subroot", "node.tree", start, "proof")
    return _proved(trees, tops, ["subroot", "root"]).select(F.col("node").alias("row"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; the real root only if the row is as it was."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the row upwards and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))

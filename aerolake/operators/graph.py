"""Iterative graph algorithms on DataFrames: breadth-first hops, connected
components and a weighted random-walk score.

Each iteration is a join and an aggregation over edge and node tables; node
state is materialised with ``DataFrame.checkpoint`` (reliable storage under the
shared checkpoint folder) so lineage stays short and a lost executor only costs
the current step. Component labels are broadcast only when the counted number
of nodes is within a bound; the random-walk scores are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerolake.operators.lookups import DEFAULT_BROADCAST_ROWS



def _maybe_broadcast(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= max_rows else df


def weighted_edges(flights: DataFrame, src: str = "origin", dst: str = "dest") -> DataFrame:
    """Directed edges (src, dst, weight) with weight = number of rows between them."""
    return flights.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every node seen as a source or a destination."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def min_hops(edges: DataFrame, start: str) -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable node (start has 0).

    Breadth-first: each step joins the newest frontier to the edges and drops
    nodes already reached. Every frontier is checkpointed, so the visited set is
    a union of short, stored frames and no plan grows with the number of steps.
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct().checkpoint()
    frontier = spark.createDataFrame([(start, 0)], "node string, hops int")
    levels = [frontier]
    step = 0
    while True:
        step += 1
        visited = levels[0]
        for level in levels[1:]:
            visited = visited.unionByName(level)
        reached = (
            frontier.select(F.col("node").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(step))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        levels.append(reached)
        frontier = reached
    visited = levels[0]
    for level in levels[1:]:
        visited = visited.unionByName(level)
    return visited.select(F.col("node").alias("airport_code"), "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id linked to it, ignoring direction.

    Min-label propagation: each step every node takes the smallest label among
    itself and its neighbours, until no label changes.
    """
    links = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = nodes_of(edges).withColumn("label", F.col("node")).checkpoint()
    n = labels.count()
    while True:
        offered = (
            links.join(_maybe_broadcast(labels.withColumnRenamed("node", "src"), n), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        updated = (
            labels.join(offered, "node", "left")
            .select(
                "node",
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                (F.coalesce("offer", "label") < F.col("label")).alias("changed"),
            )
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.filter("changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_code"), F.col("label").alias("component"), "component_size"
    )


def random_walk_scores(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread uniformly.

    Solves x = (1 - d)/N + d * P^T x with P the row-normalised weights (rows of
    dangling nodes are zero); the scores are x / sum(x), which equals the
    fixed point that spreads dangling mass evenly. No per-step global sum is
    needed, so several steps run in one plan between checkpoints.

    The transition table is hash-partitioned by source node once and stored; the
    score vector comes out of each step's aggregation partitioned the same way,
    so a step shuffles only the summed contributions and nothing is broadcast,
    whatever the number of nodes.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    nodes = nodes_of(edges).checkpoint()
    n = nodes.count()
    # Every node also sends a zero-weight link to itself, so one grouped sum
    # yields a row for every node, in-links or not.
    probs = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
        .repartition(parts, "src")
        .checkpoint()
    )
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1, or the scores have no fixed point")
    base = (1.0 - damping) / n
    x = nodes.select(F.col("node").alias("src"), F.lit(1.0 / n).alias("x")).repartition(parts, "src").checkpoint()
    while True:
        previous = x
        for _ in range(check_every):
            x = (
                probs.join(x, "src")
                .groupBy(F.col("dst").alias("src"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"))
            )
        x = x.checkpoint()
        change = (
            x.join(previous.withColumnRenamed("x", "x_prev"), "src")
            .agg(F.sum(F.abs(F.col("x") - F.col("x_prev"))))
            .first()[0]
        )
        if change is not None and change < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("src").alias("node"), (F.col("x") / F.lit(total)).alias("score"))


def rank_desc(df: DataFrame, score: str, rank_col: str = "rank") -> DataFrame:
    """``rank_col`` = 1 + number of rows with a strictly higher ``score``.

    Rows are range-partitioned by score (equal scores share a partition), ranked
    inside each partition, and shifted by the row counts of the partitions that
    hold higher scores; only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    ordered = (
        df.repartitionByRange(F.col(score).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(per_part, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    local = Window.partitionBy("_part").orderBy(F.col(score).desc())
    return (
        ordered.withColumn("_local", F.rank().over(local))
        .join(F.broadcast(offset_df), "_part")
        .withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )

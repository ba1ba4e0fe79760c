"""Near-duplicate documents by the overlap of their word shingles, searched through MinHash signatures.

A signature has 32 coordinates, each made of the smallest hashes of the text's
shingles under three hash functions. Two texts agree in a coordinate with a
chance of their similarity to the third power, so similar texts agree in many
and texts that only share common phrases in none. The search posts every
distinct set of shingles under each pair of coordinate and value, and sets that
meet in enough of these lists are compared in full.

Lists aren't merged whole. A set needs ``least`` agreements, so of the s lists
that it shares with anyone, it must meet its partner in one of the first
s - least + 1. Going from the shortest list to the longest skips the long ones,
and sets with fewer than ``least`` shared lists drop out. What remains is
compared in two steps, neither of which lists the pairs of a dense group:

1. Every set is compared with the centre of each of its lists, the member that
   shares most lists. That joins a group of copies around its centre.
2. Two other members a and b of a list differ from its centre c by the shingles
   they lack and those they add. With |a - c| and |c - a| known, their
   similarity depends only on how many of these differences they have in common,
   and unless both are linked to c already, they must share about half of
   them. So the differences are searched like the lists, rarest first. Copies
   that were edited apart from each other share none, and never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.components import component_roots
from aerolake.llm.runs import mix, texts
from aerolake.llm.storage import stored

COORDINATES = 32
#: Hash functions in each coordinate.
DEPTH = 3

#: The chance at most of missing a link between sets exactly at the threshold.
MISS = 1e-6

_random = np.random.default_rng(42)
_FACTORS = _random.integers(0, 1 << 31, COORDINATES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, COORDINATES * DEPTH, np.uint32)


def least_matches(percent: int) -> int:
    """The agreements of two signatures that sets ``percent`` alike fall below with a chance of at most ``MISS``."""
    share, below = (percent / 100) ** DEPTH, 0.0
    for matches in range(COORDINATES + 1):
        below += comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if below > MISS:
            return matches
    return COORDINATES


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles; none for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    found = set(map(xxhash.xxh64_intdigest, joined))
    return np.sort(np.fromiter(found, np.uint64, len(found)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each non-empty set: a 64-bit number for each coordinate together with its value."""
    out = np.tile(np.arange(COORDINATES, dtype=np.uint64), (len(sets), 1))
    if sets:
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            lowest = np.minimum.reduceat(hashes * factor + shift, starts)
            out[:, i // DEPTH] = mix(out[:, i // DEPTH] + lowest)
    return out


def _digest(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def shingle_print(text: Column, width: int) -> Column:
    """The size of a text's shingle set, a digest of it (null if empty) and its signature (then empty)."""

    @F.arrow_udf("struct<size:bigint,digest:binary,signature:array<bigint>>")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, values = [], [], [np.empty((0, COORDINATES), np.uint64)]
            for part in texts(batch, 1 << 18):
                sets = [shingle_hashes(text, width) for text in part]
                sizes += map(len, sets)
                digests += map(_digest, sets)
                values.append(signatures([s for s in sets if len(s)]))
            ends = np.cumsum([0, *(COORDINATES * (size > 0) for size in sizes)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).view(np.int64).ravel()))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), listed]
            yield pa.StructArray.from_arrays(columns, ["size", "digest", "signature"])

    return prints(text)


def shingles_of(text: Column, digest: Column, width: int) -> Column:
    """The hashes of a text's shingles, or null if its set isn't the one with ``digest``."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, digests in batches:
            found, wanted = [], iter(digests.to_pylist())
            for part in texts(batch, 1 << 18):
                hashes = (shingle_hashes(text, width) for text in part)
                found += [h.view(np.int64) if _digest(h) == next(wanted) else None for h in hashes]
            yield pa.array(found, pa.list_(pa.int64()))

    return sets(text, digest)


def _shared(posts: DataFrame, owner: list[str], group: str) -> DataFrame:
    """The (owner, token, ...) rows whose token is held by different groups.

    Adds ``shared``, the number of the owner's rows that stay, and ``rarer``, how
    many of them come before a row, those of short lists first.
    """
    posts = posts.repartition("token")  # one shuffle serves the grouping and the join
    lists = posts.groupBy("token").agg(F.count(F.lit(1)).alias("holders"), F.min(group).alias("low"), F.max(group).alias("high"))
    own = Window.partitionBy(*owner)
    return (
        posts.join(lists.filter("low < high").select("token", "holders"), "token")
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .withColumn("rarer", F.row_number().over(own.orderBy("holders", "token")) - 1)
        .drop("holders")
    )


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) pairs with the signature and shingles of both."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.struct("signature", "shingles").alias(f"set_{side}")), side)
    return pairs


def _common(field: str) -> Column:
    return F.size(F.array_intersect(f"set_a.{field}", f"set_b.{field}"))


def _compared_with_centres(posts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(centre, node, weight, room, difference) for every set and the centre of each of its lists.

    ``weight`` grows with the shingles that differ; the two are linked if it is
    at most ``room``.
    """
    centres = posts.groupBy("token").agg(F.max(F.struct("shared", (-F.col("node")).alias("last"))).alias("top"))
    stars = posts.join(centres, "token").select((-F.col("top.last")).alias("a"), F.col("node").alias("b"))
    both = _with_sets(stars.filter("a != b").distinct(), sets).withColumn("common", _common("shingles"))
    lacking, added = (F.size(f"set_{side}.shingles") - F.col("common") for side in "ab")
    return both.select(
        F.col("a").alias("centre"),
        F.col("b").alias("node"),
        (100 * lacking + percent * added).alias("weight"),
        ((100 - percent) * F.size("set_a.shingles")).alias("room"),
        F.concat(
            F.array_except("set_a.shingles", "set_b.shingles"), F.array_except("set_b.shingles", "set_a.shingles")
        ).alias("difference"),
    )


def _met_by_difference(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups around one centre that share enough of their differences from it to be linked.

    Sets of weights v and w are linked if and only if they share at least
    (v + w - room) / (100 + percent) differences. One of them isn't linked to the
    centre, so its weight is over ``room``, and the other must share (its weight
    + 1) / (100 + percent). The bound for the unlinked one is lower where its
    partner is linked: a partner's weight is at least ``percent`` for each
    difference shared. The first difference that two sets share leaves each the
    rest of its own to share; a pair for which that is too few is dropped there.
    """
    grouped = compared.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
    mixed = grouped.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    posts = grouped.join(mixed.select("centre"), "centre").select(
        "centre",
        "node",
        "group",
        "weight",
        "room",
        F.ceil((F.col("weight") + 1) / (100 + percent)).alias("need"),
        F.greatest(F.lit(1), F.ceil((F.col("weight") - F.col("room")) / 100)).alias("need_of_linked"),
        F.explode("difference").alias("shingle"),
    )
    posts = posts.withColumn("token", F.xxhash64("centre", "shingle")).drop("shingle")
    posts = stored(_shared(posts, ["centre", "node"], "group").drop("centre"), "differences")
    posts = posts.withColumn("left", F.col("shared") - F.col("rarer"))
    few, more = (F.col("left") >= F.col(need) for need in ("need", "need_of_linked"))

    def side(name: str, rows: DataFrame) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("group", "weight", "room", "left")]
        return rows.select("token", F.col("node").alias(name), *columns)

    enough = f"least(left_a, left_b) * {100 + percent} >= weight_a + weight_b - room_a and group_a != group_b"
    outside = posts.filter("weight > room")
    linked = side("a", posts.filter("weight <= room").filter(few)).join(side("b", outside.filter(more)), "token").filter(enough)
    unlinked = side("a", outside.filter(few)).join(side("b", outside.filter(few)), "token").filter(enough).filter("a < b")
    return linked.union(unlinked).select("a", "b").distinct()


def linked_sets(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all sets at least ``percent`` alike into groups.

    ``nodes`` has a row (node, own, digest, signature) for each distinct set, and
    ``docs`` the (key, text) rows to read the sets of ``own`` keys from.
    """
    least = least_matches(percent)
    posts = _shared(nodes.select("node", F.explode("signature").alias("token")), ["node"], "node")
    posts = stored(posts.filter(F.col("rarer") <= F.col("shared") - least), "posts")

    wanted = nodes.join(posts.select("node").distinct(), "node").select("node", "own", "digest", "signature")
    read = docs.join(wanted, F.col("key") == F.col("own"))
    sets = read.select("node", "signature", shingles_of(F.col("text"), F.col("digest"), width).alias("shingles"))
    sets = stored(sets.filter("shingles is not null"), "sets")

    compared = stored(_compared_with_centres(posts, sets, percent), "compared")
    links = compared.filter("weight <= room").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    met = _with_sets(_met_by_difference(compared, component_roots(links), percent), sets)
    sizes = F.size("set_a.shingles") + F.size("set_b.shingles")
    alike = (_common("signature") >= least) & ((100 + percent) * _common("shingles") >= percent * sizes)
    return links.union(met.filter(alike).select("a", "b"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(key, size, component_id) for every document: its number of distinct shingles and the smallest key of its group.

    Documents whose sets of ``width``-word shingles are at least ``percent``
    alike are linked, and so are all that links connect. A-Z are lower-cased,
    words are separated by ASCII white space, and a text with fewer words than a
    shingle counts as one shingle. Null texts and texts without words have no
    shingles and are linked with nothing. A row without a key belongs to the
    group of the keyed rows with its text; without any, it has no component.
    Repeated rows stay repeated, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = stored(docs.select("key", shingle_print(F.col("text"), width).alias("print")).select("key", "print.*"), "prints")
    distinct = prints.filter("size > 0").groupBy("digest", "signature").agg(F.min("key").alias("own"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")

    roots = component_roots(linked_sets(nodes, docs, width, percent))
    members = nodes.join(roots, "node", "left").select("digest", "own", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("root").agg(F.min("own").alias("component"))
    labels = members.join(groups, "root").select("digest", "component")
    component = F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component"))
    return prints.join(labels, "digest", "left").select(F.col("key").alias(key), "size", component.alias("component_id"))

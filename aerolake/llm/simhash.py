"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the text's shingle hashes have
it. Fingerprints a few bits apart link their documents, and documents joined by
links form a group.

The search embeds each fingerprint as the bit counts of its 32 segments of two
bits. One changed bit moves one count by one, so the Manhattan distance of
two embeddings is never more than the number of differing bits. A range join on
the grid of counts finds the fingerprints that have any other within that
distance, and only those are compared exactly. Segments are short because long
ones tell fingerprints apart badly: with four bits each, unrelated documents
that share a grid point grow with the square of the table. Two fingerprints are at most 2r
bits apart if and only if some fingerprint lies within r bits of both, so the
exact check groups by such meeting points. Its cost grows with the number of
fingerprints, even where thousands of them lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.components import component_roots
from aerolake.llm.runs import texts
from aerolake.llm.storage import stored

SEED = 42


def fingerprints(documents: list[str], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; 0 for a text without words."""
    hashes: list[int] = []
    counts = np.zeros(len(documents), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(documents):
        words = text.encode("utf-8", "replace").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        width = min(shingle, len(words))
        spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
        hashes += [digest(joined[start:end], SEED) for start, end in spans]
        counts[i] = len(words) - width + 1
    out = np.zeros(len(documents), np.uint64)
    if not hashes:
        return out
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = np.flatnonzero(counts)
    firsts = (np.cumsum(counts) - counts)[full]
    ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
    majority = 2 * ones > counts[full, None]
    out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of ``text`` as a bigint holding its 64 bits; null and empty texts give 0.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle counts as one shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = [fingerprints(part, shingle) for part in texts(batch)]
            yield pa.array(np.concatenate([np.empty(0, np.uint64), *prints]).view(np.int64))

    return simhash(text)


def segment_counts(fingerprint: Column) -> Column:
    """The bit count of each 2-bit segment, 0 to 2, in the segment's own two bits."""
    high, low = (F.shiftrightunsigned(fingerprint, i).bitwiseAND(F.lit(0x5555555555555555)) for i in (1, 0))
    # Both bits set count as binary 10, one bit as 01.
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def _signed(bits: int) -> Column:
    """64 bits as a bigint."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def grid_points(counts: Column) -> Column:
    """The point itself and all those with one count higher or lower by one; points two steps apart share one."""
    points = [counts]
    for segment in range(0, 64, 2):
        one, two = _signed(1 << segment), _signed(2 << segment)
        # A count of 0 or 1 turns into the other by its low bit, and 1 or 2 by both bits.
        points.append(F.when(counts.bitwiseAND(two) == 0, counts.bitwiseXOR(one)))
        points.append(F.when(counts.bitwiseAND(_signed(3 << segment)) != 0, counts.bitwiseXOR(_signed(3 << segment))))
    return F.array_compact(F.array(*points))


def _sharing(points: DataFrame) -> DataFrame:
    """Of (point, fingerprint) rows, those whose point has other fingerprints too, with its smallest."""
    points = points.repartition("point")  # one shuffle serves the grouping and the join
    shared = points.groupBy("point").agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
    return points.join(shared.filter("first < last").select("point", "first"), "point")


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart into groups.

    ``prints`` has one distinct ``fingerprint`` a row; ``max_bits`` is 0 (only
    equal ones, so no links) or 2. Every link is a chain of at most two such
    steps, and no pair within the distance ends in different groups.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if not max_bits:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    own = F.col("fingerprint")
    counted = prints.select(own, segment_counts(own).alias("counts"))
    grid = counted.select(own, F.explode(grid_points(F.col("counts"))).alias("point"))
    flips = [0, *(1 << bit for bit in range(64))]
    meeting = (
        _sharing(grid)
        .select("fingerprint")
        .distinct()
        .select(own, F.explode(F.array(*(own.bitwiseXOR(_signed(f)) for f in flips))).alias("point"))
    )
    return (
        _sharing(meeting)
        .filter("fingerprint != first")
        .select(own.alias("a"), F.col("first").alias("b"))
        .distinct()
    )


def near_duplicates(prints: DataFrame, key: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of (key, fingerprint).

    ``component_id`` is the smallest key among all rows reachable through
    links, the row's own included. Rows without a key take part; a group
    without any key has a null component. Repeated rows stay repeated, and an
    empty table gives an empty result. The prints are read several times, so
    pass a stored table.
    """
    owners = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("own")), "fingerprints")
    roots = component_roots(linked_fingerprints(owners.select("fingerprint"), max_bits))
    members = owners.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = members.groupBy("root").agg(F.min("own").alias("component_id"))
    labelled = members.join(groups, "root").select("fingerprint", "component_id")
    return prints.select(key, "fingerprint").join(labelled, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` without its near-duplicates: of each group, the document with the smallest key stays.

    Of repeated rows one stays. Where no row of a group has a key, one row of
    each fingerprint stays. All columns are kept as they are.
    """
    row = F.struct(*docs.columns).alias("row")  # columns of any name pass through
    printed = stored(docs.select(row, F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("print")), "printed")
    groups = near_duplicates(printed.select("key", F.col("print").alias("fingerprint")), "key", max_bits)
    firsts = groups.filter(F.col("key") == F.col("component_id")).groupBy("key").agg(F.min("fingerprint").alias("first"))
    nameless = groups.filter("component_id is null").select("key", F.col("fingerprint").alias("first")).distinct()
    kept = firsts.union(nameless).withColumnRenamed("key", "owner")
    same = printed["key"].eqNullSafe(kept["owner"]) & (printed["print"] == kept["first"])
    order = Window.partitionBy("owner", "first").orderBy("print")
    return printed.join(kept, same).withColumn("copy", F.row_number().over(order)).filter("copy = 1").select("row.*")

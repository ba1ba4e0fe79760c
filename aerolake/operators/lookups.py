"""Joins of fact tables to small lookup tables.

A lookup is broadcast only after its row count has been checked against a
bound; above the bound the join is left to Spark (sort-merge, with adaptive
skew handling), so a lookup that grows with the data never floods executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every executor; with rows of a
# few hundred bytes (codes and names) that keeps a broadcast under tens of MB.
DEFAULT_BROADCAST_ROWS = 100_000


def sized_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are computed and checkpointed; when that is the
    whole lookup, the stored rows are what gets broadcast, so the lookup is
    computed once. Only the count comes back to the driver; a larger lookup is
    returned unchanged for a shuffled join.
    """
    if max_rows <= 0:
        return lookup
    bounded = lookup.limit(max_rows + 1).checkpoint()
    if bounded.count() <= max_rows:
        return F.broadcast(bounded)
    return lookup


def join_on_condition(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join on differently named keys, keeping both key columns."""
    r = sized_broadcast(right, max_broadcast_rows)
    return left.alias("l").join(r.alias("r"), F.col(f"l.{left_key}") == F.col(f"r.{right_key}"), how)


def join_using(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join on a shared column name; the key appears once, first."""
    return left.join(sized_broadcast(right, max_broadcast_rows), on=key, how=how)


def decode_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    label: str,
    lookup_key: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace ``key`` by the lookup's ``label`` in place (inner join).

    The output has exactly the fact columns in their order; unmatched facts are
    dropped and a key with several labels yields one row per label.
    """
    lk = lookup_key or key
    small = lookup.select(F.col(lk).alias("__lookup_key"), F.col(label).alias("__lookup_label"))
    joined = facts.join(
        sized_broadcast(small, max_broadcast_rows), F.col(key) == F.col("__lookup_key"), "inner"
    )
    cols: Sequence = [
        F.col("__lookup_label").alias(key) if c == key else F.col(c) for c in facts.columns
    ]
    return joined.select(*cols)
